"""Sets of items that customers repeatedly buy together.

Only closed sets are listed: those to which no item can be added without losing a
basket. Each set is found from its rarest item. A basket is sent to each of its
items for which it holds at least two that sell more often, so the best-selling
items receive few baskets and equal baskets travel as one. There, sets grow item
by item over the baskets that they still share, and a set is dropped as soon as
its baskets share a rarer item too, because it is then found elsewhere.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast, staged

MIN_ITEMS = 3
MIN_BASKETS = 2
MIN_SHARE = 1e-6


def closed_sets(baskets: list[np.ndarray], counts: np.ndarray, least: int, rarest: int):
    """Yields (items, baskets) of the closed sets whose smallest number is
    ``rarest``, from different baskets of item numbers that all hold it."""
    holders: dict[int, list[int]] = {}
    for i, basket in enumerate(baskets):
        for item in basket.tolist():
            holders.setdefault(item, []).append(i)
    where = {item: np.array(rows) for item, rows in holders.items() if counts[rows].sum() >= least}

    def shared(rows: np.ndarray) -> frozenset:
        return frozenset(item for item, own in where.items() if len(own) >= len(rows) and np.isin(rows, own).all())

    every = np.arange(len(baskets))
    waiting = [(frozenset(), every, rarest)] if counts.sum() >= least else []
    while waiting:
        known, rows, item = waiting.pop()
        rows = rows[np.isin(rows, where[item])]
        total = int(counts[rows].sum())
        if total < least:
            continue
        items = shared(rows)
        if any(other < item and other not in known for other in items):
            continue  # found from that item
        yield sorted(items), total
        waiting += [(items, rows, other) for other in where if other > item and other not in items]


def _sets_of_item(least: int, min_items: int):
    def run(group: pa.Table) -> pa.Table:
        baskets = [np.array(b) for b in group["basket"].to_pylist()]
        found = closed_sets(baskets, group["n"].to_numpy(), least, group["rarest"][0].as_py())
        found = [(items, n) for items, n in found if len(items) >= min_items]
        sets, numbers = zip(*found) if found else ((), ())
        return pa.table({"numbers": pa.array(sets, pa.list_(pa.int64())), "baskets": pa.array(numbers, pa.int64())})

    return run


def frequent_item_sets(
    lines: DataFrame, min_items: int = MIN_ITEMS, min_baskets: int = MIN_BASKETS, min_share: float = MIN_SHARE
) -> DataFrame:
    """``items``, in code-point order, and the number of ``baskets`` that hold them
    all, for each closed set of at least ``min_items`` items in at least
    ``min_baskets`` baskets and ``min_share`` of all baskets.

    A basket is what one ``customer_key`` buys on one ``transaction_date``. Lines
    with a NULL in either or in ``item_key`` are left out; repeated lines don't matter."""
    bought = staged(lines.select("customer_key", "transaction_date", "item_key").dropna().distinct(), "basket-items")
    keys = ["customer_key", "transaction_date"]
    total = bought.select(*keys).distinct().count()
    least = max(min_baskets, math.ceil(min_share * total - 1e-9))
    # Numbers follow how often an item sells in baskets that are large enough.
    whole = bought.groupBy(*keys).agg(F.collect_list("item_key").alias("items")).where(F.size("items") >= min_items)
    large = staged(whole.select(*keys, F.explode("items").alias("item_key")), "large-baskets")
    sold = large.groupBy("item_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    numbers = staged(
        sold.repartitionByRange("n", "item_key").sortWithinPartitions("n", "item_key").select("item_key", F.monotonically_increasing_id().alias("number")),
        "item-numbers",
    )
    baskets = (
        large.join(bounded_broadcast(numbers), "item_key")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("number")).alias("basket"))
        .where(F.size("basket") >= min_items)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = F.explode(F.slice("basket", F.lit(1), F.size("basket") - (min_items - 1))).alias("rarest")
    found = staged(
        baskets.select("basket", "n", rarest)
        .groupBy("rarest")
        .applyInArrow(_sets_of_item(least, min_items), "numbers array<long>, baskets long")
        .withColumn("set", F.monotonically_increasing_id()),
        "item-sets",
    )
    named = found.select("set", "baskets", F.explode("numbers").alias("number")).join(bounded_broadcast(numbers), "number")
    return named.groupBy("set", "baskets").agg(F.array_sort(F.collect_list("item_key")).alias("items")).select("items", "baskets")
