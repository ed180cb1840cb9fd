"""Item categories that many customers buy in the same order.

Each customer's purchases are gathered once, as short numbers. Sequences then grow
by one category at a time: one is tried only if it is frequent without its first and
without its last category, and one pass over the customers counts all that are
tried. Of each customer only the first date matters on which they can have completed
a sequence: whatever follows from a later date also follows from that one. So no
customer's rows are joined or moved again, however many sequences there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast, staged

MIN_SHARE = 0.25
# So many sequences are counted in one pass over the customers.
SEQUENCES_PER_PASS = 20_000
# A purchase is a category's number above 32 bits for the date.
_DATE = 1 << 32


def frequent_sequences(sales: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``categories``, ``customers`` and ``share`` of every sequence of two or more
    categories that at least ``min_share`` of the customers buy on rising dates.

    ``sales`` holds customer_key, transaction_date and item_category; lines with a
    NULL among them are left out, and repeated lines don't matter. An empty table
    gives no rows."""
    lines = sales.select("customer_key", "item_category", "transaction_date").dropna()
    # In one partition the numbers have no gaps.
    names = sales.select("item_category").distinct().dropna().coalesce(1)
    names = staged(names.withColumn("number", F.monotonically_increasing_id()), "category-numbers")
    purchase = F.col("number") * F.lit(_DATE) + F.unix_date("transaction_date") + F.lit(_DATE // 2)
    customers = staged(
        lines.join(bounded_broadcast(names), "item_category").groupBy("customer_key").agg(F.collect_set(purchase).alias("purchases")).drop("customer_key"),
        "customer-purchases",
    )
    total = customers.count()
    enough = max(1, math.ceil(min_share * total - 1e-9))

    bought = F.array_distinct(F.transform("purchases", lambda p: F.shiftright(p, 32)))
    usual = customers.select(F.explode(bought).alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("customers"))
    usual = usual.where(F.col("customers") >= enough).join(names, "number")
    level = staged(usual.select(F.array("number").alias("numbers"), F.array("item_category").alias("categories"), "customers"), "frequent-sequences")
    found = level.limit(0)
    while not level.isEmpty():
        longer = staged(_one_longer(level), "longer-sequences")
        passes = batched((tuple(r.numbers) for r in longer.select("numbers").toLocalIterator()), SEQUENCES_PER_PASS)
        counts = [customers.mapInArrow(_follower_counts(sorted(tried)), "numbers array<long>, customers long") for tried in passes]
        if not counts:
            break
        followed = reduce(DataFrame.union, counts).groupBy("numbers").agg(F.sum("customers").alias("customers"))
        level = staged(longer.join(followed.where(F.col("customers") >= enough), "numbers"), "frequent-sequences")
        found = found.union(level)
    return found.select("categories", "customers", (F.col("customers") / F.lit(total)).alias("share"))


def _one_longer(level: DataFrame) -> DataFrame:
    """The sequences that are in ``level`` without their first and without their last category."""
    rest = F.slice("numbers", F.lit(2), F.size("numbers") - 1)
    start = F.slice("numbers", F.lit(1), F.size("numbers") - 1)
    ends = level.select(start.alias("shared"), F.element_at("numbers", -1).alias("number"), F.element_at("categories", -1).alias("category"))
    return level.withColumn("shared", rest).join(ends, "shared").select(
        F.array_append("numbers", F.col("number")).alias("numbers"), F.array_append("categories", F.col("category")).alias("categories")
    )


def _follower_counts(sequences: list[tuple[int, ...]]):
    """A function that counts, for each of the sorted ``sequences``, the customers who follow it."""
    used = {number for sequence in sequences for number in sequence}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sequences), np.int64)
        for batch in batches:
            purchases = batch.column(0)
            numbers, dates = np.divmod(purchases.flatten().to_numpy(), _DATE)
            # Customer and date in one number: the next larger one is the customer's next date.
            dates += np.repeat(np.arange(len(purchases)), purchases.value_lengths().to_numpy()) * _DATE
            order = np.lexsort((dates, numbers))
            numbers, dates = numbers[order], dates[order]
            dates_of = {n: dates[slice(*np.searchsorted(numbers, (n, n + 1)))] for n in used}
            # Sorted sequences share their start with the one before, and so the dates reached there.
            reached, last = [np.arange(len(purchases)) * _DATE], ()
            for i, sequence in enumerate(sequences):
                shared = next((k for k, (a, b) in enumerate(zip(sequence, last)) if a != b), len(last))
                del reached[shared + 1 :]
                for number in sequence[shared:]:
                    reached.append(_next_dates(reached[-1], dates_of[number]))
                totals[i] += len(reached[-1])
                last = sequence
        yield pa.RecordBatch.from_arrays([pa.array(sequences, pa.list_(pa.int64())), pa.array(totals)], ["numbers", "customers"])

    return count


def _next_dates(reached: np.ndarray, dates: np.ndarray) -> np.ndarray:
    """The first of ``dates`` after each of ``reached``, where the same customer has one."""
    at = np.searchsorted(dates, reached, side="right")
    reached, at = reached[at < len(dates)], at[at < len(dates)]
    later = dates[at]
    return later[later // _DATE == reached // _DATE]
