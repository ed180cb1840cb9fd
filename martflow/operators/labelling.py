"""Proposed categories for items, learned from the names of labelled items.

A naive Bayes model over the words of an item's name and its unit. All counts
are grouped aggregates. When an item is scored, the labels of rows with its own
key are taken out of the counts, so predictions for labelled items show how good
those for the others are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.labels import clean_category
from martflow.session import bounded_broadcast, staged

# Count given to a word that a category's items never have.
UNSEEN = 0.05


def predicted_categories(dim_item: DataFrame) -> DataFrame:
    """One row per item row: ``item_key``, ``item_name``, ``item_category`` and
    ``predicted_category``, a category of some labelled row. It is NULL only if
    no row is labelled. An item is compared with the categories that share a
    word or the unit with it; if there is none without the
    labels of its own key, it gets the most frequent of the others."""
    category = clean_category("desc")
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce("item_name", F.lit(""))), r"[\s0-9]+")), "")
    rows = staged(
        dim_item.select(
            F.monotonically_increasing_id().alias("row"),
            "item_key",
            "item_name",
            category.alias("item_category"),
            F.array_append(words, F.concat(F.lit("unit "), F.coalesce("unit", F.lit("")))).alias("words"),
        ),
        "item-words",
    )
    labelled = rows.where(F.trim("item_category") != "")
    own_sizes = staged(labelled.groupBy("item_key", "item_category").agg(F.count(F.lit(1)).alias("own_items")), "key-labels")
    sizes = staged(own_sizes.groupBy("item_category").agg(F.sum("own_items").alias("items")), "category-sizes")
    own = staged(
        labelled.select("item_key", "item_category", F.explode("words").alias("word"))
        .groupBy("item_key", "item_category", "word")
        .agg(F.count(F.lit(1)).alias("own")),
        "category-words",
    )
    totals = staged(own.groupBy("word", "item_category").agg(F.sum("own").alias("total")), "word-totals")
    asked = rows.select("row", "item_key", F.size("words").alias("size"), F.explode("words").alias("word"))
    counted = _with_own(asked.join(bounded_broadcast(totals), "word"), own, ["word"])
    n = F.col("total") - F.coalesce("own", F.lit(0))
    fits = counted.where(n > 0).groupBy("row", "item_key", "item_category", "size").agg(F.sum(F.log((n + UNSEEN) / UNSEEN)).alias("fit"))
    scores = _with_own(fits.join(bounded_broadcast(sizes), "item_category"), own_sizes, []).withColumn(
        "items", F.col("items") - F.coalesce("own_items", F.lit(0))
    )
    score = F.col("fit") + F.log("items") - F.col("size") * F.log(F.col("items") + 1)
    best = (
        scores.where(F.col("items") > 0)
        .groupBy("row")
        .agg(F.max(F.struct(score.alias("score"), "item_category"))["item_category"].alias("predicted"))
    )
    return (
        rows.join(best, "row", "left")
        .withColumnRenamed("item_key", "key")
        .join(_usual_categories(own_sizes, sizes), F.col("key").eqNullSafe(F.col("item_key")), "left")
        .join(sizes.agg(F.max(F.struct("items", "item_category"))["item_category"].alias("largest")), F.lit(True))  # one row
        .select(
            F.col("key").alias("item_key"),
            "item_name",
            "item_category",
            F.coalesce("predicted", "usual", "largest").alias("predicted_category"),
        )
    )


def _usual_categories(own_sizes: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each key with labels, the most frequent category without its own labels."""
    most = own_sizes.groupBy("item_key").count().agg(F.max("count")).first()[0] or 0
    first = sizes.orderBy(F.desc("items"), F.desc("item_category")).limit(most + 1)
    first = first.agg(F.collect_list(F.struct("items", "item_category")).alias("first"))
    own = (
        own_sizes.join(bounded_broadcast(sizes), "item_category")
        .groupBy("item_key")
        .agg(F.collect_list(F.struct((F.col("items") - F.col("own_items")).alias("items"), "item_category")).alias("own"))
    )
    others = F.filter("first", lambda c: ~F.exists("own", lambda o: o["item_category"] == c["item_category"]))
    left = F.filter(F.concat("own", others), lambda c: c["items"] > 0)
    return own.join(first, F.lit(True)).select("item_key", F.array_max(left)["item_category"].alias("usual"))  # one row


def _with_own(rows: DataFrame, own: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the counts that come from their own key's labels."""
    names = ["item_category", *names]
    own = own.select(F.col("item_key").alias("_key"), *[F.col(c).alias(f"_{c}") for c in names], own.columns[-1])
    same = F.col("item_key").eqNullSafe(F.col("_key"))
    for name in names:
        same = same & (F.col(name) == F.col(f"_{name}"))
    return rows.join(own, same, "left").drop("_key", *[f"_{c}" for c in names])
