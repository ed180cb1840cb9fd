"""Items that the same customers buy.

Counting shared customers means listing the item pairs of each customer, and a
customer who buys nearly everything, such as the walk-in account, would list
nearly every pair there is. The few customers with the most items are therefore
kept out of the listing. Each item carries them as bits of a mask, and the bits
that two masks have in common are added to the pair's count afterwards.

Pairs that only these customers link are not listed either, except those that
can be among an item's best: with the same number of common bits, the partner
with fewer buyers is always the closer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast, staged

# Customers counted through masks instead of pairs.
MASKED_CUSTOMERS = 8
# The pairs of a customer with more items than this are listed by several tasks.
SPLIT_ITEMS = 1000


def also_bought(fact: DataFrame, top: int = 10, masked: int = MASKED_CUSTOMERS, split_items: int = SPLIT_ITEMS) -> DataFrame:
    """For every item, the ``top`` items whose buyers overlap most with its own.

    ``similarity`` is the share of customers who bought both among those who
    bought either; equal ones are ordered by shared customers, then by key.
    Lines without item or customer are left out, and repeated lines count once.
    """
    bought = staged(
        fact.where(F.col("item_key").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", "item_key")
        .distinct(),
        "bought-items",
    )
    baskets = staged(bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("items")), "basket-sizes")
    broadest = [r[0] for r in baskets.orderBy(F.desc("items"), "customer_key").limit(masked).collect()]
    bit = F.lit(0)
    for i, customer in enumerate(broadest):
        bit = F.when(F.col("customer_key") == customer, 1 << i).otherwise(bit)
    items = staged(
        bought.groupBy("item_key").agg(F.count(F.lit(1)).alias("buyers"), F.sum(bit).alias("mask")), "item-buyers"
    )
    listed = _listed_pairs(bought.where(~F.col("customer_key").isin(broadest)), baskets, split_items)
    pairs = listed.unionByName(_masked_pairs(items, top)).groupBy("item_key", "other_item_key").agg(F.sum("n").alias("n"))

    sides = bounded_broadcast(items)
    others = sides.select(F.col("item_key").alias("other_item_key"), F.col("buyers").alias("other_buyers"), F.col("mask").alias("other_mask"))
    counted = (
        pairs.join(sides, "item_key")
        .join(others, "other_item_key")
        .withColumn("shared_customers", F.col("n") + F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))))
    )
    either = F.col("buyers") + F.col("other_buyers") - F.col("shared_customers")
    directions = F.array(
        F.struct("item_key", "other_item_key"),
        F.struct(F.col("other_item_key").alias("item_key"), F.col("item_key").alias("other_item_key")),
    )
    both_ways = counted.select(
        F.explode(directions).alias("pair"), "shared_customers", (F.col("shared_customers") / either).alias("similarity")
    ).select("pair.*", "shared_customers", "similarity")
    order = Window.partitionBy("item_key").orderBy(F.desc("similarity"), F.desc("shared_customers"), "other_item_key")
    ranked = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_key", "rank", "other_item_key", "shared_customers", "similarity")


def _listed_pairs(bought: DataFrame, baskets: DataFrame, split_items: int) -> DataFrame:
    """Each pair of items with ``n``, the customers in ``bought`` who have both.

    One side of a large basket is dealt over several parts and the other is
    copied to each, so that no task lists all pairs of one customer."""
    large = baskets.where(F.col("items") > split_items).select(
        "customer_key", F.ceil(F.col("items") / split_items).cast("int").alias("parts")
    )
    parted = bought.join(bounded_broadcast(large), "customer_key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = parted.select("customer_key", F.pmod(F.xxhash64("item_key"), "parts").cast("int").alias("part"), "item_key")
    other = parted.select(
        "customer_key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_key").alias("other_item_key")
    )
    return (
        one.join(other, ["customer_key", "part"])
        .where(F.col("item_key") < F.col("other_item_key"))
        .groupBy("item_key", "other_item_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _masked_pairs(items: DataFrame, top: int) -> DataFrame:
    """Pairs that share masked customers and may be among an item's best, with
    ``n`` = 0. For each mask and number of common bits these are the ``top``
    items with the fewest buyers, and one more in case the item is one of them."""
    fewest = Window.partitionBy("mask").orderBy("buyers", "item_key")
    leaders = staged(
        items.where(F.col("mask") > 0).withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= top + 1),
        "mask-leaders",
    )
    bits = F.explode(F.filter(F.sequence(F.lit(0), F.lit(62)), lambda i: F.getbit("mask", i) == 1)).alias("bit")
    masks = leaders.select("mask").distinct().select("mask", bits)
    partners = leaders.select(F.col("item_key").alias("partner"), "buyers", bits)
    common = masks.join(partners, "bit").groupBy("mask", "partner", "buyers").agg(F.count(F.lit(1)).alias("common"))
    closest = Window.partitionBy("mask", "common").orderBy("buyers", "partner")
    best = common.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= top + 1)
    return (
        items.join(bounded_broadcast(staged(best.select("mask", "partner"), "mask-partners")), "mask")
        .where(F.col("item_key") != F.col("partner"))
        .select(
            F.least("item_key", "partner").alias("item_key"),
            F.greatest("item_key", "partner").alias("other_item_key"),
            F.lit(0).cast("long").alias("n"),
        )
    )
