"""Names that differ by at most two typing errors.

Two texts within two edits become equal if up to two characters are deleted from
each. So every name is filed under all texts left by up to two deletions, and
names that share one are compared exactly. Few names share such a text, also
where a first or last name is very common. In long names, where that would be
many texts, two edits leave one of three parts as it was; those are filed under
their parts, and looked up under what stands at the same place, give or take two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import staged

MAX_EDITS = 2
# Names of up to so many characters are filed under their deletions.
SHORT = 40


def compared_name(name) -> Column:
    """The name without outer spaces and with A to Z in lower case; NULL if nothing is left."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.trim(name, F.lit(" ")), upper, upper.lower()), F.lit(""))


def _without(text, at) -> Column:
    return F.concat(F.left(text, at - 1), F.substr(text, at + 1))


def _deletions(name) -> Column:
    """The name and all that is left of it by one or two deletions, as hashes."""
    length = F.length(name)
    one = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(i.alias("at"), _without(name, i).alias("text")))
    # The second deletion is never before the first, so each pair is deleted once.
    two = F.transform(
        one,
        lambda first: F.when(
            first["at"] < length,
            F.transform(F.sequence(first["at"], length - 1), lambda j: _without(first["text"], j)),
        ).otherwise(F.array().cast("array<string>")),
    )
    texts = F.concat(F.array(name), F.transform(one, lambda first: first["text"]), F.flatten(two))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def _parts(name, lengths, shifts) -> Column:
    """Hashes of the three parts that a name of each of ``lengths`` more characters
    would have, read from ``name`` at each of ``shifts``."""
    keys = []
    for more in lengths:
        length = F.length(name) + more
        size = F.floor(length / 3).cast("int")
        for part in range(3):
            width = length - 2 * size if part == 2 else size
            for shift in shifts:
                at = 1 + part * size + shift
                keys.append(F.when(at > 0, F.xxhash64(F.lit(part), length, F.substr(name, F.greatest(at, F.lit(1)), width))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def near_names(names: DataFrame) -> DataFrame:
    """``name_a``, ``name_b`` and ``edits`` for each pair of different names in the
    column ``name`` with one or two inserted, deleted or replaced characters;
    ``name_a`` comes first in code-point order. NULL and repeated names don't matter."""
    names = staged(names.select("name").dropna().distinct(), "names")
    # A name grows to a hundred rows and more. So names are dealt out first, and the
    # rows are joined by a shuffle: the size of the stored names hides theirs.
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
    short, long = F.length("name") <= SHORT + MAX_EDITS, F.length("name") > SHORT
    steps = range(-MAX_EDITS, MAX_EDITS + 1)
    filed = names.where(short).select("name", F.explode(_deletions(F.col("name"))).alias("key"))
    candidates = filed.hint("merge").join(filed.withColumnRenamed("name", "other"), "key").where(F.col("name") < F.col("other")).select("name", "other")
    parts = names.where(long).select("name", F.explode(_parts(F.col("name"), [0], [0])).alias("key"))
    looked_up = names.where(long).select(F.col("name").alias("other"), F.explode(_parts(F.col("name"), steps, steps)).alias("key"))
    long_pairs = parts.hint("merge").join(looked_up, "key").where(F.col("name") != F.col("other"))
    candidates = candidates.union(long_pairs.select(F.least("name", "other"), F.greatest("name", "other")))
    edits = F.levenshtein("name", "other", MAX_EDITS)
    return (
        candidates.distinct()
        .select(F.col("name").alias("name_a"), F.col("other").alias("name_b"), edits.alias("edits"))
        .where(F.col("edits") > 0)
    )


def customer_name_matches(dim_customer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of near names with the number of customers who have each, and the
    stored customer keys of each matched name (``name``, ``customer_key``)."""
    rows = dim_customer.select(compared_name(F.col("name")).alias("name"), "customer_key").dropna()
    named = staged(rows.distinct(), "customer-names")
    pairs = staged(near_names(named), "near-names")
    matched = pairs.select("name_a").union(pairs.select("name_b")).distinct().withColumnRenamed("name_a", "name")
    keys = staged(named.join(matched, "name", "left_semi"), "matched-customers")
    counts = keys.groupBy("name").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("name").alias(f"name_{side}"), F.col("customers").alias(f"customers_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "customers_a", "customers_b"), keys
