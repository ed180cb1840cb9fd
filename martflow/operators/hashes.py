"""Finding the few rows of a large table that matter, by their hashes.

Only hashes are moved to tell which rows those are. A filter of bounded size then
marks them where they lie. It misses none of them but marks some others too, so
whoever uses it compares the marked rows in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import staged

# The filter's 32 MB are broadcast as rows of 16 words of 64 bits.
FILTER_BITS = 1 << 28
_WORDS = 16


def row_hash(columns: list[str]) -> F.Column:
    """A 64-bit hash of a row. Spark's hash skips NULLs, so it also gets their places."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def marked(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true where the hash of the row is in
    ``hashes`` (one column, ``row_hash``), and for a few other rows."""
    bit = F.pmod("row_hash", F.lit(FILTER_BITS))
    block = F.shiftright(bit, 10).alias("_block")
    word, place = F.shiftright(bit, 6) % _WORDS, (bit % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = F.array(*[F.bit_or(F.when(word == i, mask)) for i in range(_WORDS)])
    blocks = staged(hashes.groupBy(block).agg(words.alias("_words")), "hash-filter")
    found = F.getbit(F.get("_words", word.cast("int")), place) == 1
    placed = rows.withColumn("row_hash", row_hash(rows.columns)).withColumn("_block", block)
    joined = placed.join(F.broadcast(blocks), "_block", "left")
    return joined.select(*rows.columns, F.coalesce(found, F.lit(False)).alias("marked"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once. Only rows that may have a copy are moved."""
    hashes = rows.select(row_hash(rows.columns).alias("row_hash"))
    repeated = hashes.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    both = marked(rows, repeated)
    return both.where(~F.col("marked")).drop("marked").union(both.where("marked").drop("marked").distinct())
