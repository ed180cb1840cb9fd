"""Erasing customers from stored sales while every figure stays the same.

An erased customer's lines get a new random key, the same one on all of them, so
that counts of distinct customers do not change. The new keys are drawn from the
operating system's random source, not derived from the customer, and the table
that links them to the old ones is removed as soon as all copies are written.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast, new_work_dir, staged
from martflow.sources.fs import remove
from martflow.sources.snapshots import read_snapshot, write_snapshot

KEY = "customer_key"


@dataclass
class Erased:
    fact: DataFrame
    dim_customer: DataFrame
    snapshots: str


def _random_keys(batches):
    for batch in batches:
        keys = [f"erased-{secrets.token_hex(16)}" for _ in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.string())], names=["old_key", "new_key"])


def _rekeyed(fact: DataFrame, links: DataFrame) -> DataFrame:
    joined = fact.join(links, fact[KEY] == links["old_key"], "left")
    return joined.select(*[F.coalesce("new_key", KEY).alias(KEY) if c == KEY else F.col(c) for c in fact.columns])


def erase_customers(
    requests: DataFrame, fact: DataFrame, dim_customer: DataFrame, snapshots: str, run_dates: Iterable[str] = ()
) -> Erased:
    """Store the sales with new keys for the customers in ``requests``, the
    customer table without their rows, and the sales snapshots of ``run_dates``
    below the folder ``snapshots`` with the same new keys.

    ``requests`` has a ``customer_key``; repeats count once and NULLs nothing. All
    copies are new: the caller puts them in place of the old ones, which stay
    until then. If a step fails, the links are removed all the same and the job
    can start again, with other keys.
    """
    spark = fact.sparkSession
    asked = requests.select(F.col(KEY).cast("string").alias("old_key")).where("old_key IS NOT NULL").distinct()
    link_folder = new_work_dir(spark, "erasure-links")
    root = new_work_dir(spark, "erased-snapshots")
    try:
        # Stored before use: a task that runs again must not draw other keys.
        asked.mapInArrow(_random_keys, "old_key string, new_key string").write.parquet(link_folder)
        links = bounded_broadcast(spark.read.schema("old_key string, new_key string").parquet(link_folder))
        sales = staged(_rekeyed(fact, links), "erased-sales")
        customers = staged(dim_customer.join(links, dim_customer[KEY] == links["old_key"], "left_anti"), "erased-customers")
        for date in run_dates:
            write_snapshot(_rekeyed(read_snapshot(spark, snapshots, "fct_transactions", date), links), root, "fct_transactions", date)
    finally:
        remove(spark, link_folder)
    return Erased(sales, customers, root)
