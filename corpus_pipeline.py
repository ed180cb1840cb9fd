"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact copies, then near duplicates; personal data is
masked in what remains, and the texts are packed into token sequences. Each
stage's result is written to the shared folder and read again by the next, so a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import jobs
from martflow.session import staged
from martflow.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("exact_dedup", jobs.without_copies),
    ("near_dedup", jobs.without_near_duplicates),
    ("personal_data", jobs.without_personal_data),
    ("packing", jobs.in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
