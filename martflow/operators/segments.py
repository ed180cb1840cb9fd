"""Customer segments by recency, frequency and monetary value (RFM).

Per customer: recency = days from the last purchase day to the last day of
the data; frequency = distinct purchase days; monetary = total revenue. Each
is scored 1-5 against quintile boundaries estimated over all customers with
one mergeable-sketch aggregate (only the 12 boundaries reach the driver), and
the three scores name a segment. Known customers without purchases form
their own segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.star import hour_dates
from martflow.session import bounded_broadcast, shared_dir

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment names, checked in this order.
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 3"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2 AND f_score <= 2"),
)
OTHER_SEGMENT = "needs_attention"
NO_PURCHASE_SEGMENT = "no_purchases"


def purchase_profile(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per non-NULL customer: last purchase day, distinct purchase days,
    lines and revenue (lines without a known day still count to revenue)."""
    lines = (
        fact.where(F.col("customer_key").isNotNull())
        .select("customer_key", "time_key", "total_price")
        .join(bounded_broadcast(hour_dates(dim_time)), "time_key", "left")
    )
    return lines.groupBy("customer_key").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("transaction_date").alias("frequency"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("total_price"), F.lit(0)).alias("monetary"),
    )


def _score(value: F.Column, bounds: list, higher_is_better: bool = True) -> F.Column:
    above = sum(F.when(value > F.lit(b), 1).otherwise(0) for b in bounds)
    below = sum(F.when(value < F.lit(b), 1).otherwise(0) for b in bounds)
    return (F.lit(1) + (above if higher_is_better else below)).cast("int")


def rfm_segments(fact: DataFrame, dim_time: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer (purchasing or known): the three measures, their
    1-5 scores and the segment."""
    shared_dir(fact.sparkSession)
    profile = purchase_profile(fact, dim_time).checkpoint(eager=True)
    last_day = profile.agg(F.max("last_purchase")).first()[0]
    recency = F.date_diff(F.lit(last_day), F.col("last_purchase")) if last_day else F.lit(None)
    measured = profile.withColumn("recency_days", recency.cast("int"))
    bounds = measured.agg(
        F.percentile_approx("recency_days", QUINTILES).alias("r"),
        F.percentile_approx("frequency", QUINTILES).alias("f"),
        F.percentile_approx("monetary", QUINTILES).alias("m"),
    ).first()
    r_b, f_b, m_b = (list(bounds[k] or []) for k in ("r", "f", "m"))
    scored = measured.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        F.when(F.col("recency_days").isNotNull(), _score(F.col("recency_days"), r_b, False)).alias("r_score"),
        _score(F.col("frequency"), f_b).alias("f_score"),
        _score(F.col("monetary"), m_b).alias("m_score"),
    )
    segment = F.lit(OTHER_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    scored = scored.withColumn("segment", segment)
    known = (
        dim_customer.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    )
    return scored.join(known, "customer_key", "full_outer").select(
        "customer_key",
        "recency_days",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0)).cast("bigint").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.coalesce("segment", F.lit(NO_PURCHASE_SEGMENT)).alias("segment"),
    )
