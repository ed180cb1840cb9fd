"""Declarative data-quality rules, scores and the publish gate.

Scores run from 0 to 100 and higher is better:

* ``{table}_schema_validity``: 100 if the table's set of column names equals
  the expected set (case-sensitive; order and types ignored), else 0.
* ``{table}_null_{column}``: percent of rows where the column is not NULL.
* ``{table}_negative_{column}``: percent of rows where the column is > 0
  (NULL, zero and negative fail; NaN counts as above 0).

Each percent is ``passing / rows * 100``, unrounded, and 0 for an empty table.
All row rules of one table are computed by a single aggregate, so each table
is scanned once, reading only the ruled columns; only the score rows (one per
rule) ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow import schemas
from martflow.functions.scoring import guarded_percent
from martflow.session import bounded_broadcast

DEFAULT_THRESHOLD = 90.0


@dataclass(frozen=True)
class TableRules:
    """The expected columns and the row rules of one table."""

    columns: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    check_schema: bool = True


# The rule set of the daily extract: 18 metrics over three tables.
RETAIL_RULES: dict[str, TableRules] = {
    "fct_transactions": TableRules(
        columns=tuple(schemas.FCT_TRANSACTIONS.names),
        not_null=("customer_key", "item_key", "time_key", "quantity", "unit_price", "total_price"),
        positive=("quantity", "unit_price", "total_price"),
    ),
    "dim_item": TableRules(
        columns=tuple(schemas.DIM_ITEM.names),
        not_null=("item_key", "desc", "item_name", "unit_price"),
        positive=("unit_price",),
    ),
    "dim_time": TableRules(
        columns=tuple(schemas.DIM_TIME.names),
        not_null=("time_key",),
    ),
}


def all_column_rules(
    tables: dict[str, DataFrame], positive: dict[str, tuple[str, ...]]
) -> dict[str, TableRules]:
    """Completeness of every column of every table, plus the given positivity
    rules; no schema score."""
    return {
        name: TableRules(
            columns=tuple(df.columns),
            not_null=tuple(df.columns),
            positive=positive.get(name, ()),
            check_schema=False,
        )
        for name, df in tables.items()
    }


RETAIL_POSITIVE = {
    "fct_transactions": ("quantity", "unit_price", "total_price"),
    "dim_item": ("unit_price",),
}


def schema_validity(df: DataFrame, rules: TableRules) -> float:
    """100.0 if the column-name sets are equal, else 0.0 (metadata only)."""
    return 100.0 if set(df.columns) == set(rules.columns) else 0.0


def only(rules: dict[str, TableRules], schema=False, not_null=False, positive=False) -> dict[str, TableRules]:
    """``rules`` reduced to the chosen kinds; tables without any are left out."""
    kept = {
        name: replace(
            r,
            check_schema=schema and r.check_schema,
            not_null=r.not_null if not_null else (),
            positive=r.positive if positive else (),
        )
        for name, r in rules.items()
    }
    return {name: r for name, r in kept.items() if r.check_schema or r.not_null or r.positive}


def schema_scores(tables: dict[str, DataFrame], rules: dict[str, TableRules]) -> DataFrame:
    """The schema score of every table, from column names alone."""
    rows = [
        (name, f"{name}_schema_validity", schema_validity(tables[name], r)) for name, r in rules.items() if r.check_schema
    ]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "table_name string, metric string, value double")


def _score(table: str, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
    )


def profile_table(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    """All scores of one table as ``(table_name, metric, value)`` rows.

    A ruled column that the table lacks scores 0, so the failure is recorded
    instead of stopping the run before any score is stored.
    """
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(rules.not_null):
        if c in present:
            aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
    for i, c in enumerate(rules.positive):
        if c in present:
            aggs.append(F.count_if(F.col(c) > 0).alias(f"_pos{i}"))
    counts = df.agg(*aggs)

    rows = F.col("_rows")
    scores = []
    if rules.check_schema:
        scores.append(_score(table, f"{table}_schema_validity", F.lit(schema_validity(df, rules))))
    for i, c in enumerate(rules.not_null):
        value = guarded_percent(F.col(f"_nn{i}"), rows) if c in present else F.lit(0.0)
        scores.append(_score(table, f"{table}_null_{c}", value))
    for i, c in enumerate(rules.positive):
        value = guarded_percent(F.col(f"_pos{i}"), rows) if c in present else F.lit(0.0)
        scores.append(_score(table, f"{table}_negative_{c}", value))
    return counts.select(F.inline(F.array(*scores)))


def profile(tables: dict[str, DataFrame], rules: dict[str, TableRules]) -> DataFrame:
    """Scores of every table in ``rules`` (one scan per table), unioned."""
    unknown = [name for name in tables if name not in rules]
    if unknown:
        raise KeyError(f"no quality rules for table(s): {', '.join(unknown)}")
    parts = [profile_table(tables[name], name, rules[name]) for name in rules if name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sampled_profile(
    tables: dict[str, DataFrame],
    rules: dict[str, TableRules],
    fraction: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """Estimated scores from an independent Bernoulli sample of each table's
    rows; the schema score still uses the full schema."""
    sampled = {name: df.sample(withReplacement=False, fraction=fraction, seed=seed) for name, df in tables.items()}
    return profile(sampled, rules)


def failed_metrics(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scores strictly below the threshold (exactly the threshold passes)."""
    return metrics.where(F.col("value") < F.lit(threshold))


class QualityGateError(RuntimeError):
    """Raised when any score is below the threshold; lists every failure."""

    def __init__(self, failures: list[tuple[str, str, float]], threshold: float, metrics=None):
        self.failures = failures
        self.threshold = threshold
        self.metrics = metrics
        listing = ", ".join(f"{t}.{m} = {v:.4f}" for t, m, v in failures)
        super().__init__(f"data quality below {threshold:g}: {listing}")


def gate(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Raise ``QualityGateError`` listing every failing score, else return.

    Only the failing score rows (at most one per rule) are collected."""
    failures = [
        (r["table_name"], r["metric"], float(r["value"]))
        for r in failed_metrics(metrics, threshold).collect()
    ]
    if failures:
        raise QualityGateError(sorted(failures, key=lambda f: f[1]), threshold, metrics)


def metrics_report(metrics: DataFrame) -> DataFrame:
    """One record per table: ``table_name`` and a map from metric to score.
    The map holds at most one entry per rule of the table."""
    return metrics.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")
    )


def gated_loads(loads: DataFrame, history: DataFrame, metrics: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``loads`` with ``covered``: whether some attempt in the score history
    passed on the UTC day of the row's ``updated_at``, at that moment or before.
    An attempt passes with all ``metrics`` scores, none below the threshold."""
    second = F.unix_seconds("processed_at")
    first_pass = (
        history.groupBy("dag_id", "processed_at")
        .agg(F.count_distinct("metric").alias("_metrics"), F.min("value").alias("_least"))
        .where((F.col("_metrics") == metrics) & (F.col("_least") >= threshold))
        .groupBy(F.floor(second / 86400).alias("_day"))
        .agg(F.min("processed_at").alias("_passed_at"))
    )
    day = F.floor(F.col("updated_at") / 86400)
    covered = F.coalesce(F.timestamp_seconds("updated_at") >= F.col("_passed_at"), F.lit(False))
    joined = loads.withColumn("_day", day).join(bounded_broadcast(first_pass), "_day", "left")
    return joined.select(*loads.columns, covered.alias("covered"))
