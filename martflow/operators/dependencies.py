"""Columns of a table that determine other columns, but for a few rows.

A set of columns determines another column if rows that agree in the set also
agree in the column, once at most ``TOLERANCE`` of all rows are left out. The
search goes through the sets by size. A set is tried only if none within it
determines the column already, and all sets of a size are tested in one pass.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import staged

TOLERANCE = 0.01
_FOUND = "table_name string, determinant array<string>, dependent string, breaking_rows long"


def _coded(table: DataFrame, *more) -> DataFrame:
    """``codes``, one 64-bit digest for the value of each column in order of their
    names, and the columns ``more``. NULL has a code of its own."""
    codes = [F.xxhash64(F.to_json(F.struct(F.col(f"`{c}`").alias("v")), {"ignoreNullFields": "false"})) for c in sorted(table.columns)]
    return table.select(F.array(*codes).alias("codes"), *more)


def _with_rules(rows: DataFrame, names: list[str], rules: list[tuple]) -> DataFrame:
    """Every row once for each rule, a pair (columns, dependent): the rule's
    number, 96 bits that stand for the columns' values, and the dependent's code."""
    at = {name: i for i, name in enumerate(names)}
    known = [
        F.struct(F.lit(i).alias("rule"), F.array(*[F.lit(at[c]) for c in x]).cast("array<int>").alias("of"), F.lit(at[a]).alias("to"))
        for i, (x, a) in enumerate(rules)
    ]
    chosen = rows.select("*", F.explode(F.array(*known)).alias("one")).select(
        "one.rule", F.transform("one.of", lambda i: F.get("codes", i)).alias("of"), F.get("codes", F.col("one.to")).alias("value"), *rows.columns
    )
    return chosen.withColumns({"key": F.xxhash64("of"), "key2": F.hash("of")}).drop("of")


def _kept_rows(rows: DataFrame, names: list[str], rules: list[tuple]) -> dict[int, int]:
    """Per rule, how many rows can stay: of each group those with the most frequent value."""
    counts = _with_rules(rows, names, rules).groupBy("rule", "key", "key2", "value").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.groupBy("rule", "key", "key2").agg(F.max("n").alias("n")).groupBy("rule").agg(F.sum("n").alias("n"))
    return {r["rule"]: r["n"] for r in kept.collect()}


def dependencies(table: DataFrame, tolerance: float = TOLERANCE) -> list[tuple[tuple, str, int]]:
    """All (columns, dependent, breaking rows) of ``table``: the smallest sets that
    determine a column, and the fewest rows to leave out. The empty set determines
    a column with nearly always the same value; in an empty table that is each."""
    names = sorted(table.columns)
    # Every row is read once for each rule, so even a small table is worth spreading.
    rows = staged(_coded(table).repartition(table.sparkSession.sparkContext.defaultParallelism), "column-codes")
    total = rows.count()
    found: list[tuple[tuple, str, int]] = []
    for size in range(len(names)):
        rules = [
            (x, a)
            for a in names
            for x in combinations([c for c in names if c != a], size)
            if not any(b == a and set(y) <= set(x) for y, b, _ in found)
        ]
        if not rules:
            break
        kept = _kept_rows(rows, names, rules)
        broken = [(x, a, total - kept.get(i, 0)) for i, (x, a) in enumerate(rules)]
        found += [rule for rule in broken if rule[2] <= tolerance * total]
    return found


def breaking_rows(table: DataFrame, rules: list[tuple]) -> DataFrame:
    """The rows that break each rule (columns, dependent): ``determinant``,
    ``dependent`` and the row's columns as text in ``broken``. In each group the most
    frequent value is right, of equals that of the first row; the others break the rule."""
    if not rules:
        return table.sparkSession.createDataFrame([], "determinant array<string>, dependent string, broken string")
    whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns]), {"ignoreNullFields": "false"})
    rows = _with_rules(_coded(table, whole.alias("broken")), sorted(table.columns), rules).drop("codes")
    group = ["rule", "key", "key2"]
    counts = rows.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"), F.min("broken").alias("least"))
    right = counts.groupBy(*group).agg(F.min(F.struct((-F.col("n")).alias("less"), "least", "value"))["value"].alias("right"))
    listed = table.sparkSession.createDataFrame(
        [(i, list(x), a) for i, (x, a) in enumerate(rules)], "rule int, determinant array<string>, dependent string"
    )
    return (
        rows.join(right, group)
        .where(F.col("value") != F.col("right"))
        .join(F.broadcast(listed), "rule")  # one row a rule
        .select("determinant", "dependent", "broken")
    )


def table_dependencies(tables: dict[str, DataFrame], tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """The dependencies of all ``tables``, and the stored rows that break them."""
    listed, broken = [], None
    for name, table in tables.items():
        found = dependencies(table, tolerance)
        listed += [(name, list(x), a, n) for x, a, n in found]
        rows = breaking_rows(table, [(x, a) for x, a, n in found if n]).select(F.lit(name).alias("table_name"), "*")
        broken = rows if broken is None else broken.union(rows)
    return next(iter(tables.values())).sparkSession.createDataFrame(listed, _FOUND), staged(broken, "breaking-rows")
