"""Headed comma-separated seed files for the star tables.

Format: a header line; fields quoted with double quotes when needed, a
double quote inside a field written twice; an unquoted empty field is NULL
and a quoted empty field (``""``) is the empty string. Outer spaces, the
text ``None`` and any Unicode text survive unchanged.

Loading maps columns by position to the table's schema and fails the whole
load on a malformed or mistyped value (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Read-side marker for "no value". Spark hands an unquoted empty field to the
# parser as this marker, while a quoted empty field stays "", so the two are
# told apart. The marker itself never appears in a written file.
_NULL_MARKER = "\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path`` (replacing them)."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def load_seed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Typed rows of the CSV files under ``path``.

    ``multi_line`` allows line breaks inside quoted fields; each file is then
    read by one task, so write seeds as several files for parallel loads."""
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            enforceSchema="true",
            quote='"',
            escape='"',
            nullValue=_NULL_MARKER,
            mode="FAILFAST",
            multiLine=str(multi_line).lower(),
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            encoding="UTF-8",
        )
        .csv(path)
    )


def null_cells(df: DataFrame) -> F.Column:
    """Total NULL cells across all columns of ``df`` (as an aggregate)."""
    return sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).cast("bigint")
