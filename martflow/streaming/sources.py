"""Stream sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import read_table


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` (one file or a folder of files) as a
    file stream, with the schema of the files already there.

    The path is written as a one-choice glob (``{name.parquet}``): a glob
    makes the stream source list matching entries itself, which works both
    for a single file and for a folder that keeps receiving files."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def stream_folder(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landing folder as a file stream (new files are new rows)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
