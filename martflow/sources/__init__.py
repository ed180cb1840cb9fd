"""Readers and writers: Parquet tables, dated snapshots, CSV seeds, JDBC,
warehouse tables and JSON reports."""
