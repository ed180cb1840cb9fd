"""martflow: a Spark-native retail data-mart pipeline.

It extracts a retail star schema, scores it against declarative data-quality
rules, stages dated snapshots, builds a daily revenue/units/customers summary
per cleaned item category, and publishes it into a warehouse table where the
newest row per key wins. Every step is a DataFrame plan that Spark optimises
and distributes; only small metric rows ever reach the driver.

Layout:
    functions/  column expressions (label cleaning, dates, scores, sink casts)
    sources/    readers and writers (Parquet tables, snapshots, CSV, JDBC,
                warehouse tables, JSON reports)
    operators/  DataFrame -> DataFrame building blocks (star joins, quality
                rules, latest-per-key, integrity checks, analytics)
    plans/      the jobs users run, each taking (spark, tables_dir)
    streaming/  Structured Streaming versions of the daily jobs
"""

__version__ = "0.1.0"
