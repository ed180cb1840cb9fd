"""The jobs users run. Each public job takes ``(spark, tables_dir)``, reads the
tables it needs from ``tables_dir`` and returns a DataFrame; jobs that write
put their files in a fresh folder under the session's shared folder."""
