"""Query plans: each function takes ``(spark, tables_dir)`` and returns the
result DataFrame of one job, reading the project's tables from that folder."""
