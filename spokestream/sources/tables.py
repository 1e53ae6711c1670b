"""Loading the project's Parquet tables from a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spokestream.session import ensure_conf


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table (``<tables_dir>/<name>.parquet``)."""
    ensure_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


# Session setting: deal bus records out to so many partitions before they are parsed.
# Off by default.  It helps when a dump has fewer row groups than the cluster has cores,
# and costs a shuffle of the raw messages.
BUS_PARTITIONS = "spokestream.bus.partitions"


def bus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "bus_records")
    parts = spark.conf.get(BUS_PARTITIONS, None)
    return records.repartition(int(parts)) if parts else records


def feed_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_config")


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def station_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_mart")


def publish_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "publish_attempts")
