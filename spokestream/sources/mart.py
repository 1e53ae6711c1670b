"""Writing and reading the station mart as headered CSV partitioned by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType)

from spokestream.functions.timefmt import parse_utc_text
from spokestream.sources import versioned

PARTITION_COLUMNS = ["year", "month", "day", "hour", "minute"]
DATA_COLUMNS = ["bikes_available", "docks_available", "is_renting", "is_returning",
                "last_updated", "station_id", "name", "latitude", "longitude"]

# The mart as files hold it: every data column as text, partition values as ints.
MART_TEXT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in DATA_COLUMNS]
    + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS])

# Values are written and read back exactly: quotes escaped by doubling,
# embedded newlines allowed, and no trimming of outer spaces.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_mart(snapshot: DataFrame, root: str, source="") -> str:
    """Publish ``snapshot`` as the mart's new current version: a fresh folder
    under ``root`` holding headered CSV in year/month/day/hour/minute folders.
    Readers switch to it once it is committed, so no stale minute folder of an
    older snapshot shows through and nothing is deleted.  ``source`` names
    the micro-batch in streams, so that a replay writes nothing.  Returns the folder written."""
    writer = (snapshot.repartition(*PARTITION_COLUMNS).write
              .partitionBy(*PARTITION_COLUMNS).options(**CSV_OPTIONS))
    return versioned.write(snapshot.sparkSession, writer, root, source, "csv")


def current_mart_path(spark: SparkSession, root: str) -> str:
    """Folder of the current mart snapshot; a mart written by other tools
    directly under ``root`` (no versions) is read as it is."""
    return versioned.latest_path(spark, root) or root


def read_mart_text(spark: SparkSession, path: str) -> DataFrame:
    """The current mart with data columns as text plus partition values and
    the data file's path and modification time (file source metadata)."""
    df = spark.read.schema(MART_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(current_mart_path(spark, path))
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modified"))


def read_check_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column as text, for the quality checks: they
    select columns by name, so any layout holding station_id, latitude and
    longitude works.  Empty and missing trailing fields read as NULL."""
    return spark.read.option("header", "true").option("mode", "PERMISSIVE").csv(path)


def typed_mart_rows(mart_text: DataFrame) -> DataFrame:
    """Typed view of mart rows; text that does not convert gives NULL."""
    flag = lambda c: (F.when(F.lower(F.trim(F.col(c))) == "true", F.lit(True))
                      .when(F.lower(F.trim(F.col(c))) == "false", F.lit(False)))
    return mart_text.select(
        F.expr("try_cast(trim(bikes_available) as int)").alias("bikes_available"),
        F.expr("try_cast(trim(docks_available) as int)").alias("docks_available"),
        flag("is_renting").alias("is_renting"), flag("is_returning").alias("is_returning"),
        parse_utc_text(F.col("last_updated")).alias("last_updated"),
        F.col("station_id"), F.col("name"),
        F.expr("try_cast(trim(latitude) as double)").alias("latitude"),
        F.expr("try_cast(trim(longitude) as double)").alias("longitude"))


def minute_filter(year: int, month: int, day: int, hour: int, minute: int):
    """Predicate on the five partition columns (pruned to one folder)."""
    return ((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
            & (F.col("hour") == hour) & (F.col("minute") == minute))


def read_mart_minute(spark: SparkSession, path: str, year: int, month: int, day: int,
                     hour: int, minute: int) -> DataFrame:
    """Typed rows of one minute partition; only that folder is listed and read."""
    return typed_mart_rows(read_mart_text(spark, path).where(
        minute_filter(year, month, day, hour, minute)))


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Append metric rows to the metrics table."""
    metrics.write.mode("append").parquet(path)


def typed_text_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart's own CSV read back with the mart's column types."""
    m = read_mart_text(spark, path)
    return m.select(
        F.expr("try_cast(bikes_available as int)").alias("bikes_available"),
        F.expr("try_cast(docks_available as int)").alias("docks_available"),
        (F.lower("is_renting") == "true").alias("is_renting"),
        (F.lower("is_returning") == "true").alias("is_returning"),
        "last_updated", "station_id", "name",
        F.expr("try_cast(latitude as double)").alias("latitude"),
        F.expr("try_cast(longitude as double)").alias("longitude"), *PARTITION_COLUMNS)
