"""Health checks over the station mart: freshness, duplicated ids and rows
missing both coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestream.sources.mart import PARTITION_COLUMNS

FRESHNESS_LIMIT_MINUTES = 5.0

METRIC_FRESHNESS = "has_station_mart_updated"
METRIC_DUPLICATES = "duplicate_station_id_count"
METRIC_MISSING = "null_latitude_longitude_count"


def missing_both_coordinates(mart: DataFrame) -> Column:
    """Both coordinates null; a single null or '0.0' does not count."""
    return F.col("latitude").isNull() & F.col("longitude").isNull()


def duplicate_station_ids(mart: DataFrame) -> DataFrame:
    """Each station_id (NULL being one value) on more than one row."""
    return (mart.groupBy("station_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def duplicate_station_id_count(mart: DataFrame) -> DataFrame:
    """Number of duplicated ids (an id on three rows adds one)."""
    return duplicate_station_ids(mart).agg(F.count(F.lit(1)).alias("duplicated_ids"))


def null_latitude_longitude_count(mart: DataFrame) -> DataFrame:
    return mart.agg(F.count_if(missing_both_coordinates(mart)).cast("bigint").alias("missing_both"))


def age_minutes(now: Column, newest_write: Column) -> Column:
    """Fractional minutes between two timestamps (negative if now is earlier)."""
    return (F.unix_micros(now) - F.unix_micros(newest_write)) / F.lit(60_000_000.0)


def freshness(mart: DataFrame, now: Column) -> DataFrame:
    """Age of the newest data file and whether it exceeds the limit.
    An empty mart has no newest write and counts as stale."""
    newest = mart.agg(F.max("file_modified").alias("newest_write"))
    age = age_minutes(now, F.col("newest_write"))
    return newest.select("newest_write", age.alias("age_minutes"),
                         F.coalesce(age > FRESHNESS_LIMIT_MINUTES, F.lit(True)).alias("is_stale"))


def health_report(mart: DataFrame, now: Column, source: str = "station_mart") -> DataFrame:
    """The three metrics from one scan of the mart, as named metric rows.

    A per-id aggregate carries the row count, newest write and missing-both
    count of each id; a second, per-id-sized aggregate folds them into the
    three numbers, which ``stack`` turns into rows."""
    per_id = mart.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("file_modified").alias("newest"),
        F.count_if(missing_both_coordinates(mart)).alias("missing"))
    totals = per_id.agg(
        F.max("newest").alias("newest_write"),
        F.count_if(F.col("n") > 1).cast("double").alias("dups"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("double").alias("missing"))
    age = age_minutes(now, F.col("newest_write"))
    stale = F.coalesce(age > FRESHNESS_LIMIT_MINUTES, F.lit(True))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit(METRIC_FRESHNESS).alias("metric"), age.alias("value"), stale.alias("is_stale")),
        F.struct(F.lit(METRIC_DUPLICATES).alias("metric"), F.col("dups").alias("value"),
                 F.lit(None).cast("boolean").alias("is_stale")),
        F.struct(F.lit(METRIC_MISSING).alias("metric"), F.col("missing").alias("value"),
                 F.lit(None).cast("boolean").alias("is_stale")),
    )).alias("m"))
    return rows.select("m.metric", "m.value", "m.is_stale",
                       F.lit(source).alias("source"), now.alias("measured_at"))


def minute_history(mart: DataFrame) -> DataFrame:
    """Each station's minute folders with their rows and write times, whether a
    later folder replaces them and when that one was first written."""
    folders = mart.where(F.col("station_id").isNotNull()).groupBy("station_id", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("file_modified").alias("first_written"),
        F.max("file_modified").alias("last_written"))
    later = F.lead(F.struct("first_written")).over(Window.partitionBy("station_id").orderBy(*PARTITION_COLUMNS))
    return (folders.withColumn("later", later).withColumn("is_stale", F.col("later").isNotNull())
            .withColumn("replaced_at", F.col("later.first_written")).drop("later"))


def compare_marts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """State of every station of a stored text mart against a rebuilt one:
    missing, unknown, behind, ahead, equal or differs.  Both hold a station once;
    stored text that does not convert agrees with nothing."""
    values = ["last_updated", "bikes_available", "docks_available", "is_renting", "is_returning"]
    pairs = stored.select("station_id", F.struct(*values).alias("s")).join(
        rebuilt.where(F.col("station_id").isNotNull()).select("station_id", F.struct(*values).alias("r")),
        "station_id", "full")
    agree = F.lit(True)
    for c in values[1:3]:
        agree &= F.trim(F.col(f"s.{c}")).try_cast("int").eqNullSafe(F.col(f"r.{c}")) & F.col(f"r.{c}").isNotNull()
    for c in values[3:]:
        agree &= F.coalesce(F.lower(F.trim(F.col(f"s.{c}"))) == F.col(f"r.{c}").cast("string"), F.lit(False))
    old, new = F.col("s.last_updated"), F.col("r.last_updated")
    state = (F.when(F.col("s").isNull(), "missing").when(F.col("r").isNull(), "unknown")
             .when(old < new, "behind").when(old > new, "ahead").when(agree, "equal").otherwise("differs"))
    return pairs.select("station_id", state.alias("state"), old.alias("stored_updated"), new.alias("rebuilt_updated"))


def publish_failures(attempts: DataFrame) -> DataFrame:
    """Per trigger its messages (one a station), those never delivered and those
    delivered although an attempt failed.  Repeated attempts change nothing."""
    done = F.col("record_offset").isNotNull()
    messages = attempts.groupBy("trigger_id", "station_id").agg(
        F.bool_or(done).alias("delivered"), F.bool_and(done).alias("at_once"))
    return messages.groupBy("trigger_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("delivered")).alias("failed_messages"),
        F.count_if(F.col("delivered") & ~F.col("at_once")).alias("recovered_messages"))
