"""Mart monitoring: freshness, duplicated ids, missing coordinates and reads of
one minute partition.  All read the mart table once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.operators import quality
from spokestream.plans import stations
from spokestream.sources import mart as mart_io
from spokestream.sources import tables


def _now(now) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, (int, float)):
        return F.timestamp_micros(F.lit(int(now * 1_000_000)))
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))
    return F.lit(now).cast("timestamp")


def mart_health_report(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The mart's three health metrics as named rows, from one pass."""
    return quality.health_report(tables.station_mart(spark, tables_dir), _now(now))


def mart_freshness(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Minutes since the mart was last written and whether that is over 5."""
    return quality.freshness(tables.station_mart(spark, tables_dir), _now(now))


def duplicate_station_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of station ids held by more than one mart row (NULL ids count as one id)."""
    return quality.duplicate_station_id_count(tables.station_mart(spark, tables_dir))


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station id on more than one mart row, with its row count."""
    return quality.duplicate_station_ids(tables.station_mart(spark, tables_dir))


def null_latitude_longitude_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows missing both coordinates (one NULL or '0.0' does not count)."""
    return quality.null_latitude_longitude_count(tables.station_mart(spark, tables_dir))


def missing_coordinate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows lacking both coordinates, copied unchanged for inspection."""
    m = tables.station_mart(spark, tables_dir)
    return m.where(quality.missing_both_coordinates(m)).select(
        "station_id", "name", "last_updated", "bikes_available", "docks_available",
        "latitude", "longitude", "file_path")


def _latest_minute(m: DataFrame) -> tuple:
    row = m.agg(F.max(F.struct(*mart_io.PARTITION_COLUMNS)).alias("p")).first()
    p = row["p"]
    return tuple(p) if p is not None else (0, 0, 0, 0, 0)


def mart_minute_read(spark: SparkSession, tables_dir: str, year: int | None = None,
                     month: int | None = None, day: int | None = None,
                     hour: int | None = None, minute: int | None = None) -> DataFrame:
    """Typed rows of one minute partition (the newest one when not given)."""
    m = tables.station_mart(spark, tables_dir)
    parts = (year, month, day, hour, minute)
    if any(p is None for p in parts):
        parts = _latest_minute(m)
    return mart_io.typed_mart_rows(m.where(mart_io.minute_filter(*parts)))


def mart_minute_earliest(spark: SparkSession, tables_dir: str, **partition) -> DataFrame:
    """The earliest-updated row of one minute partition (ties: least id, name,
    bikes, docks; NULLs last)."""
    rows = mart_minute_read(spark, tables_dir, **partition)
    return (rows.orderBy(F.col("last_updated").asc_nulls_last(), F.col("station_id").asc_nulls_last(),
                         F.col("name").asc_nulls_last(), F.col("bikes_available").asc_nulls_last(),
                         F.col("docks_available").asc_nulls_last())
            .limit(1).select("station_id", "name", "last_updated", "bikes_available", "docks_available"))


def repair_latest_rows(m: DataFrame) -> DataFrame:
    """One row per non-null station_id of a text mart: greatest last_updated
    text (fixed width, so it orders as time), then file time, file path and
    bikes text."""
    m = m.where(F.col("station_id").isNotNull())
    order = F.struct("last_updated", "file_modified", "file_path", "bikes_available",
                     "docks_available", "is_renting", "is_returning", "name", "latitude",
                     "longitude", "year", "month", "day", "hour", "minute")
    win = m.groupBy("station_id").agg(F.max(order).alias("w"))
    return win.select("station_id", "w.bikes_available", "w.docks_available", "w.is_renting",
                      "w.is_returning", "w.last_updated", "w.name", "w.latitude", "w.longitude",
                      "w.year", "w.month", "w.day", "w.hour", "w.minute")


def mart_repair_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired mart: one row per station id, to rewrite into single folders."""
    return repair_latest_rows(tables.station_mart(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart against one rebuilt from the bus, station by station, to decide on a repair."""
    return quality.compare_marts(mart_repair_latest(spark, tables_dir), stations.station_mart_build(spark, tables_dir))


def station_mart_minute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute folders each station occupied across rewrites, and which of them are stale."""
    return quality.minute_history(tables.station_mart(spark, tables_dir))


def enrichment_publish_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trigger, how many messages of the enriched snapshot never reached the bus."""
    return quality.publish_failures(tables.publish_attempts(spark, tables_dir))


# Expected results as DuckDB SQL over the same tables, used as tests of the
# queries above.
DUPLICATE_STATION_IDS_SQL = """
SELECT station_id, count(*) AS row_count
FROM station_mart GROUP BY station_id HAVING count(*) > 1
"""

DUPLICATE_STATION_ID_COUNT_SQL = """
SELECT count(*) AS duplicated_ids
FROM (SELECT station_id FROM station_mart GROUP BY station_id HAVING count(*) > 1)
"""

NULL_LATITUDE_LONGITUDE_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) AS BIGINT) AS missing_both
FROM station_mart
"""

MISSING_COORDINATE_ROWS_SQL = """
SELECT station_id, name, last_updated, bikes_available, docks_available, latitude, longitude, file_path
FROM station_mart WHERE latitude IS NULL AND longitude IS NULL
"""

MART_REPAIR_LATEST_SQL = """
SELECT station_id, bikes_available, docks_available, is_renting, is_returning, last_updated,
       name, latitude, longitude, year, month, day, hour, minute
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
      last_updated DESC NULLS LAST, file_modified DESC NULLS LAST, file_path DESC NULLS LAST,
      bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST,
      is_renting DESC NULLS LAST, is_returning DESC NULLS LAST, name DESC NULLS LAST,
      latitude DESC NULLS LAST, longitude DESC NULLS LAST, year DESC, month DESC, day DESC,
      hour DESC, minute DESC) AS rn
  FROM station_mart WHERE station_id IS NOT NULL)
WHERE rn = 1
"""

MART_RECONCILIATION_SQL = f"""
WITH stored AS ({MART_REPAIR_LATEST_SQL}), rebuilt AS ({stations.STATION_MART_BUILD_SQL}),
n AS (SELECT station_id, last_updated, lower(trim(is_renting)) AS renting, lower(trim(is_returning)) AS returning_,
             CASE WHEN regexp_full_match(trim(bikes_available), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(bikes_available) AS INTEGER) END AS bikes,
             CASE WHEN regexp_full_match(trim(docks_available), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(docks_available) AS INTEGER) END AS docks
      FROM stored)
SELECT coalesce(n.station_id, r.station_id) AS station_id,
       CASE WHEN n.station_id IS NULL THEN 'missing' WHEN r.station_id IS NULL THEN 'unknown'
            WHEN n.last_updated < r.last_updated THEN 'behind' WHEN n.last_updated > r.last_updated THEN 'ahead'
            WHEN bikes = r.bikes_available AND docks = r.docks_available
                 AND renting = CAST(r.is_renting AS VARCHAR) AND returning_ = CAST(r.is_returning AS VARCHAR) THEN 'equal'
            ELSE 'differs' END AS state,
       n.last_updated AS stored_updated, r.last_updated AS rebuilt_updated
FROM n FULL JOIN (SELECT * FROM rebuilt WHERE station_id IS NOT NULL) r ON n.station_id = r.station_id
"""

STATION_MART_MINUTE_HISTORY_SQL = """
WITH folders AS (
  SELECT station_id, year, month, day, hour, minute, count(*) AS row_count,
         min(file_modified) AS first_written, max(file_modified) AS last_written
  FROM station_mart WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY year DESC, month DESC, day DESC, hour DESC, minute DESC) > 1,
       lead(first_written) OVER (PARTITION BY station_id ORDER BY year, month, day, hour, minute)
FROM folders
"""

ENRICHMENT_PUBLISH_FAILURES_SQL = """
WITH once AS (SELECT DISTINCT * FROM publish_attempts),
m AS (SELECT trigger_id, station_id, count(record_offset) AS delivered, count(*) AS attempts
      FROM once GROUP BY trigger_id, station_id)
SELECT trigger_id, count(*), count(*) FILTER (WHERE delivered = 0),
       count(*) FILTER (WHERE delivered > 0 AND delivered < attempts)
FROM m GROUP BY trigger_id
"""

# The newest minute partition, the default of the minute reads.
_LATEST_MINUTE = """
WITH p AS (SELECT year, month, day, hour, minute FROM station_mart
           ORDER BY year DESC, month DESC, day DESC, hour DESC, minute DESC LIMIT 1),
r AS (SELECT TRY_CAST(trim(bikes_available) AS INTEGER) AS bikes_available,
             TRY_CAST(trim(docks_available) AS INTEGER) AS docks_available,
             CASE lower(trim(is_renting)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_renting,
             CASE lower(trim(is_returning)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_returning,
             try_strptime(upper(trim(last_updated)), '%Y-%m-%dT%H:%M:%S') AS last_updated,
             station_id, name,
             TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude
      FROM station_mart m JOIN p USING (year, month, day, hour, minute))
"""

MART_MINUTE_READ_SQL = _LATEST_MINUTE + "SELECT * FROM r"

MART_MINUTE_EARLIEST_SQL = _LATEST_MINUTE + """
SELECT station_id, name, last_updated, bikes_available, docks_available FROM r
ORDER BY last_updated ASC NULLS LAST, station_id ASC NULLS LAST, name ASC NULLS LAST,
         bikes_available ASC NULLS LAST, docks_available ASC NULLS LAST LIMIT 1
"""
