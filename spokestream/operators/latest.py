"""The latest row per station and its rendering in the mart layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.functions.timefmt import format_utc, minute_partitions
from spokestream.operators import city

MART_COLUMNS = city.STATION_COLUMNS + ["year", "month", "day", "hour", "minute"]


def latest_per_station(rows: DataFrame) -> DataFrame:
    """The winning row per station_id (the key has no city; NULL ids form one
    group).  A plain max of an ordered struct: partial aggregation runs
    map-side, so even a station holding a third of all rows costs one row per
    task in the shuffle, and repeated records cannot change the winner."""
    win = rows.groupBy("station_id").agg(F.max(city.latest_struct()).alias("w"))
    return win.select("station_id", "w.*")


def to_mart_rows(latest: DataFrame) -> DataFrame:
    """Render the mart's columns: UTC text time plus minute partition values."""
    return latest.select(
        "bikes_available", "docks_available", "is_renting", "is_returning",
        format_utc(F.col("last_updated")).alias("last_updated"),
        "station_id", "name", "latitude", "longitude",
        *minute_partitions(F.col("last_updated")))


def mart_snapshot(rows: DataFrame) -> DataFrame:
    return to_mart_rows(latest_per_station(rows.select(*city.STATION_COLUMNS)))
