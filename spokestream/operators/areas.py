"""Areas around stations: which stations lie within walking distance, and when none of them had bikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.functions.geo import EARTH_RADIUS_M, haversine
from spokestream.operators import series
from spokestream.session import materialize

WALK_M = 500.0


def stations_within(placed: DataFrame, distance_m: float = WALK_M) -> DataFrame:
    """Pairs of different stations of one topic at most ``distance_m`` apart, in both directions:
    ``topic``, ``station_id``, ``near_id``.

    Space around the globe's centre is cut into cubes as long as that distance, so two such stations
    lie in the same or in touching cubes, also near the poles and the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cubes = placed.select("topic", "station_id", "latitude", "longitude",
                          *(F.floor(v * EARTH_RADIUS_M / (distance_m * 1.001)).alias(c) for v, c in zip(xyz, "xyz")))
    near = cubes.select("topic", F.col("station_id").alias("near_id"), F.col("latitude").alias("near_lat"),
                        F.col("longitude").alias("near_lon"), *"xyz")
    for c in "xyz":
        near = near.withColumn(c, F.explode(F.array(*(F.col(c) + n for n in (-1, 0, 1)))))
    close = haversine(F.col("latitude"), F.col("longitude"), F.col("near_lat"), F.col("near_lon")) <= distance_m
    return (cubes.join(near, ["topic", *"xyz"]).where((F.col("station_id") != F.col("near_id")) & close)
            .select("topic", "station_id", "near_id"))


def _changes(points: DataFrame) -> DataFrame:
    """When a station becomes or stops being ``empty`` or ``stocked`` (1 or -1).  A point's state
    holds until the next point, the last one's for no time."""
    around = series.neighbors(points, series.SERIES_KEY, "last_updated", ["bikes_available"])

    def step(state) -> Column:
        now = F.coalesce(state(F.col("bikes_available")) & F.col("next_last_updated").isNotNull(), F.lit(False))
        before = F.coalesce(state(F.col("prev_bikes_available")), F.lit(False))
        return now.cast("long") - before.cast("long")

    return around.select("topic", "station_id", F.col("last_updated").alias("t"),
                         step(lambda n: n == 0).alias("empty"), step(lambda n: n > 0).alias("stocked"))


def bike_gaps(points: DataFrame, placed: DataFrame, distance_m: float = WALK_M) -> DataFrame:
    """Maximal periods in which a station had no bikes and no station near it had any.

    ``points`` are series points, ``placed`` the stations with their positions; other stations play no
    part.  A sweep over the times at which any of them changes keeps two running totals, dealt out by
    station and day.  Returns ``gap_start`` and ``gap_end`` in epoch seconds and the number of neighbours."""
    near = materialize(stations_within(placed, distance_m))
    changes = materialize(_changes(points.join(placed.select("topic", "station_id"), series.SERIES_KEY, "left_semi"))
                          .where("empty != 0 or stocked != 0"))
    own = changes.where("empty != 0").select("topic", "station_id", "t", "empty", F.lit(0).cast("long").alias("stocked"))
    # only stations that are ever empty can have a gap
    ever = own.select("topic", "station_id").distinct()
    others = (changes.where("stocked != 0").withColumnRenamed("station_id", "near_id")
              .join(near.join(ever, series.SERIES_KEY, "left_semi"), ["topic", "near_id"])
              .select("topic", "station_id", "t", F.lit(0).cast("long").alias("empty"), "stocked"))
    steps = materialize(own.unionByName(others).groupBy("topic", "station_id", "t").agg(
        F.sum("empty").alias("empty"), F.sum("stocked").alias("stocked"))
        .select("*", F.col("empty").alias("d_empty"), F.col("stocked").alias("d_stocked")))
    totals = series.running_totals(steps, series.SERIES_KEY, "t", ["empty", "stocked"])
    after = (F.col("empty") == 1) & (F.col("stocked") == 0)
    before = (F.col("empty") - F.col("d_empty") == 1) & (F.col("stocked") - F.col("d_stocked") == 0)
    edges = materialize(totals.where(after != before).select("topic", "station_id", "t", after.cast("long").alias("nth")))
    # gaps open and close in turns, so each end belongs to the gap that was opened last
    gaps = series.running_totals(edges, series.SERIES_KEY, "t", ["nth"]).groupBy("topic", "station_id", "nth").agg(
        F.min("t").alias("gap_start"), F.max("t").alias("gap_end"))
    counts = near.groupBy("topic", "station_id").agg(F.count(F.lit(1)).alias("neighbours"))
    return gaps.join(counts, series.SERIES_KEY, "left").select(
        "topic", "station_id", "gap_start", "gap_end", F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
