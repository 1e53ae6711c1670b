"""Exact nearest other station per network without comparing all pairs.

Stations sharing one position are resolved first (distance 0, least other id).
Longitude cells wrap at the antimeridian, so a block may span it.
Every other station searches the 3x3 block of grid cells around it at a fine
cell size; the best candidate is final when it is closer than any point
outside the block can be.  Unresolved stations retry with cells twice as
large, so only isolated stations ever meet a wide block, and at the last
level the block spans the globe, which makes the search exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.functions.geo import EARTH_RADIUS_M, haversine

START_CELL_DEGREES = 0.005


def _columns_around(size: float) -> int:
    """Cell columns around the globe; longitude cells wrap at the antimeridian."""
    return max(1, int(math.floor(360.0 / size)))


def _cells(df: DataFrame, size: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    n = _columns_around(size)
    return (df.withColumn("_cy", F.floor(F.col(lat) / size).cast("bigint"))
            .withColumn("_cx", F.pmod(F.floor((F.col(lon) + 180.0) / size).cast("bigint"), F.lit(n))))


def _guaranteed_m(lat, size: float):
    """Least distance from a point to anything outside the 3x3 block around
    its cell: one cell of latitude, or the distance to the meridian one cell
    of longitude away, asin(cos(lat) * sin(size))."""
    rad = math.radians(size)
    lon_bound = F.asin(F.least(F.lit(1.0), F.abs(F.cos(F.radians(lat))) * math.sin(min(rad, math.pi / 2))))
    return EARTH_RADIUS_M * F.least(F.lit(rad), lon_bound)


def nearest_neighbors(stations: DataFrame) -> DataFrame:
    """``stations``: topic, station_id, latitude, longitude (one row per
    station).  Returns topic, station_id, neighbor_id, distance_m.

    The station table (one row per station, small next to the feeds) and each
    level's resolved and pending stations are checkpointed to the session's
    checkpoint folder: every level then plans and reads only the stations it
    must place, and a lost executor never forces the feed parsing to rerun."""
    s = stations.select("topic", "station_id", "latitude", "longitude").checkpoint(eager=True)
    points = s.groupBy("topic", "latitude", "longitude").agg(
        F.min("station_id").alias("m1"), F.count(F.lit(1)).alias("n"))
    second = (s.join(points, ["topic", "latitude", "longitude"])
              .where(F.col("station_id") != F.col("m1"))
              .groupBy("topic", "latitude", "longitude").agg(F.min("station_id").alias("m2")))
    pts = points.join(second, ["topic", "latitude", "longitude"], "left")
    tagged = s.join(pts, ["topic", "latitude", "longitude"])
    shared = tagged.where(F.col("n") >= 2).select(
        "topic", "station_id",
        F.when(F.col("station_id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("neighbor_id"),
        F.lit(0.0).alias("distance_m"))
    alone = tagged.where(F.col("n") == 1).select("topic", "station_id", "latitude", "longitude")
    targets = pts.select("topic", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"),
                         F.col("m1").alias("t_id"))
    results = [shared]
    targets = targets.checkpoint(eager=True)
    pending = alone.checkpoint(eager=True)
    size = START_CELL_DEGREES
    while True:
        final = size >= 360.0
        p = _cells(pending, size)
        offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                            for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        probe = (p.select("*", F.explode(offsets).alias("o"))
                 .select("topic", "station_id", "latitude", "longitude",
                         (F.col("_cy") + F.col("o.dy")).alias("_cy"),
                         F.pmod(F.col("_cx") + F.col("o.dx"), F.lit(_columns_around(size))).alias("_cx")))
        if _columns_around(size) < 3:  # wrapped neighbour columns coincide
            probe = probe.dropDuplicates(["topic", "station_id", "_cy", "_cx"])
        t = _cells(targets, size, "t_lat", "t_lon")
        if final:  # one block covers every longitude: match the whole network
            probe = p.select("topic", "station_id", "latitude", "longitude").dropDuplicates(["topic", "station_id"])
            cand = probe.join(t, "topic")
        else:
            cand = probe.join(t, ["topic", "_cy", "_cx"])
        cand = cand.where(~((F.col("t_lat") == F.col("latitude")) & (F.col("t_lon") == F.col("longitude"))))
        best = (cand.withColumn("d", haversine(F.col("latitude"), F.col("longitude"), F.col("t_lat"), F.col("t_lon")))
                .groupBy("topic", "station_id", "latitude")
                .agg(F.min(F.struct("d", "t_id")).alias("b")))
        ok = F.lit(True) if final else F.col("b.d") <= _guaranteed_m(F.col("latitude"), size)
        done = best.where(ok).select("topic", "station_id", F.col("b.t_id").alias("neighbor_id"),
                                     F.col("b.d").alias("distance_m"))
        done = done.checkpoint(eager=True)
        results.append(done)
        if final:
            break
        pending = pending.join(done.select("topic", "station_id"), ["topic", "station_id"],
                               "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
        size *= 4
    shared = shared.checkpoint(eager=True)
    results[0] = shared
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
