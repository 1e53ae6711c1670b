"""Per-station time series: observations, series points and neighbours.

A station's series can be arbitrarily long (one station may hold a large
share of all rows), so consecutive-point logic never puts a whole series in
one window partition.  Windows are partitioned by key *and* time bucket; the
first and last point of each bucket, one row per (key, bucket), stitch the
buckets together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestream.operators.city import TIE_BREAK_COLUMNS

SERIES_KEY = ["topic", "station_id"]
OBSERVATION_COLUMNS = ["topic", "station_id", "last_updated"] + TIE_BREAK_COLUMNS
DEFAULT_BUCKET_SECONDS = 3600


def observations(rows: DataFrame) -> DataFrame:
    """Distinct (topic, station columns) with the number of normalised rows
    that collapse into each.  ``rows`` must hold each element once."""
    return (rows.where(F.col("station_id").isNotNull())
            .groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def series_points(rows: DataFrame) -> DataFrame:
    """One point per (topic, station_id, last_updated): the observation that
    wins the tie rule.  Repeated rows cannot change a maximum, so the input
    need not be de-duplicated."""
    win = (rows.where(F.col("station_id").isNotNull())
           .groupBy("topic", "station_id", "last_updated")
           .agg(F.max(F.struct(*TIE_BREAK_COLUMNS)).alias("w")))
    return win.select("topic", "station_id", "last_updated", "w.*")


def last_points(points: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The last series point of each key."""
    key = key or SERIES_KEY
    order = F.struct("last_updated", *TIE_BREAK_COLUMNS)
    win = points.groupBy(*key).agg(F.max(order).alias("w"))
    return win.select(*key, "w.last_updated", *[f"w.{c}" for c in TIE_BREAK_COLUMNS])


def neighbors(points: DataFrame, key: list[str], t: str, cols: list[str],
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for ``t`` and ``cols``: the values of
    the previous and next point of the same key in ``t`` order (``t`` unique
    within a key).  NULL at the ends of a series."""
    vals = [t] + [c for c in cols if c != t]
    d = (points.withColumn("_b", F.floor(F.col(t) / bucket_seconds))
         .withColumn("_pt", F.struct(*vals)))
    w = Window.partitionBy(*key, "_b").orderBy(t)
    d = d.withColumn("_lag", F.lag("_pt").over(w)).withColumn("_lead", F.lead("_pt").over(w))
    seg = d.groupBy(*key, "_b").agg(F.min("_pt").alias("_first"), F.max("_pt").alias("_last"))
    ws = Window.partitionBy(*key).orderBy("_b")
    seg = seg.select(*key, "_b", F.lag("_last").over(ws).alias("_prev_seg"),
                     F.lead("_first").over(ws).alias("_next_seg"))
    j = d.join(seg, [*key, "_b"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_seg"))
    nxt = F.coalesce(F.col("_lead"), F.col("_next_seg"))
    out = j.select(*points.columns,
                   *[prev[c].alias(f"prev_{c}") for c in vals],
                   *[nxt[c].alias(f"next_{c}") for c in vals])
    return out


def running_totals(events: DataFrame, key: list[str], t: str, cols: list[str],
                   bucket_seconds: int = 24 * DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replace each of ``cols`` by its total over a key's events up to and with this one, in
    ``t`` order (``t`` unique within a key).  ``events`` is read twice."""
    d = events.withColumn("_b", F.floor(F.col(t) / bucket_seconds))
    earlier = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = d.groupBy(*key, "_b").agg(*(F.sum(c).alias(f"_{c}") for c in cols)).select(
        *key, "_b", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in cols))
    here = Window.partitionBy(*key, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({c: F.sum(c).over(here) for c in cols}).join(sums, [*key, "_b"])
    return d.select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in cols else c for c in events.columns])
