"""Per-station analytics over the de-duplicated observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestream.functions.geo import haversine
from spokestream.functions.timefmt import hour_start, utc_date
from spokestream.operators import areas, city, interval, series
from spokestream.operators.envelope import envelope_ok, read_city_messages
from spokestream.plans import stations
from spokestream.session import materialize
from spokestream.sources import tables


def _valid(spark, tables_dir) -> DataFrame:
    return city.valid_rows(stations.checked_elements(spark, tables_dir))


def station_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated history of station observations per feed, with the
    number of normalised rows behind each."""
    return series.observations(stations.normalized_station_rows(spark, tables_dir))


def series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winning observation per (topic, station, time)."""
    return series.series_points(_valid(spark, tables_dir))


def station_latest_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state keyed by feed and station (the last series point)."""
    return series.last_points(series_points(spark, tables_dir)).select(
        "topic", "station_id", "last_updated", "bikes_available", "docks_available",
        "is_renting", "is_returning", "name", "latitude", "longitude")


def station_hourly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC hour: observation count and min, max and mean bikes and docks."""
    p = series_points(spark, tables_dir).withColumn("hour", hour_start(F.col("last_updated")))
    return p.groupBy("topic", "station_id", "hour").agg(
        F.count(F.lit(1)).alias("points"), F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"), F.avg("bikes_available").alias("avg_bikes"),
        F.avg("docks_available").alias("avg_docks"))


def _pairs(spark, tables_dir, cols) -> DataFrame:
    """Series points with the previous point's values."""
    pts = materialize(series_points(spark, tables_dir))
    return series.neighbors(pts, series.SERIES_KEY, "last_updated", cols)


def station_hourly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes returned and taken per station and hour from consecutive points."""
    p = _pairs(spark, tables_dir, ["bikes_available"]).where(F.col("prev_last_updated").isNotNull())
    delta = (F.col("bikes_available") - F.col("prev_bikes_available")).cast("bigint")
    p = p.withColumn("delta", delta).withColumn("hour", hour_start(F.col("last_updated")))
    return p.groupBy("topic", "station_id", "hour").agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("returned"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("bigint").alias("taken"),
        F.count(F.lit(1)).alias("pairs"))


def station_empty_full_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per UTC day each station spent empty and full; each point's
    state holds until the next point, split at midnight."""
    p = _pairs(spark, tables_dir, ["bikes_available"]).where(F.col("next_last_updated").isNotNull())
    start, end = F.col("last_updated"), F.col("next_last_updated")
    days = F.sequence(F.floor(start / 86400), F.floor((end - 1) / 86400))
    p = p.select("topic", "station_id", "bikes_available", "docks_available", start.alias("s"),
                 end.alias("e"), F.explode(days).alias("dn"))
    covered = (F.least(F.col("e"), (F.col("dn") + 1) * 86400)
               - F.greatest(F.col("s"), F.col("dn") * 86400)).cast("bigint")
    p = p.withColumn("cov", covered).withColumn("day", F.date_from_unix_date(F.col("dn").cast("int")))
    return p.groupBy("topic", "station_id", "day").agg(
        F.sum("cov").alias("observed_seconds"),
        F.coalesce(F.sum(F.when(F.col("bikes_available") == 0, F.col("cov"))), F.lit(0)).cast("bigint").alias("empty_seconds"),
        F.coalesce(F.sum(F.when(F.col("docks_available") == 0, F.col("cov"))), F.lit(0)).cast("bigint").alias("full_seconds"))


def rolling_availability_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute windows advancing every 5 minutes: each point lands in three."""
    p = series_points(spark, tables_dir)
    base = F.floor(F.col("last_updated") / 300) * 300
    p = p.select("topic", "station_id", "bikes_available",
                 F.explode(F.array(base, base - 300, base - 600)).alias("ws"))
    agg = p.groupBy("topic", "station_id", "ws").agg(F.count(F.lit(1)).alias("points"),
                                                     F.avg("bikes_available").alias("avg_bikes"))
    return agg.select("topic", "station_id", F.timestamp_seconds("ws").alias("window_start"),
                      "points", "avg_bikes")


def station_outage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of points with renting off; the session ends at the next
    point after the run (NULL if the run reaches the end of the series)."""
    p = materialize(_pairs(spark, tables_dir, ["is_renting"]))
    off = p.where(~F.col("is_renting")).withColumn("_key", F.struct(*series.SERIES_KEY))
    starts = off.where(F.col("prev_is_renting").isNull() | F.col("prev_is_renting"))
    tagged = interval.asof_latest(off, starts.select("_key", "last_updated"), "_key",
                                  "last_updated", "last_updated", [], [])
    tagged = tagged.withColumn("session_start", F.col("asof.last_updated"))
    sess = tagged.groupBy("topic", "station_id", "session_start").agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.struct("last_updated", "next_last_updated")).alias("last"))
    return sess.select("topic", "station_id", "session_start",
                       F.col("last.next_last_updated").alias("session_end"), "points")


def renting_flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day, how often renting switched on or off between consecutive points."""
    p = _pairs(spark, tables_dir, ["is_renting"]).where(
        F.col("prev_is_renting").isNotNull() & (F.col("prev_is_renting") != F.col("is_renting")))
    return (p.withColumn("day", utc_date(F.col("last_updated")))
            .groupBy("topic", "station_id", "day").agg(F.count(F.lit(1)).alias("changes")))


def _turnover(spark, tables_dir) -> DataFrame:
    p = _pairs(spark, tables_dir, ["bikes_available"])
    step = F.when(F.col("prev_last_updated").isNotNull(),
                  F.abs(F.col("bikes_available") - F.col("prev_bikes_available")).cast("bigint"))
    return p.groupBy("topic", "station_id").agg(F.coalesce(F.sum(step), F.lit(0)).cast("bigint").alias("turnover"))


def station_turnover_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten stations per network by summed size of availability changes.
    The rank filter is applied per partition before the shuffle."""
    t = _turnover(spark, tables_dir)
    w = Window.partitionBy("topic").orderBy(F.col("turnover").desc(), F.col("station_id").asc())
    return (t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
            .select("topic", "rank", "station_id", "turnover"))


def station_capacity_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest and least bikes plus free docks seen per station, as a capacity estimate."""
    p = series_points(spark, tables_dir)
    cap = F.col("bikes_available").cast("bigint") + F.col("docks_available").cast("bigint")
    return p.groupBy("topic", "station_id").agg(F.max(cap).alias("max_capacity"),
                                                 F.min(cap).alias("min_capacity"),
                                                 F.count(F.lit(1)).alias("points"))


def network_empty_share_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds ranked by the share of observations that found a station empty."""
    p = series_points(spark, tables_dir)
    per = p.groupBy("topic").agg(F.count(F.lit(1)).alias("points"),
                                 F.count_if(F.col("bikes_available") == 0).cast("bigint").alias("empty_points"))
    per = per.withColumn("empty_share", F.col("empty_points") / F.col("points"))
    # one row per feed: a single ordered partition is small by construction
    w = Window.orderBy(F.col("empty_share").desc(), F.col("topic").asc())
    return per.withColumn("rank", F.row_number().over(w))


def stale_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose latest report trails the network's newest fetch by over an hour."""
    msgs = read_city_messages(spark, tables.bus_records(spark, tables_dir),
                              tables.feed_config(spark, tables_dir))
    fetch = (msgs.where(envelope_ok(msgs) & F.col("ingestion_time").isNotNull())
             .groupBy("topic").agg(F.floor(F.max("ingestion_time") / 1000).cast("bigint").alias("network_fetch")))
    latest = station_latest_by_feed(spark, tables_dir).select("topic", "station_id", "last_updated")
    j = latest.join(fetch, "topic")
    lag = F.col("network_fetch") - F.col("last_updated")
    return j.where(lag > 3600).select("topic", "station_id", "last_updated", "network_fetch",
                                       lag.alias("lag_seconds"))


def empty_or_full_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebalancing list: stations whose latest state has no bikes ('empty') or no free docks ('full')."""
    l = station_latest_by_feed(spark, tables_dir)
    state = (F.when(F.col("bikes_available") == 0, "empty")
             .when(F.col("docks_available") == 0, "full"))
    return l.withColumn("state", state).where(F.col("state").isNotNull()).select(
        "topic", "station_id", "state", "name", "bikes_available", "docks_available", "last_updated")


def _placed(spark, tables_dir) -> DataFrame:
    l = station_latest_by_feed(spark, tables_dir)
    return l.where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))


def area_bike_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a station and all stations within 500 m had no bikes."""
    points = materialize(series_points(spark, tables_dir))
    last = series.last_points(points)
    return areas.bike_gaps(points, last.where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))))


def grid_cell_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bikes and docks per 0.01-degree grid cell of each network (zeroed positions left out)."""
    l = _placed(spark, tables_dir)
    l = l.withColumn("cell_lat", F.floor(F.col("latitude") * 100).cast("bigint")).withColumn(
        "cell_lon", F.floor(F.col("longitude") * 100).cast("bigint"))
    return l.groupBy("topic", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("stations"), F.sum(F.col("bikes_available").cast("bigint")).alias("bikes"),
        F.sum(F.col("docks_available").cast("bigint")).alias("docks"))


def coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations over 50 km from their network's median position."""
    l = station_latest_by_feed(spark, tables_dir)
    centre = l.groupBy("topic").agg(F.median("latitude").alias("c_lat"), F.median("longitude").alias("c_lon"))
    j = l.join(centre, "topic")
    dist = haversine(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"), 6371.0088)
    return j.withColumn("distance_km", dist).where(F.col("distance_km") > 50).select(
        "topic", "station_id", "latitude", "longitude", "distance_km")


def distinct_stations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per feed and UTC day (HyperLogLog++)."""
    r = _valid(spark, tables_dir).where(F.col("station_id").isNotNull())
    r = r.withColumn("day", utc_date(F.col("last_updated")))
    return r.groupBy("topic", "day").agg(F.approx_count_distinct("station_id", 0.01).alias("approx_stations"))


def availability_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of available bikes per feed, with the exact row count."""
    r = stations.normalized_station_rows(spark, tables_dir)
    return r.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("bikes_available", 0.5, 10000).alias("p50"),
        F.percentile_approx("bikes_available", 0.9, 10000).alias("p90"))


# Expected results as DuckDB SQL over the same tables, used as tests of the
# queries above.  ``pts`` is the series: one winning observation per
# (topic, station_id, last_updated); ``nb`` adds the neighbouring points.
SERIES_CTE = """
, pts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT topic, station_id, last_updated, bikes_available, docks_available, is_renting, is_returning,
           name, latitude, longitude,
           row_number() OVER (PARTITION BY topic, station_id, last_updated ORDER BY bikes_available DESC,
             docks_available DESC, is_renting DESC, is_returning DESC, name DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM valid WHERE station_id IS NOT NULL) WHERE rn = 1),
nb AS (
  SELECT *, lag(last_updated) OVER s AS prev_t, lag(bikes_available) OVER s AS prev_bikes,
         lag(is_renting) OVER s AS prev_renting, lead(last_updated) OVER s AS next_t
  FROM pts WINDOW s AS (PARTITION BY topic, station_id ORDER BY last_updated)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, station_id ORDER BY last_updated DESC) AS rn FROM pts)
  WHERE rn = 1)
"""


def series_sql(body: str) -> str:
    return stations.city_sql(SERIES_CTE + body)


STATION_OBSERVATIONS_SQL = stations.city_sql("""
SELECT topic, station_id, last_updated, bikes_available, docks_available, is_renting, is_returning,
       name, latitude, longitude, count(*) AS copies
FROM valid WHERE station_id IS NOT NULL GROUP BY ALL
""")

STATION_LATEST_BY_FEED_SQL = series_sql("""
SELECT topic, station_id, last_updated, bikes_available, docks_available, is_renting, is_returning,
       name, latitude, longitude FROM latest
""")

STATION_HOURLY_AVAILABILITY_SQL = series_sql("""
SELECT topic, station_id, make_timestamp(CAST(floor(last_updated / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       count(*) AS points, min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
       avg(bikes_available) AS avg_bikes, avg(docks_available) AS avg_docks
FROM pts GROUP BY ALL
""")

STATION_HOURLY_FLOWS_SQL = series_sql("""
SELECT topic, station_id, make_timestamp(CAST(floor(last_updated / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       CAST(coalesce(sum(CAST(bikes_available AS BIGINT) - prev_bikes) FILTER (WHERE bikes_available > prev_bikes), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(prev_bikes - CAST(bikes_available AS BIGINT)) FILTER (WHERE bikes_available < prev_bikes), 0) AS BIGINT) AS taken,
       count(*) AS pairs
FROM nb WHERE prev_t IS NOT NULL GROUP BY ALL
""")

STATION_EMPTY_FULL_SECONDS_SQL = series_sql("""
, iv AS (SELECT topic, station_id, bikes_available, docks_available, last_updated AS s, next_t AS e,
                unnest(range(CAST(floor(last_updated / 86400) AS BIGINT), CAST(floor((next_t - 1) / 86400) AS BIGINT) + 1)) AS dn
         FROM nb WHERE next_t IS NOT NULL),
c AS (SELECT *, least(e, (dn + 1) * 86400) - greatest(s, dn * 86400) AS cov FROM iv)
SELECT topic, station_id, CAST(make_timestamp(dn * 86400 * 1000000) AS DATE) AS day,
       CAST(sum(cov) AS BIGINT) AS observed_seconds,
       CAST(coalesce(sum(cov) FILTER (WHERE bikes_available = 0), 0) AS BIGINT) AS empty_seconds,
       CAST(coalesce(sum(cov) FILTER (WHERE docks_available = 0), 0) AS BIGINT) AS full_seconds
FROM c GROUP BY ALL
""")

ROLLING_AVAILABILITY_15M_SQL = series_sql("""
, w AS (SELECT topic, station_id, bikes_available,
               unnest([CAST(floor(last_updated / 300) * 300 AS BIGINT) - 0,
                       CAST(floor(last_updated / 300) * 300 AS BIGINT) - 300,
                       CAST(floor(last_updated / 300) * 300 AS BIGINT) - 600]) AS ws FROM pts)
SELECT topic, station_id, make_timestamp(ws * 1000000) AS window_start, count(*) AS points,
       avg(bikes_available) AS avg_bikes
FROM w GROUP BY ALL
""")

STATION_OUTAGE_SESSIONS_SQL = series_sql("""
, runs AS (SELECT *, sum(CASE WHEN NOT is_renting AND (prev_renting IS NULL OR prev_renting) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY topic, station_id ORDER BY last_updated) AS run FROM nb)
SELECT topic, station_id, min(last_updated) AS session_start,
       last(next_t ORDER BY last_updated) AS session_end, count(*) AS points
FROM runs WHERE NOT is_renting GROUP BY topic, station_id, run
""")

RENTING_FLAG_CHANGES_SQL = series_sql("""
SELECT topic, station_id, CAST(make_timestamp(last_updated * 1000000) AS DATE) AS day, count(*) AS changes
FROM nb WHERE prev_renting IS NOT NULL AND prev_renting <> is_renting GROUP BY ALL
""")

STATION_TURNOVER_TOP10_SQL = series_sql("""
, t AS (SELECT topic, station_id,
               CAST(coalesce(sum(abs(CAST(bikes_available AS BIGINT) - prev_bikes)) FILTER (WHERE prev_t IS NOT NULL), 0) AS BIGINT) AS turnover
        FROM nb GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY turnover DESC, station_id ASC) AS INTEGER) AS rank FROM t)
SELECT topic, rank, station_id, turnover FROM r WHERE rank <= 10
""")

STATION_CAPACITY_ESTIMATE_SQL = series_sql("""
SELECT topic, station_id, max(CAST(bikes_available AS BIGINT) + docks_available) AS max_capacity,
       min(CAST(bikes_available AS BIGINT) + docks_available) AS min_capacity, count(*) AS points
FROM pts GROUP BY ALL
""")

NETWORK_EMPTY_SHARE_RANKING_SQL = series_sql("""
, p AS (SELECT topic, count(*) AS points, CAST(count(*) FILTER (WHERE bikes_available = 0) AS BIGINT) AS empty_points
        FROM pts GROUP BY topic)
SELECT topic, points, empty_points, empty_points / points AS empty_share,
       CAST(row_number() OVER (ORDER BY empty_points / points DESC, topic ASC) AS INTEGER) AS rank
FROM p
""")

STALE_STATIONS_SQL = series_sql("""
, net AS (SELECT topic, CAST(floor(max(ingestion_time) / 1000) AS BIGINT) AS network_fetch FROM msg
            WHERE is_obj AND producer_id IS NOT NULL AND try(json_extract(txt, '$.payload')) IS NOT NULL
              AND ingestion_time IS NOT NULL GROUP BY topic)
SELECT l.topic, station_id, last_updated, network_fetch, network_fetch - last_updated AS lag_seconds
FROM latest l JOIN net f ON l.topic = f.topic WHERE network_fetch - last_updated > 3600
""")

EMPTY_OR_FULL_NOW_SQL = series_sql("""
SELECT topic, station_id, CASE WHEN bikes_available = 0 THEN 'empty' ELSE 'full' END AS state,
       name, bikes_available, docks_available, last_updated
FROM latest WHERE bikes_available = 0 OR docks_available = 0
""")

GRID_CELL_AVAILABILITY_SQL = series_sql("""
SELECT topic, CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS stations, CAST(sum(bikes_available) AS BIGINT) AS bikes, CAST(sum(docks_available) AS BIGINT) AS docks
FROM latest WHERE NOT (latitude = 0.0 AND longitude = 0.0) GROUP BY ALL
""")

COORDINATE_OUTLIERS_SQL = series_sql("""
, c AS (SELECT topic, median(latitude) AS c_lat, median(longitude) AS c_lon FROM latest GROUP BY topic),
d AS (SELECT l.topic, station_id, latitude, longitude,
             2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(c_lat) - radians(latitude)) / 2), 2)
               + cos(radians(latitude)) * cos(radians(c_lat)) * pow(sin((radians(c_lon) - radians(longitude)) / 2), 2))))
               AS distance_km
      FROM latest l JOIN c ON l.topic = c.topic)
SELECT * FROM d WHERE distance_km > 50
""")
