"""Approximate and clock-dependent queries checked against exact values."""

import bisect
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from spokestream.functions.timefmt import utc_date
from spokestream.plans import bus, monitor, stations


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.1")


def test_distinct_stations_within_five_percent(spark, sf):
    from spokestream.plans import analytics
    got = {(r.topic, r.day): r.approx_stations for r in analytics.distinct_stations_approx(spark, sf).collect()}
    rows = stations.normalized_station_rows(spark, sf).where(F.col("station_id").isNotNull())
    exact = {(r.topic, r.day): r.n for r in rows.groupBy("topic", utc_date(F.col("last_updated")).alias("day"))
             .agg(F.countDistinct("station_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, q, tol):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)  # ranks held by v
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_availability_quantiles_ranks(spark, sf):
    from spokestream.plans import analytics
    rows = stations.normalized_station_rows(spark, sf).select("topic", "bikes_available").collect()
    by = {}
    for r in rows:
        by.setdefault(r.topic, []).append(r.bikes_available)
    for r in analytics.availability_quantiles_approx(spark, sf).collect():
        vals = by[r.topic]
        assert r.rows == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p90, 0.9, 0.01)


def test_delay_quantiles_ranks(spark, sf):
    d = bus.record_delays(spark, sf).select("topic", "delay_ms").collect()
    by = {}
    for r in d:
        by.setdefault(r.topic, []).append(r.delay_ms)
    for r in bus.delay_quantiles_approx(spark, sf).collect():
        vals = by[r.topic]
        assert r.records == len(vals)
        for v, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q, 0.005)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_health_report_against_sql(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    now = dt.datetime(2026, 3, 15, 5, 0, 0, tzinfo=dt.timezone.utc)
    got = {r.metric: (r.value, r.is_stale) for r in monitor.mart_health_report(spark, tables_dir, now=now).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW station_mart AS SELECT * FROM read_parquet('{tables_dir}/station_mart.parquet')")
    newest = con.execute("SELECT epoch_us(max(file_modified)) FROM station_mart").fetchone()[0]
    age = (now.timestamp() * 1e6 - newest) / 60e6
    dups = con.execute("SELECT count(*) FROM (SELECT station_id FROM station_mart GROUP BY station_id HAVING count(*) > 1)").fetchone()[0]
    miss = con.execute("SELECT count(*) FROM station_mart WHERE latitude IS NULL AND longitude IS NULL").fetchone()[0]
    assert abs(got["has_station_mart_updated"][0] - age) < 1e-6 and got["has_station_mart_updated"][1] == (age > 5)
    assert got["duplicate_station_id_count"] == (float(dups), None)
    assert got["null_latitude_longitude_count"] == (float(miss), None)
    fresh = monitor.mart_freshness(spark, tables_dir, now=now).first()
    assert abs(fresh.age_minutes - age) < 1e-6 and fresh.is_stale == (age > 5)
