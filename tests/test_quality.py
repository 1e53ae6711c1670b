"""Mart health checks on CSV files written by the test (made-up rows)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spokestream.operators import quality


def write_csv(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def read(spark, path):
    from spokestream.sources.mart import read_check_csv
    return read_check_csv(spark, path)


def test_counts_on_csv_with_short_rows(spark, workdir):
    # ids p (three times) and q (twice) repeat; x has neither coordinate, y and z lack one
    path = os.path.join(workdir, "checked", "rows.csv")
    write_csv(path, ["station_id,latitude,longitude,note"] + ["p,10.0,20.0,n"] * 3 + ["q,11.0,21.0,n"] * 2
              + ["x,,,n", "y,12.0,,n", "z,,22.0,n", "short"])
    rows = read(spark, os.path.dirname(path))
    assert {r.station_id: r.row_count for r in quality.duplicate_station_ids(rows).collect()} == {"p": 3, "q": 2}
    assert quality.duplicate_station_id_count(rows).first()[0] == 2
    assert quality.null_latitude_longitude_count(rows).first()[0] == 2  # x and the short row
    clean = rows.where("station_id in ('y', 'z')")
    assert quality.duplicate_station_id_count(clean).first()[0] == 0
    assert quality.null_latitude_longitude_count(clean).first()[0] == 0


def test_health_report_three_rows_even_when_stale(spark):
    t0 = dt.datetime(2026, 3, 15, 4, 41, 0, tzinfo=dt.timezone.utc)
    rows = [("1", None, None, t0), ("1", "1.0", None, t0), (None, None, None, t0), (None, "0.0", "0.0", t0)]
    mart = spark.createDataFrame(rows, "station_id string, latitude string, longitude string, file_modified timestamp")
    now = F.lit(dt.datetime(2026, 3, 15, 4, 47, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    got = {r.metric: r for r in quality.health_report(mart, now).collect()}
    assert abs(got["has_station_mart_updated"].value - 6.0) < 1e-9
    assert got["has_station_mart_updated"].is_stale is True
    assert got["duplicate_station_id_count"].value == 2.0 and got["duplicate_station_id_count"].is_stale is None
    assert got["null_latitude_longitude_count"].value == 2.0
    fresh = quality.freshness(mart, F.lit(dt.datetime(2026, 3, 15, 4, 46, 0, tzinfo=dt.timezone.utc)).cast("timestamp")).first()
    assert abs(fresh.age_minutes - 5.0) < 1e-9 and fresh.is_stale is False
