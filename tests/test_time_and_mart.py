"""UTC rendering, minute partitions, the mart's CSV round trip and tie rule."""

import os

import pandas as pd
from pyspark.sql import functions as F

from spokestream.functions.timefmt import format_utc, minute_partitions
from spokestream.operators.latest import latest_per_station, mart_snapshot
from spokestream.sources import mart as mart_io


def test_format_last_updated_is_utc_24h(spark):
    df = spark.createDataFrame([(1575015807,), (1575016922,), (1535551137,)], "t bigint")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(format_utc(F.col("t")).alias("s"), *minute_partitions(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert [r.s for r in rows] == ["2019-11-29T08:23:27", "2019-11-29T08:42:02", "2018-08-29T13:58:57"]
    assert tuple(rows[2])[1:] == (2018, 8, 29, 13, 58)


STATION_SCHEMA = ("bikes_available int, docks_available int, is_renting boolean, is_returning boolean, "
                  "last_updated bigint, station_id string, name string, latitude double, longitude double")


def test_latest_per_station_tie_rule_matches_brute_force(spark):
    # made-up observations with ties on time, null ids and null names
    rows = [
        (1, 5, True, True, 100, "a", "x", 1.0, 2.0),
        (2, 5, True, True, 100, "a", "x", 1.0, 2.0),
        (2, 5, True, True, 100, "a", None, 1.0, 2.0),
        (0, 9, False, True, 90, "a", "z", 1.0, 2.0),
        (3, 3, True, True, 50, None, "n1", 0.0, 0.0),
        (3, 3, True, True, 50, None, "n2", 0.0, 0.0),
        (7, 1, True, False, 200, "b", "y", None, 5.0),
        (7, 1, True, False, 200, "b", "y", 4.0, 5.0),
    ]
    df = spark.createDataFrame(rows, STATION_SCHEMA)
    got = {r.station_id: tuple(r) for r in latest_per_station(df).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in STATION_SCHEMA.split(", ")])
    order = ["last_updated", "bikes_available", "docks_available", "is_renting", "is_returning",
             "name", "latitude", "longitude"]
    for sid, grp in pdf.groupby("station_id", dropna=False):
        recs = grp.to_dict("records")
        key = lambda r: tuple((0, 0) if pd.isna(r[c]) or r[c] is None else (1, r[c]) for c in order)
        best = max(recs, key=key)
        sid = None if pd.isna(sid) else sid
        g = got[sid]
        assert g[0] == sid
        assert g[1:] == (best["last_updated"], best["bikes_available"], best["docks_available"],
                         best["is_renting"], best["is_returning"],
                         None if pd.isna(best["name"]) else best["name"],
                         None if pd.isna(best["latitude"]) else best["latitude"], best["longitude"])


def test_mart_round_trip_and_full_replace(spark, workdir):
    # made-up stations; the names hold what CSV has to escape
    at = 1772605815  # 2026-03-04 06:30:15 UTC
    rows = [(0, 7, False, True, at, "u", ' "quoted", then\na line ', -3.5, 170.25),
            (2147483647, 0, True, False, at + 1, "v", None, None, None)]
    path = os.path.join(workdir, "mart")
    mart_io.write_mart(mart_snapshot(spark.createDataFrame(rows, STATION_SCHEMA)), path)
    minute = os.path.join("year=2026", "month=3", "day=4", "hour=6", "minute=30")
    first = mart_io.current_mart_path(spark, path).replace("file:", "")
    assert os.path.isdir(os.path.join(first, minute))
    u, v = mart_io.read_mart_minute(spark, path, 2026, 3, 4, 6, 30).orderBy("station_id").collect()
    assert (u.bikes_available, u.is_renting, u.name, u.latitude) == (0, False, ' "quoted", then\na line ', -3.5)
    assert (v.bikes_available, v.name, v.latitude) == (2147483647, None, None)
    # a later snapshot replaces the mart whole and leaves the earlier one untouched
    later = [(1, 1, True, True, at + 3600, "u", "u", 1.0, 1.0)]
    mart_io.write_mart(mart_snapshot(spark.createDataFrame(later, STATION_SCHEMA)), path)
    current = mart_io.current_mart_path(spark, path).replace("file:", "")
    assert current != first and not os.path.exists(os.path.join(current, minute))
    assert os.path.isdir(os.path.join(first, minute))
    assert mart_io.read_mart_text(spark, path).count() == 1
