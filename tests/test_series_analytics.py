"""Series analytics on a made-up station history against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from spokestream.operators import series
from spokestream.plans import analytics

COLS = "topic string, station_id string, last_updated bigint, bikes_available int, docks_available int, " \
       "is_renting boolean, is_returning boolean, name string, latitude double, longitude double"


@pytest.fixture(scope="module")
def history(spark):
    rnd = random.Random(21)
    rows = []
    for sid in ("a", "b"):
        t = 1773000000 + rnd.randrange(0, 3600)
        for _ in range(150):
            t += rnd.choice([30, 300, 2000, 9000, 90000])
            rows.append(("tp", sid, t, rnd.choice([0, 0, 1, 5, 9]), rnd.choice([0, 3, 7]),
                         rnd.random() < 0.7, True, "n", 1.0, 2.0))
    return rows


def _pairs(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        out.setdefault(r[1], []).append(r)
    return out


def test_outage_sessions(spark, history, monkeypatch):
    pts = spark.createDataFrame(history, COLS)
    monkeypatch.setattr(analytics, "series_points", lambda s, d: pts)
    got = sorted(tuple(r) for r in analytics.station_outage_sessions(spark, "unused").collect())
    want = []
    for sid, ser in _pairs(history).items():
        i = 0
        while i < len(ser):
            if not ser[i][5]:
                j = i
                while j + 1 < len(ser) and not ser[j + 1][5]:
                    j += 1
                end = ser[j + 1][2] if j + 1 < len(ser) else None
                want.append(("tp", sid, ser[i][2], end, j - i + 1))
                i = j + 1
            else:
                i += 1
    assert got == sorted(want, key=lambda w: (w[1], w[2]))


def test_flows_and_empty_full(spark, history, monkeypatch):
    pts = spark.createDataFrame(history, COLS)
    monkeypatch.setattr(analytics, "series_points", lambda s, d: pts)
    flows = {(r.station_id, int(r.hour.timestamp())): (r.returned, r.taken, r.pairs)
             for r in analytics.station_hourly_flows(spark, "unused").collect()}
    ef = {(r.station_id, r.day.toordinal()): (r.observed_seconds, r.empty_seconds, r.full_seconds)
          for r in analytics.station_empty_full_seconds(spark, "unused").collect()}
    wf, we = {}, {}
    import datetime as dt
    for sid, ser in _pairs(history).items():
        for a, b in zip(ser, ser[1:]):
            h = b[2] // 3600 * 3600
            d = b[3] - a[3]
            r, t, n = wf.get((sid, h), (0, 0, 0))
            wf[(sid, h)] = (r + max(d, 0), t + max(-d, 0), n + 1)
            s = a[2]
            while s < b[2]:
                day_end = (s // 86400 + 1) * 86400
                e = min(day_end, b[2])
                k = (sid, dt.date(1970, 1, 1).toordinal() + s // 86400)
                o, em, fu = we.get(k, (0, 0, 0))
                we[k] = (o + e - s, em + (e - s if a[3] == 0 else 0), fu + (e - s if a[4] == 0 else 0))
                s = e
    assert flows == wf
    assert ef == we
