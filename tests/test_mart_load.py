"""The mart loaded by day against marts rebuilt from all records so far."""

import datetime as dt
import os

import pytest

from spokestream.operators.latest import latest_per_station
from spokestream.plans import mart_load, stations
from spokestream.sources import mart as mart_io
from spokestream.sources import tables, versioned


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_equals_rebuilt_marts(spark, data_root, workdir, scale):
    tables_dir, root = os.path.join(data_root, scale), f"{workdir}/load"
    keys = ["topic", "kafka_partition", "kafka_offset"]
    arrived = {tuple(r)[:3]: dt.date(1970, 1, 1) + dt.timedelta(seconds=r[3]) for r in
               tables.bus_records(spark, tables_dir).selectExpr(*keys, "unix_seconds(kafka_ts)").collect()}
    valid = stations.normalized_station_rows(spark, tables_dir).cache()
    rejects = stations.station_rejects(spark, tables_dir).select(*keys).collect()
    by_day = spark.createDataFrame([(*k, d) for k, d in arrived.items()], "topic string, kafka_partition int, kafka_offset long, day date")
    valid = valid.join(by_day, keys).cache()
    layouts = {r.topic for r in tables.feed_config(spark, tables_dir).where("layout in ('citybikes', 'always_open')").collect()}
    want, before = [], {}
    for day in sorted({d for k, d in arrived.items() if k[0] in layouts}):
        now = {r.station_id: tuple(map(repr, r)) for r in latest_per_station(valid.where(valid.day <= day)).collect()}
        want.append((day, sum(d == day and k[0] in layouts for k, d in arrived.items()), valid.where(valid.day == day).count(),
                     sum(arrived[tuple(r)] == day for r in rejects), len(now), len(now.keys() - before.keys()),
                     sum(now[s] != row for s, row in before.items()), sum(r[-2:] == ("0.0", "0.0") for r in now.values())))
        before = now
    assert sorted(map(tuple, mart_load.load_by_day(spark, tables_dir, root).collect())) == want
    loaded = mart_io.typed_text_mart(spark, f"{root}/mart")
    assert loaded.count() == want[-1][4] == stations.station_mart_build(spark, tables_dir).count()
    assert spark.read.parquet(f"{root}/metrics").groupBy("metric").agg({"value": "max"}).count() == 3
    assert len(versioned.committed(spark, f"{root}/mart")) == len(want)
    assert mart_load.load_by_day(spark, tables_dir, root).count() == len(want)  # nothing left to load
    assert len(versioned.committed(spark, f"{root}/mart")) == len(want)


def test_a_load_cut_short_is_finished(spark, sf_small, workdir, monkeypatch):
    whole, write = f"{workdir}/whole", mart_io.write_metrics
    want = sorted(mart_load.load_by_day(spark, sf_small, whole).collect())

    def fail(*_):
        monkeypatch.setattr(mart_io, "write_metrics", write)
        raise OSError("no space, made up for the test")

    monkeypatch.setattr(mart_io, "write_metrics", fail)
    with pytest.raises(OSError):
        mart_load.load_by_day(spark, sf_small, f"{workdir}/cut")
    assert sorted(mart_load.load_by_day(spark, sf_small, f"{workdir}/cut").collect()) == want
