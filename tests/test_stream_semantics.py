"""Watermarks, output modes and snapshots of the streaming jobs, on made-up
feeds written as one file per micro-batch."""

import json
import os
from spokestream.sources import versioned
from tests import helpers

T0 = 1773000000


def status_msg(t, stations):
    body = {"last_updated": t, "ttl": 10, "data": {"stations": [
        {"station_id": sid, "num_bikes_available": b, "num_docks_available": 10 - b, "is_renting": 1,
         "is_returning": 1} for sid, b in stations]}}
    return helpers.envelope("producer_station_status", json.dumps(body), message_id=f"s{t}")


def info_msg(t, stations):
    body = {"last_updated": t, "ttl": 10, "data": {"stations": [
        {"station_id": sid, "name": f"Station {sid}", "lat": 40.0, "lon": -73.0} for sid in stations]}}
    return helpers.envelope("producer_station_information", json.dumps(body), message_id=f"i{t}")


def write_batches(spark, root, batches):
    """Each batch becomes one Parquet file; names keep arrival order."""
    os.makedirs(root, exist_ok=True)
    for n, records in enumerate(batches):
        tmp = os.path.join(root + "-parts", f"b{n:03d}")
        helpers.bus_df(spark, records).coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.link(os.path.join(tmp, f), os.path.join(root, f"b{n:03d}.parquet"))


def test_batch_and_stream_writes_follow_each_other(spark, workdir):
    root = os.path.join(workdir, "table")

    def write(x, source=""):
        versioned.write_version(spark.createDataFrame([(x,)], "x int"), root, source)
        return versioned.read_latest(spark, root).first().x

    old, new = (os.path.join(workdir, c) for c in ("old", "new"))
    assert write(1) == 1                                       # a batch build
    assert write(2, versioned.batch_source(old, 0)) == 2       # then a stream
    assert write(3, versioned.batch_source(new, 0)) == 3       # with a new checkpoint
    assert write(9, versioned.batch_source(new, 0)) == 3       # a replay changes nothing
    assert write(4) == 4
