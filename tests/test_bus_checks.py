"""Envelope wrapping, size header check, quarantine reasons and delays on
made-up records and responses."""

import datetime as dt
import json
from spokestream.plans import bus
from tests import helpers


def _tables(spark, tmp, records):
    import os
    helpers.bus_df(spark, records).write.parquet(os.path.join(tmp, "bus_records.parquet"))
    helpers.config_df(spark).write.parquet(os.path.join(tmp, "feed_config.parquet"))
    return tmp


def test_quarantine_size_and_delay(spark, workdir):
    sf, prod = "station_data_sf", "producer_station-san_francisco"
    body = helpers.city_payload([helpers.citybike()])
    ok = helpers.envelope(prod, body, size=len(body.encode()), ingestion_time=1772409600000)
    wrong = helpers.envelope(prod, body, size=5, ingestion_time=1772409600000)
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    records = [
        (sf, 0, 0, ok, ts + dt.timedelta(seconds=1)),
        (sf, 0, 1, wrong, ts + dt.timedelta(minutes=2)),
        (sf, 0, 1, wrong, ts + dt.timedelta(minutes=2)),
        (sf, 0, 2, None),
        (sf, 0, 3, "[1, 2]"),
        (sf, 0, 4, '{"payload": {"network": {"stations": []}}}'),
        (sf, 0, 5, helpers.envelope(prod, '{"network": {"stations": 7}}')),
        ("station_status", 0, 0, helpers.envelope("producer_station_status", '{"data": {}}')),
    ]
    tables_dir = _tables(spark, workdir, records)
    q = {(r.topic, r.kafka_offset): r.reason for r in bus.quarantined_messages(spark, tables_dir).collect()}
    assert q == {(sf, 2): "tombstone", (sf, 3): "not_json", (sf, 4): "no_envelope",
                 (sf, 5): "no_stations", ("station_status", 0): "no_stations"}
    mism = sorted((r.topic, r.kafka_offset, r.declared_size, r.actual_size)
                  for r in bus.size_header_mismatch(spark, tables_dir).collect())
    assert mism == [(sf, 1, 5, len(body.encode())), (sf, 5, 77, len('{"network": {"stations": 7}}')),
                    ("station_status", 0, 77, len('{"data": {}}'))]
    late = {(r.topic, r.kafka_offset): r.delay_ms for r in bus.late_messages(spark, tables_dir).collect()}
    assert late == {(sf, 1): 120000}
    gaps = bus.offset_gaps(spark, tables_dir).collect()
    assert gaps == []
