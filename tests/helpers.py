"""Builders of small bus dumps for tests.  The stations are made up for the tests; topics and
producers are those that the library routes by."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

BUS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType())])

CONFIG_SCHEMA = ("producer_id string, topic string, layout string, city string, country string, "
                 "url string, poll_seconds int, topic_partitions int")

CONFIG_ROWS = [
    ("producer_station-san_francisco", "station_data_sf", "citybikes", "San Francisco", "US", "u1", 10, 1),
    ("producer_station-marseille", "station_data_marseille", "always_open", "Marseille", "FR", "u2", 10, 1),
    ("producer_station_status", "station_status", "gbfs_status", "X", "US", "u3", 60, 1),
    ("producer_station_information", "station_information", "gbfs_information", "X", "US", "u4", 60, 1),
]


def envelope(producer: str, payload_text: str, message_id: str = "m-1",
             ingestion_time: int = 1772600000000, size: int = 77) -> str:
    return ('{"metadata": {"producer_id": "%s", "size": %d, "message_id": "%s", '
            '"ingestion_time": %d}, "payload": %s}' % (producer, size, message_id, ingestion_time, payload_text))


def city_payload(stations) -> str:
    """A city-layout body; elements may be dicts or raw JSON text."""
    parts = [s if isinstance(s, str) else json.dumps(s) for s in stations]
    return '{"network": {"company": ["made up"], "stations": [' + ", ".join(parts) + "]}}"


def bus_df(spark, records):
    """records: (topic, partition, offset, value_text_or_bytes_or_None[, kafka_ts])."""
    rows = []
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for r in records:
        topic, part, off, value = r[:4]
        ts = r[4] if len(r) > 4 else base + dt.timedelta(seconds=off)
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((b"k", value, topic, part, off, ts, 0))
    return spark.createDataFrame(rows, BUS_SCHEMA)


def config_df(spark):
    return spark.createDataFrame(CONFIG_ROWS, CONFIG_SCHEMA)


STATION_ID = "ab" * 16
REPORTED = "2026-03-04T06:30:15.900000Z"
REPORTED_S = 1772605815


def citybike(id_=STATION_ID, name="Pier Nine", free=4, empty=21, ts=REPORTED, lat=12.5, lon=-45.25,
             renting=1, returning=1, **drop):
    """One element of a city feed; ``without`` names keys to leave out."""
    el = {"id": id_, "name": name, "free_bikes": free, "empty_slots": empty, "latitude": lat, "longitude": lon,
          "timestamp": ts, "extra": {"renting": renting, "returning": returning, "uid": "p9"}}
    for k in drop.get("without", []):
        el.pop(k)
    return el
