"""GBFS status and information rows and routing by producer, on made-up stations."""

import json

import pytest

from spokestream.operators import gbfs
from spokestream.operators.envelope import decode_records, parse_messages
from tests.helpers import REPORTED_S, STATION_ID, bus_df, city_payload, citybike, envelope

STATUS_PRODUCER, INFO_PRODUCER = "producer_station_status", "producer_station_information"


def feed(stations, **top) -> str:
    return json.dumps({**top, "data": {"stations": stations}})


def messages(spark, *bodies):
    """Messages of (topic, producer, body)."""
    return parse_messages(decode_records(bus_df(
        spark, [(topic, 0, n, envelope(producer, body)) for n, (topic, producer, body) in enumerate(bodies)])))


def status(spark, element, **top):
    body = feed([{"station_id": "q", **element}], **(top or {"last_updated": 500}))
    return messages(spark, ("station_status", STATUS_PRODUCER, body))


@pytest.mark.parametrize("sent,read", [(None, 0), (6, 6), (6.9, 6), ("6", None), (10 ** 12, 2147483647)])
def test_counts_null_is_zero_and_fractions_are_cut(spark, sent, read):
    row = gbfs.route_status(status(spark, {"num_bikes_available": sent, "num_docks_available": 8})).first()
    assert (row.bikes_available, row.docks_available, row.last_updated) == (read, 8, 500)


@pytest.mark.parametrize("sent,routed,declared", [(1, True, True), (0, False, False), (2, False, False),
                                                  (None, False, None), (0.5, False, None)])
def test_flags(spark, sent, routed, declared):
    m = status(spark, {"is_renting": sent})
    assert gbfs.route_status(m).first().is_renting is routed
    assert gbfs.gbfs_status_declared(m).first().is_renting is declared


def test_declared_schema_adds_electric_bikes(spark):
    both = {"num_bikes_available": 5, "num_ebikes_available": 2}
    assert gbfs.gbfs_status_declared(status(spark, both)).first().bikes_available == 7
    assert gbfs.gbfs_status_declared(status(spark, {**both, "num_ebikes_available": None})).first().bikes_available is None


def test_information_is_routed_by_producer_not_topic(spark):
    place = feed([{"station_id": "q", "name": "Quay", "lat": 1.5, "lon": None}], last_updated=900)
    rows = gbfs.route_information(messages(
        spark, ("station_information", INFO_PRODUCER, place), ("station_information", "stranger", place),
        ("station_data_sf", "producer_station-san_francisco", city_payload([citybike()])))).collect()
    assert sorted((r.station_id, r.name, r.latitude, r.longitude, r.last_updated) for r in rows) == [
        (STATION_ID, "Pier Nine", 12.5, -45.25, REPORTED_S), ("q", "Quay", 1.5, 0.0, 900)]


def test_message_without_time_gives_rows_without_time(spark):
    assert gbfs.route_status(status(spark, {"num_bikes_available": 3}, ttl=10)).first().last_updated is None
    place = feed([{"station_id": "q", "name": "Quay"}], ttl=10)
    assert gbfs.route_information(messages(spark, ("station_information", INFO_PRODUCER, place))).first().last_updated is None


@pytest.mark.parametrize("rest", [" trailing", '{"a": 1}', "]", ', {"b": 2}'])
def test_text_behind_the_object_is_not_json(spark, rest):
    text = envelope(STATUS_PRODUCER, feed([], last_updated=1))
    both = parse_messages(decode_records(bus_df(spark, [("t", 0, 0, text + " \n"), ("t", 0, 1, text + rest)])))
    assert [r.is_json_object for r in both.orderBy("kafka_offset").collect()] == [True, False]


def test_filters_on_parsed_fields_do_not_repeat_the_parse(spark):
    m = status(spark, {}).where("producer_id = 'x' and message_id is not null and ingestion_time > 3")
    plan = m._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1
