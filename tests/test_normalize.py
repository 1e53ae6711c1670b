"""City-layout validation: one row per valid element, labelled rejects.

The stations are made up for the tests, as are the deliberately
corrupted ones (truncated bodies, HTML error pages, Latin-1 bytes)."""

import json

import pytest
from pyspark.sql import functions as F

from spokestream.operators import city
from spokestream.operators.envelope import read_city_messages
from tests.helpers import REPORTED_S, STATION_ID, bus_df, city_payload, citybike, config_df, envelope

SF = ("station_data_sf", "producer_station-san_francisco")
MRS = ("station_data_marseille", "producer_station-marseille")


def run(spark, records):
    msgs = read_city_messages(spark, bus_df(spark, records), config_df(spark))
    checked = city.checked_city_elements(msgs).persist()
    valid = city.dedupe_elements(city.valid_rows(checked)).orderBy(*city.ELEMENT_KEY).collect()
    rejects = city.dedupe_elements(city.reject_rows(checked)).orderBy(*city.ELEMENT_KEY).collect()
    return valid, rejects


def msg(topic_prod, elements, offset=0):
    topic, prod = topic_prod
    return (topic, 0, offset, envelope(prod, city_payload(elements)))


def test_valid_element_passes_exactly(spark):
    valid, rejects = run(spark, [msg(SF, [citybike()])])
    assert not rejects
    r = valid[0]
    assert (r.station_id, r.name, r.latitude, r.longitude) == (STATION_ID, "Pier Nine", 12.5, -45.25)
    assert (r.bikes_available, r.docks_available, r.is_renting, r.is_returning) == (4, 21, True, True)
    assert (r.element_index, r.last_updated) == (0, REPORTED_S)  # the fraction is cut, not rounded


def test_choosing_rows_does_not_read_the_fields_again(spark):
    msgs = read_city_messages(spark, bus_df(spark, [msg(SF, [citybike()])]), config_df(spark))
    checked = city.checked_city_elements(msgs)
    for rows in (city.valid_rows(checked), city.reject_rows(checked)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("variant_get" in line for line in filters)


def test_a_faulty_element_leaves_its_neighbours(spark):
    els = [citybike(id_="first"), citybike(without=["name"]), citybike(id_="third", returning=0), citybike(free="4")]
    valid, rejects = run(spark, [msg(SF, els)])
    assert [(r.element_index, r.station_id, r.is_returning) for r in valid] == [(0, "first", True), (2, "third", False)]
    assert [(r.element_index, r.reason) for r in rejects] == [(1, "schema"), (3, "datatype")]


def test_always_open_needs_no_flags_and_reports_the_first_fault(spark):
    def element(**change):
        return {k: v for k, v in {**citybike(), **change}.items() if k != "extra" and v != "absent"}

    els = [element(), element(free_bikes="absent", timestamp="?"), element(free_bikes="x", timestamp="?"), element(timestamp="?")]
    valid, rejects = run(spark, [msg(MRS, els)])
    assert [(r.element_index, r.is_renting, r.is_returning) for r in valid] == [(0, True, True)]
    assert [r.reason for r in rejects] == ["schema", "datatype", "timestamp"]


@pytest.mark.parametrize("element,reason", [
    (citybike(free=True), "datatype"),
    (citybike(renting=True), "datatype"),
    (citybike(id_=12345), "datatype"),
    (citybike(ts=None), "other"),
    (citybike(ts=REPORTED_S), "datatype"),
    (citybike(ts="2026-03-04T06:30:15+00:00"), "timestamp"),
    (citybike(ts="2026-02-30T06:30:15Z"), "timestamp"),
    (citybike(ts="2026-03-04T24:00:00Z"), "timestamp"),
    (citybike(ts="2026-03-04 06:30:15Z"), "timestamp"),
    (citybike(without=["extra"]), "schema"),
    ("null", "other"),
    ("42", "other"),
    ({**citybike(), "extra": None}, "other"),
    ({**citybike(), "extra": "text"}, "datatype"),
    ({**citybike(), "extra": {"returning": 1}}, "schema"),
    (citybike(lat="37.1"), "datatype"),
    (citybike(name=5), "datatype"),
])
def test_reject_reasons(spark, element, reason):
    valid, rejects = run(spark, [msg(SF, [element])])
    assert not valid
    assert [r.reason for r in rejects] == [reason]
    assert rejects[0].element is not None


def test_nulls_fractions_and_saturation(spark):
    els = [citybike(free=None, empty=3.9, lat=None, lon=None, renting=None, id_=None, name=None),
           citybike(free=3e10, empty=-3.7, ts="2026-03-04t06:30:15z")]
    valid, rejects = run(spark, [msg(SF, els)])
    assert not rejects
    a, b = valid
    assert (a.bikes_available, a.docks_available, a.latitude, a.longitude, a.is_renting) == (0, 3, 0.0, 0.0, False)
    assert a.station_id is None and a.name is None
    assert (b.bikes_available, b.docks_available, b.last_updated) == (2147483647, -3, REPORTED_S)


def test_repeated_key_keeps_last_value(spark):
    raw = json.dumps(citybike())[:-1] + ', "free_bikes": 5}'
    valid, _ = run(spark, [msg(SF, [raw])])
    assert valid[0].bikes_available == 5


def test_message_level_rejects_and_empty_list(spark):
    records = [
        ("station_data_sf", 0, 0, None),
        ("station_data_sf", 0, 1, "<html>503 Service Unavailable</html>"),
        ("station_data_sf", 0, 2, envelope(SF[1], '{"network": {"stations": null}}')),
        ("station_data_sf", 0, 3, envelope(SF[1], '{"error": "quota"}')),
        ("station_data_sf", 0, 4, envelope(SF[1], '{"network": {"stations": []}}')),
        ("station_data_sf", 0, 5, envelope(SF[1], city_payload([citybike()]))[:-40]),
    ]
    valid, rejects = run(spark, records)
    assert not valid
    assert [(r.kafka_offset, r.element_index, r.reason) for r in rejects] == [
        (0, None, "envelope"), (1, None, "envelope"), (2, None, "envelope"),
        (3, None, "envelope"), (5, None, "envelope")]


def test_latin1_bytes_are_replaced_not_fatal(spark):
    text = envelope(SF[1], city_payload([citybike(name="Café")]))
    raw = text.encode("utf-8").replace(b"Caf\\u00e9", b"Caf\xe9")
    assert b"Caf\xe9" in raw
    valid, rejects = run(spark, [("station_data_sf", 0, 0, raw)])
    assert valid[0].name == "Caf�"


def test_repeated_records_count_once_and_partition_elements(spark):
    m = envelope(SF[1], city_payload([citybike(), citybike(without=["name"]), citybike(id_="b")]))
    valid, rejects = run(spark, [("station_data_sf", 0, 7, m), ("station_data_sf", 0, 7, m)])
    assert len(valid) == 2 and len(rejects) == 1
    assert sorted([r.element_index for r in valid] + [r.element_index for r in rejects]) == [0, 1, 2]


def test_unknown_topics_are_ignored(spark):
    valid, rejects = run(spark, [("station_data_elsewhere", 0, 0, envelope("p", city_payload([citybike()])))])
    assert not valid and not rejects
