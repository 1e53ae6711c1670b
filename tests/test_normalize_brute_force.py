"""normalized_station_rows and station_rejects against a plain-Python
re-implementation of the validation rules over whole tables."""

import calendar
import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from spokestream.plans import stations

TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]\Z")


def is_num(v):
    return type(v) in (int, float)


def num_check(el, k):
    if k not in el:
        return "schema"
    v = el[k]
    return None if v is None or is_num(v) else "datatype"


def text_check(el, k):
    if k not in el:
        return "schema"
    v = el[k]
    return None if v is None or type(v) is str else "datatype"


def seconds(s):
    if not TIME_RE.match(s):
        return None
    try:
        d = dt.datetime(int(s[0:4]), int(s[5:7]), int(s[8:10]), int(s[11:13]), int(s[14:16]), int(s[17:19]))
    except ValueError:
        return None
    return calendar.timegm(d.timetuple())


def count(v):
    if v is None:
        return 0
    x = max(min(float(v), 2147483647.0), -2147483648.0)
    return int(x) if not math.isnan(x) else None


def check(el, layout):
    if not isinstance(el, dict):
        return "other", None
    order = [num_check(el, "free_bikes"), num_check(el, "empty_slots")]
    if layout == "citybikes":
        for flag in ("renting", "returning"):
            if "extra" not in el:
                order.append("schema")
            elif el["extra"] is None:
                order.append("other")
            elif not isinstance(el["extra"], dict):
                order.append("datatype")
            else:
                order.append(num_check(el["extra"], flag))
    if "timestamp" not in el:
        order.append("schema")
    elif el["timestamp"] is None:
        order.append("other")
    elif type(el["timestamp"]) is not str:
        order.append("datatype")
    else:
        order.append(None if seconds(el["timestamp"]) is not None else "timestamp")
    order += [text_check(el, "id"), text_check(el, "name"), num_check(el, "latitude"), num_check(el, "longitude")]
    reason = next((r for r in order if r), None)
    if reason:
        return reason, None
    flag = lambda v: False if v is None else float(v) == 1.0
    coord = lambda v: 0.0 if v is None else float(v)
    always = layout == "always_open"
    return None, (count(el["free_bikes"]), count(el["empty_slots"]),
                  True if always else flag(el["extra"]["renting"]),
                  True if always else flag(el["extra"]["returning"]),
                  seconds(el["timestamp"]), el["id"], el["name"], coord(el["latitude"]), coord(el["longitude"]))


def brute_force(tables_dir):
    cfg = pq.read_table(os.path.join(tables_dir, "feed_config.parquet")).to_pylist()
    layouts = {r["topic"]: r["layout"] for r in cfg if r["layout"] in ("citybikes", "always_open")}
    seen, valid, rejects = set(), {}, {}
    for r in pq.read_table(os.path.join(tables_dir, "bus_records.parquet")).to_pylist():
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if r["topic"] not in layouts or key in seen:
            continue
        seen.add(key)
        layout = layouts[r["topic"]]
        stations_list = None
        if r["value"] is not None:
            text = r["value"].decode("utf-8", "replace")
            try:
                doc = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
                net = doc.get("payload", {}).get("network") if isinstance(doc.get("payload"), dict) else None
                stations_list = net.get("stations") if isinstance(net, dict) else None
            except (ValueError, AttributeError):
                stations_list = None
        if not isinstance(stations_list, list):
            rejects[key + (None,)] = "envelope"
            continue
        for i, el in enumerate(stations_list):
            reason, row = check(el, layout)
            if reason:
                rejects[key + (i,)] = reason
            else:
                valid[key + (i,)] = row
    return valid, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_and_rejects_match_brute_force(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    want_valid, want_rejects = brute_force(tables_dir)
    got_valid = {tuple(r)[:4]: tuple(r)[4:] for r in stations.normalized_station_rows(spark, tables_dir).collect()}
    got_rejects = {tuple(r)[:4]: r.reason for r in stations.station_rejects(spark, tables_dir).collect()}
    assert got_rejects == want_rejects
    assert set(got_valid) == set(want_valid)
    bad = [k for k in want_valid if got_valid[k] != want_valid[k]]
    # names carrying replaced bytes may differ only in how many U+FFFD stand for one bad sequence
    bad = [k for k in bad if "�" not in (want_valid[k][6] or "")]
    assert not bad, [(k, got_valid[k], want_valid[k]) for k in bad[:3]]
