"""Areas without bikes against a second-by-second replay of made-up stations."""

import math
import random

from spokestream.functions.geo import EARTH_RADIUS_M
from spokestream.operators import areas

POINT = ("topic string, station_id string, last_updated long, bikes_available int, docks_available int, is_renting boolean, "
         "is_returning boolean, name string, latitude double, longitude double")


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_gaps_equal_a_replay(spark):
    r = random.Random(6)
    base = [(48.0, 2.0), (0.0, 179.9995), (0.0, -179.9995), (89.9999, 10.0), (89.9999, -170.0)]
    places = {(t, f"s{n}"): (base[n % 5][0] + r.uniform(-0.004, 0.004) * (n % 5 == 0), base[n % 5][1] + r.uniform(-0.004, 0.004))
              for t in "xy" for n in range(14)}
    series, end = {}, 200_000
    for key in places:
        times = sorted(r.sample(range(0, end, 500), r.choice([1, 2, 40])))
        series[key] = [(t, r.choice([0, 0, 0, 2])) for t in times]
    rows = [(*k, t, n, 1, True, True, "n", *places[k]) for k, points in series.items() for t, n in points]
    rows += [("x", "unplaced", t, 5, 1, True, True, "n", 0.0, 0.0) for t in (0, end)]
    points = spark.createDataFrame(rows, POINT)
    placed = spark.createDataFrame([(*k, *p) for k, p in places.items()], "topic string, station_id string, latitude double, longitude double")
    near = {k: [o for o in places if o != k and o[0] == k[0] and metres(places[k], places[o]) <= 500] for k in places}

    def bikes(key, t):
        known = [n for (at, n), (until, _) in zip(series[key], series[key][1:]) if at <= t < until]
        return known[0] if known else None

    want = []
    for key in places:
        start = None
        for t in range(0, end + 500, 500):
            gap = bikes(key, t) == 0 and not any(bikes(o, t) for o in near[key])
            if gap and start is None:
                start = t
            if not gap and start is not None:
                want.append((*key, start, t, len(near[key])))
                start = None
    got = sorted(map(tuple, areas.bike_gaps(points, placed).collect()))
    assert got == sorted(want) and len(want) > 40
    assert max(map(len, near.values())) > 1
