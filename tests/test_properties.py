"""Properties: the latest row per station ignores input order and repeated
rows.  Rows are generated, made up for the test."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from spokestream.operators.latest import latest_per_station

SCHEMA = ("bikes_available int, docks_available int, is_renting boolean, is_returning boolean, "
          "last_updated bigint, station_id string, name string, latitude double, longitude double")

row = st.tuples(st.integers(0, 3), st.integers(0, 3), st.booleans(), st.booleans(),
                st.integers(100, 103), st.sampled_from(["a", "b", None]),
                st.sampled_from(["x", "y", None]), st.sampled_from([1.0, 2.0, None]), st.just(5.0))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=12), perm=st.randoms(use_true_random=False), dup=st.integers(0, 3))
def test_latest_ignores_order_and_duplicates(spark, rows, perm, dup):
    shuffled = list(rows) + list(rows[:dup])
    perm.shuffle(shuffled)
    a = sorted(map(tuple, latest_per_station(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    b = sorted(map(tuple, latest_per_station(spark.createDataFrame(shuffled, SCHEMA)).collect()), key=repr)
    assert a == b
