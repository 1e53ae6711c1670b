"""Plan shape: one JSON parse per message, no Python evaluation, no
Cartesian products, filters and column pruning at the scan."""

import pytest

from spokestream.plans import analytics, bus, stations


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [
    stations.normalized_station_rows, stations.station_rejects, stations.station_mart_build,
    
    analytics.station_hourly_flows, bus.snapshot_totals,
    bus.offset_gaps, analytics.station_outage_sessions,
])
def test_no_python_or_cartesian(spark, sf_small, query):
    plan = executed_plan(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_one_parse_per_message(spark, sf_small):
    plan = optimized_plan(stations.normalized_station_rows(spark, sf_small))
    # try_parse_json appears in plans as a static call of parseJson
    assert plan.count("parseJson") == 1


def test_topic_filter_and_pruning_reach_scan(spark, sf_small):
    plan = executed_plan(stations.station_mart_build(spark, sf_small))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
