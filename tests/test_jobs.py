"""Batch jobs write what their queries compute.  Rows built inside the tests
(stations, an HTML error page as a bus value) are made up for them."""

import datetime as dt
import os
from spokestream.plans import stations
from spokestream.sources import versioned


def key(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_superseded_versions_are_listed_not_removed(spark, workdir):
    root = os.path.join(workdir, "table")
    df = spark.createDataFrame([(1,)], "x int")
    for v in (1, 2, 3, 3):  # version 3 written twice, as a replayed batch would be
        versioned.write_version(df, root, v)
    old = versioned.superseded(spark, root, keep=2)
    assert len(old) == 1 and "/v=1-" in old[0]
    assert versioned.committed_versions(spark, root) == [1, 2, 3]
    assert versioned.read_latest(spark, root).count() == 1
