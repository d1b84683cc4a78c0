"""Plan shape: no nested-loop or cartesian joins, no Python evaluation in the hot paths."""

from __future__ import annotations

import pytest

from aerotune.operators import delays, linkage, quality, songs


BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/flight_records.parquet")
    entries = delays.delay_entries(quality.valid_flights(recs))
    plan = plan_of(entries)
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]
    for df in (quality.route_flights(recs), entries):
        pushed = plan_of(df).split("PushedFilters: [")[1].split("]")[0]
        assert "IsNotNull(origin" in pushed and "GreaterThan" in pushed
