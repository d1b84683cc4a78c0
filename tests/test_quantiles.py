"""Sketch quantiles stay within their rank error bound and do not depend on partitioning."""

from __future__ import annotations

import bisect
import math

from aerotune.operators import delays, quality, stats
from aerotune.plans import flights


def test_quantile_ranks_within_bound(spark, sf01):
    got = {(r.record_type, r.code): r for r in flights.approx_delay_quantiles(spark, sf01).collect()}
    entries = delays.delay_entries(quality.valid_flights(spark.read.parquet(f"{sf01}/flight_records.parquet")))
    groups: dict[tuple, list[float]] = {}
    for r in entries.select("record_type", "code", "value").collect():
        groups.setdefault((r.record_type, r.code), []).append(r.value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.flights == n
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            assert lo <= hi, "not an observed value"
            target = math.ceil(p * n)
            assert min(abs(target - lo), abs(target - hi), 0 if lo <= target <= hi else n) <= 0.01 * n + 1e-9


def test_quantiles_ignore_partitioning(spark, sf01):
    entries = delays.delay_entries(quality.valid_flights(spark.read.parquet(f"{sf01}/flight_records.parquet")))
    a = stats.approx_quantiles(entries, ["record_type", "code"]).collect()
    b = stats.approx_quantiles(entries.repartition(13), ["record_type", "code"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
