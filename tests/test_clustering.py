"""Clustering: head linkage against a brute-force statement of the rule, k-means laws."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from aerotune.operators import clustering


def brute_head_linkage(points, k):
    """One merge at a time: closest adjacent heads, leftmost on ties, left head survives."""
    clusters = [[i] for i in range(len(points))]

    def dist(a, b):
        pa, pb = points[a], points[b]
        return math.sqrt(sum((x - y) * (x - y) for x, y in zip(pa, pb)))

    while len(clusters) > k:
        gaps = [dist(clusters[i][0], clusters[i + 1][0]) for i in range(len(clusters) - 1)]
        j = gaps.index(min(gaps))
        clusters[j] = clusters[j] + clusters.pop(j + 1)
    label = {}
    for cid, members in enumerate(clusters):
        for m in members:
            label[m] = cid
    return [label[i] for i in range(len(points))]


def _ordered(points):
    if len(points[0]) == 1:
        return sorted(points)
    return sorted(points, key=lambda p: (math.sqrt(p[0] * p[0] + p[1] * p[1]), p[0], p[1]))


def scan(points, k):
    """Cluster of every ordered point, from the levels of one scan."""
    stack = clustering.HeadStack([])
    levels = [stack.visit(p[0], p[1] if len(p) == 2 else None, i) for i, p in enumerate(points)]
    heads = [h[4] for h in sorted(levels, key=lambda h: h[2:])[-k:]]
    return [sum(h <= i for h in heads) - 1 for i in range(len(points))]


@pytest.mark.parametrize("seed", range(200))
def test_levels_match_one_merge_at_a_time(seed):
    rng = random.Random(seed)
    dims = rng.choice([1, 2])
    pts = _ordered(sorted({tuple(rng.choice([rng.randint(0, 12), rng.random()]) for _ in range(dims))
                           for _ in range(rng.randint(1, 40))}))
    assert scan(pts, 3) == brute_head_linkage(pts, 3)


def test_single_linkage_would_differ():
    # 0, 2, 5, 9 with k = 2: heads 0 and 5 are 5 apart, so {0, 2} and {5, 9}.
    assert scan([(0.0,), (2.0,), (5.0,), (9.0,)], 2) == [0, 0, 1, 1]


def _points_df(spark, rows):
    return spark.createDataFrame(rows, "task string, track_id string, x double, y double")


def test_agglomerate_spark_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        rows.append(("a", f"t{i}", float(rng.randint(0, 60)), None))
        rows.append(("b", f"t{i}", round(rng.random(), 2), round(rng.random(), 2)))
    rows.append(("a", "dup", rows[0][2], None))  # repeated value, separate song
    out = {(r.task, r.track_id): r.cluster_id
           for r in clustering.agglomerate(_points_df(spark, rows), 3).collect()}
    for task, dims in (("a", 1), ("b", 2)):
        pts = _ordered(sorted({(r[2],) if dims == 1 else (r[2], r[3]) for r in rows if r[0] == task}))
        expected = dict(zip(pts, brute_head_linkage(pts, 3)))
        for r in rows:
            if r[0] == task:
                key = (r[2],) if dims == 1 else (r[2], r[3])
                assert out[(task, r[1])] == expected[key]


@pytest.mark.parametrize("seed, block", [(3, 4), (4, 9), (5, 1)])
def test_tiny_blocks_match_brute_force(spark, seed, block):
    """Heads pass between many blocks, for one-value and two-value tasks at once."""
    rng = random.Random(seed)
    rows = [("a", f"s{i}", float(rng.randint(-90, 90)) / 4, None) for i in range(60)]
    rows += [("b", f"s{i}", float(rng.randint(0, 9)), float(rng.randint(0, 9))) for i in range(50)]
    got = {(r.task, r.track_id): r.cluster_id
           for r in clustering.agglomerate(_points_df(spark, rows), 3, block).collect()}
    for task, dims in (("a", 1), ("b", 2)):
        pts = _ordered(sorted({r[2:2 + dims] for r in rows if r[0] == task}))
        expected = dict(zip(pts, brute_head_linkage(pts, 3)))
        assert all(got[r[:2]] == expected[r[2:2 + dims]] for r in rows if r[0] == task)


def test_fewer_points_than_clusters(spark):
    rows = [("t", "a", 1.0, None), ("t", "b", 2.0, None), ("t", "c", 2.0, None)]
    got = {r.track_id: r.cluster_id for r in clustering.agglomerate(_points_df(spark, rows), 3).collect()}
    assert got == {"a": 0, "b": 1, "c": 1}


def test_kmeans_laws(spark):
    rng = random.Random(3)
    rows = [("t", f"s{i}", rng.gauss(0, 1) + (5 if i % 3 == 0 else 0), None) for i in range(200)]
    rows += [("u", f"s{i}", rng.random(), rng.random()) for i in range(100)]
    pts = _points_df(spark, rows)
    assigned, cents = clustering.kmeans(pts, 3, 10, seed=11)
    got = assigned.collect()
    assert len(got) == len(rows)
    for r in got:
        best = None
        for cid, cx, cy in cents[r.task]:
            d = abs(r.x - cx) if r.y is None else math.sqrt((r.x - cx) ** 2 + (r.y - cy) ** 2)
            if best is None or d < best[0] or (d == best[0] and cid > best[1]):
                best = (d, cid)
        assert r.cluster_id == best[1]
    again, _ = clustering.kmeans(pts.repartition(5), 3, 10, seed=11)
    assert sorted((r.task, r.track_id, r.cluster_id) for r in again.collect()) == \
        sorted((r.task, r.track_id, r.cluster_id) for r in got)


def test_kmeans_tie_goes_to_higher_id(spark):
    # Point 1 between centroids 0 and 2 goes to the second centroid.
    pts = _points_df(spark, [("t", "p", 1.0, None)])
    out = clustering.assign_nearest(pts, {"t": [(0, 0.0, None), (1, 2.0, None)]}).first()
    assert out.cluster_id == 1


def test_adjusted_rand_identity_and_cramers_v(spark):
    rows = [("t", f"s{i}", i % 3) for i in range(30)]
    a = spark.createDataFrame(rows, "task string, track_id string, cluster_id int")
    b = spark.createDataFrame([(t, s, (c + 1) % 3) for t, s, c in rows], a.schema)
    ari = clustering.adjusted_rand(a, b, ["task"], ["track_id"]).first()
    assert ari.points == 30 and abs(ari.ari - 1.0) < 1e-12
    wide = spark.createDataFrame([(f"s{i}", i % 2, (i // 2) % 3) for i in range(24)] + [("x", None, 1)],
                                 "track_id string, p int, q int")
    v = clustering.cramers_v(wide, [("p", "q")]).first()
    obs = np.zeros((2, 3))
    for i in range(24):
        obs[i % 2, (i // 2) % 3] += 1
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = ((obs - exp) ** 2 / exp).sum()
    assert v.songs == 24
    assert abs(v.cramers_v - math.sqrt(chi2 / (24 * 1))) < 1e-12


def test_block_size_changes_nothing(spark, sf01):
    from aerotune.plans import songs
    pts = songs._points(spark, sf01).filter("task = 'combined_hotness'")
    one = {r.track_id: r.cluster_id for r in clustering.agglomerate(pts, 3).collect()}
    many = {r.track_id: r.cluster_id for r in clustering.agglomerate(pts, 3, block=200).collect()}
    assert one == many and len(one) == pts.count()


def test_centroids_do_not_depend_on_partitions(spark):
    rng = random.Random(9)
    rows = [("t", f"s{i}", rng.random() * 0.1, rng.random()) for i in range(3000)]
    pts = _points_df(spark, rows)
    _, one = clustering.kmeans(pts.repartition(1), 3, 4, seed=1)
    _, many = clustering.kmeans(pts.repartition(7), 3, 4, seed=1)
    assert one == many


def test_centroids_of_very_large_and_small_values(spark):
    from fractions import Fraction
    groups = {0: [1e15, 3e15, 2.5e15 + 0.5], 1: [1e-17, 3e-17, -2e-18], 2: [1.7e308, 1.6e308, 1.0],
              3: [5e-324, 1.5e-323, 0.0], 4: [0.1, 1e15, -1e15, 1e-17]}
    rows = [("t", str(i), v, -v if c % 2 else None, c) for c, vs in groups.items() for i, v in enumerate(vs)]
    frame = spark.createDataFrame(rows, "task string, track_id string, x double, y double, cluster_id int")
    got = clustering.update_centroids(frame)["t"]
    assert got == clustering.update_centroids(frame.repartition(4))["t"]
    for cluster, x, y in got:
        exact = float(sum(map(Fraction, groups[cluster])) / len(groups[cluster]))
        assert abs(x - exact) <= 1e-15 * max(map(abs, groups[cluster])), (cluster, x, exact)
        assert x != 0 and y == (-x if cluster % 2 else None)


def test_kmeans_keeps_clusters_of_tiny_values(spark):
    values = [1e-17, 2e-17, 3e-17, 5.0, 6.0, 1e15, 2e15]
    points = spark.createDataFrame([("t", str(i), v, None) for i, v in enumerate(values)],
                                   "task string, track_id string, x double, y double")
    start = {"t": [(0, 1e-17, None), (1, 5.0, None), (2, 1e15, None)]}
    _, centroids = clustering.kmeans(points, 3, 5, init=start)
    assert [c[1] for c in centroids["t"]] == [2e-17, 5.5, 1.5e15]


def _shrinking(count):
    """Values whose gaps shrink, so that every one of them stays a head until the end."""
    values, at = [], 0.0
    for i in range(count):
        at += 1.0 + 1.0 / (i + 1)
        values.append((at,))
    return values


@pytest.mark.parametrize("most", [1, 3, 64])
def test_few_heads_are_handed_on(spark, most):
    rng = random.Random(most)
    far = [(v[0] + 500.0,) for v in _shrinking(60)]
    cases = [_shrinking(150), _shrinking(90) + far,
             _ordered(sorted({(float(rng.choice([rng.randint(0, 40), 40 * rng.random()])),) for _ in range(120)}))]
    rows = [(f"t{i}", p[0], None, p[0]) for i, case in enumerate(cases) for p in case]
    frame = spark.createDataFrame(rows, "task string, x double, y double, _norm double")
    heads = clustering.final_heads(frame, 3, 20, most)
    for i, case in enumerate(cases):
        labels = brute_head_linkage(case, 3)
        assert [h[0] for h in heads[f"t{i}"]] == [case[labels.index(c)][0] for c in range(3)]


def test_driver_receives_few_heads_of_shrinking_gaps(spark):
    stack = clustering.HeadStack([])
    for i, p in enumerate(_shrinking(2000)):
        stack.visit(p[0], None, i)
    assert len(stack.heads) == 2000  # all of them stand
    later = clustering.HeadStack(stack.heads[-8:], cut=True)
    for i, p in enumerate(_shrinking(2100)[2000:], 2000):
        assert later.visit(p[0], None, i) == stack.visit(p[0], None, i)
    assert not later.short


def test_a_scan_holds_one_block_at_a_time():
    import tracemalloc

    import pyarrow as pa
    points = [{"position": i, "x": float(i), "y": None} for i in range(5_000)]

    def peak(blocks: int) -> int:
        rows = [{"task": "t", "block": b, "points": points, "heads": [], "cut": False} for b in range(blocks)]
        batch = pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("task", pa.string()), ("block", pa.int64()),
            ("points", pa.list_(pa.struct([("position", pa.int64()), ("x", pa.float64()), ("y", pa.float64())]))),
            ("heads", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64()), ("distance", pa.float64()),
                                          ("turn", pa.int64()), ("position", pa.int64())]))), ("cut", pa.bool_())]))
        tracemalloc.start()
        assert sum(out.num_rows for out in clustering._scan_blocks(3, 64)([batch])) == blocks
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used
    assert peak(20) < 2 * peak(1)
