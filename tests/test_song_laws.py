"""Laws of the song jobs whose exact output is not fixed."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerotune.plans import downloads, songs


def test_kmeans_centroid_laws(spark, sf01):
    cents = songs.kmeans_centroids(spark, sf01).collect()
    points = songs.song_feature_values(spark, sf01)
    valid = {r.task: r["count"] for r in points.groupBy("task").count().collect()}
    by_task = {}
    for r in cents:
        by_task.setdefault(r.task, []).append(r)
    assert set(by_task) == set(valid)
    for task, rows in by_task.items():
        assert len(rows) <= 3
        assert sum(r.size for r in rows) == valid[task]
        assert all(r.cost >= 0 for r in rows)
    assigned = songs.kmeans_song_clusters(spark, sf01).join(points, ["task", "track_id"]).collect()
    for r in assigned:
        best = None
        for c in by_task[r.task]:
            d = abs(r.x - c.centroid_x) if r.y is None else math.hypot(r.x - c.centroid_x, r.y - c.centroid_y)
            if best is None or d < best[0] - 1e-12 or (abs(d - best[0]) <= 1e-12 and c.cluster_id > best[1]):
                best = (d, c.cluster_id)
        assert r.cluster_id == best[1]


def test_cluster_labels_follow_centres(spark, sf01):
    labels = songs.cluster_labels(spark, sf01).collect()
    order = {"loudness": ["quiet", "medium", "loud"], "length": ["short", "medium", "long"],
             "tempo": ["slow", "medium", "fast"], "hotness": ["cool", "mild", "hot"],
             "combined_hotness": ["cool", "mild", "hot"]}
    by_task = {}
    for r in labels:
        by_task.setdefault(r.task, []).append(r)
    for task, rows in by_task.items():
        rows.sort(key=lambda r: r.centre)
        assert [r.label for r in rows] == order[task][:len(rows)]
        for r in rows:
            assert r.low <= r.centre + 1e-9 and r.centre <= r.high + 1e-9 or task == "combined_hotness"


def test_clusters_are_contiguous_value_ranges(spark, sf01):
    rows = songs.agglomerative_clusters_1d(spark, sf01).collect()
    ranges = {}
    for r in rows:
        lo, hi = ranges.get((r.task, r.cluster_id), (r.x, r.x))
        ranges[(r.task, r.cluster_id)] = (min(lo, r.x), max(hi, r.x))
    for task in {t for t, _ in ranges}:
        spans = sorted(v for (t, _), v in ranges.items() if t == task)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        ids = [c for (t, c), v in sorted(ranges.items(), key=lambda kv: kv[1]) if t == task]
        assert ids == sorted(ids)


def test_feature_vector_laws(spark, sf01):
    vecs = downloads.feature_vectors(spark, sf01)
    table = downloads.song_feature_table(spark, sf01).filter("price IS NOT NULL")
    assert vecs.count() == table.count()
    for r in vecs.collect():
        assert len(r.features) == 24
    rows = vecs.select("artist", "features").collect()
    seen = {}
    for r in rows:
        key = r.artist
        if key in seen:
            assert seen[key] == r.features[4:14]
        seen[key] = r.features[4:14]
    scalars = table.select("price", "confidence_id", "artist_familiarity_imputed",
                           "artist_hotness_imputed").collect()
    firsts = vecs.select(F.slice("features", 1, 4).alias("f")).collect()
    assert sorted(tuple(float(v) for v in r) for r in scalars) == sorted(tuple(r.f) for r in firsts)
