"""Layover bounds, clock edge cases and model invariants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aerotune.operators import features
from aerotune.plans import downloads


def _legs(spark, second_clocks):
    day = dt.datetime(2001, 7, 1)
    rows = [(1, 1, "C1", "AAA", "HUB", day.replace(hour=8), day.replace(hour=10), day)]
    for i, minutes in enumerate(second_clocks):
        dep = day + dt.timedelta(minutes=600 + minutes)
        rows.append((1, 2, f"C{i}", "HUB", "ZZZ", dep, dep + dt.timedelta(minutes=90), day))
    return spark.createDataFrame(rows, "request_id bigint, leg int, carrier string, origin string, "
                                       "dest string, dep_ts timestamp_ntz, arr_ts timestamp_ntz, "
                                       "request_day timestamp_ntz")


def test_label_cannot_be_a_feature():
    with pytest.raises(ValueError):
        features.feature_pipeline(label="price")


def test_split_is_stable_and_disjoint(spark, sf01):
    split = downloads.train_test_split(spark, sf01)
    a = {(r.artist, r.title, r.release, r.price, r.downloads, r.split) for r in split.collect()}
    b = {(r.artist, r.title, r.release, r.price, r.downloads, r.split)
         for r in split.repartition(7).collect()}
    assert a == b
    assert split.count() == split.select("artist", "title", "release", "price", "downloads").count()


def test_model_invariants(spark, sf01, tmp_path):
    table = downloads.song_feature_table(spark, sf01)
    path = str(tmp_path / "model")
    metrics = downloads.train_model(table, path, trees=5, depth=6).first()
    assert metrics.num_features == 24
    assert metrics.rmse < metrics.baseline_rmse
    usable = table.filter("downloads IS NOT NULL AND price IS NOT NULL").count()
    assert metrics.train_rows + metrics.test_rows == usable
    model = PipelineModel.load(path)
    requests = downloads.song_request_parse(spark, sf01)
    first = downloads.score_requests(model, requests, table)
    second = downloads.score_requests(PipelineModel.load(path), requests, table)
    assert sorted(first.collect()) == sorted(second.collect())
    rows = first.collect()
    assert len(rows) == requests.count() == len({r.request_id for r in rows})
    assert all(r.predicted >= 0 for r in rows if r.match_tier < 3)
    assert all(r.predicted == 4175 for r in rows if r.match_tier == 3)
    vectors = features.as_array(features.embedding_stages(model).transform(table.filter("price IS NOT NULL")))
    assert {len(r.features) for r in vectors.select("features").collect()} == {24}


@pytest.mark.parametrize("bucket", [7, 1_000_000])
def test_lower_medians_equal_sorted_lists(spark, bucket):
    rng = random.Random(bucket)
    rows = [(rng.choice([None, round(rng.random(), 2)]), rng.choice([rng.random(), 0.5])) for _ in range(301)]
    df = spark.createDataFrame(rows, "a double, b double").withColumn("c", F.lit(None).cast("double"))
    got = {r.column: (r.non_null, r.fill_value) for r in features.lower_medians(df, ["a", "b", "c"], bucket).collect()}
    for i, name in enumerate("ab"):
        values = sorted(r[i] for r in rows if r[i] is not None)
        assert got[name] == (len(values), values[(len(values) - 1) // 2])
    assert got["c"] == (0, None)


def test_one_saved_model_serves_all_scoring(spark, sf001, monkeypatch):
    from aerotune.plans.common import inputs_id, state_dir_for
    from aerotune.sources.tables import VersionedTable
    _, path = downloads.saved_download_model(spark, sf001)
    monkeypatch.setattr(downloads, "train_model", None)  # nothing may train again
    assert downloads.saved_download_model(spark, sf001)[1] == path
    rows = downloads.predict_downloads(spark, sf001).collect()
    assert len({r.request_id for r in rows}) == len(rows) == downloads.song_request_parse(spark, sf001).count()
    errors = {r.model: r for r in downloads.prediction_mse(spark, sf001).collect()}
    assert set(errors) == {"forest", "constant"} and all(r.mse >= 0 for r in errors.values())
    shares = downloads.download_feature_importance(spark, sf001).collect()
    assert len(shares) == 6 and min(r.importance for r in shares) >= 0
    assert abs(sum(r.importance for r in shares) - 1) < 1e-6 or not any(r.importance for r in shares)
    store = VersionedTable(spark, state_dir_for(spark, "download_model", sf001))
    assert f"{store.latest_paths()[inputs_id(spark, sf001, downloads.MODEL_INPUTS)]}/model" == path


@pytest.mark.parametrize("compat", [False, True])
def test_correlations_need_no_linked_rows(spark, compat):
    # Names and numbers are made up for the test.
    rng = random.Random(5)
    songs = spark.createDataFrame(
        [("a", f"song {rng.choice('xyz')}{i}", f"r{i}", rng.choice([None, rng.random()]), 0.5) for i in range(40)],
        "artist string, title string, release string, artist_familiarity double, artist_hotness double")
    records = spark.createDataFrame(
        [("a", f"song {rng.choice(['', 'x', 'y', 'z'])}", float(i), rng.choice([None, i * i]), "good", 4)
         for i in range(60)],
        "artist string, title string, price double, downloads int, confidence string, confidence_id int")
    got = downloads.linked_correlations(*downloads.linkage.link_sides(records, songs), compat)
    expected = {r.feature: r for r in downloads.correlations(
        downloads.linkage.link_downloads(records, songs), compat).collect()}
    rows = {r.feature: r for r in got.collect()}
    assert set(rows) == set(expected) and rows["artist_familiarity"].pairs > 100
    assert {n: r.pairs for n, r in rows.items()} == {n: r.pairs for n, r in expected.items()}
    assert rows["artist_familiarity"].correlation == pytest.approx(expected["artist_familiarity"].correlation, rel=1e-9)
    assert rows["artist_hotness"].correlation is None and expected["artist_hotness"].correlation is None
