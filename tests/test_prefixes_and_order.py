"""Best prefix matches, counted itineraries and global order equal their plain definitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aerotune.operators import features, linkage, ordering
from tests.conftest import rows_equal


def test_best_match_equals_looking_at_every_row(spark):
    rng = random.Random(8)

    def text(size):
        return "".join(rng.choice("ab ") for _ in range(size))
    rows = [(text(rng.randint(1, 14)), text(rng.randint(1, 14)), rng.choice([None, "r"]), rng.choice([None, 1.0, 2.0]),
             rng.randint(0, 2), 0.5, 0.5, rng.randint(0, 9)) for _ in range(300)]
    rows += rows[:20]
    asked = [(i, rng.choice([None, text(rng.randint(1, 6)), rng.choice(rows)[0][:rng.randint(1, 14)]]),
              rng.choice([None, text(rng.randint(1, 6)), rng.choice(rows)[1][:rng.randint(1, 14)]])) for i in range(200)]
    # Both parts of one row, so that long prefixes match together too.
    asked += [(200 + i, r[0][:rng.randint(1, 14)], r[1][:rng.randint(1, 14)]) for i, r in enumerate(rows[:100])]
    features = spark.createDataFrame(rows, "artist string, title string, release string, price double, "
                                           "confidence_id int, artist_familiarity_imputed double, "
                                           "artist_hotness_imputed double, downloads int")
    requests = spark.createDataFrame(asked, "request_id int, artist string, title string")
    want = []
    for i, a, t in asked:
        by_artist = [a is not None and r[0].startswith(a) for r in rows]
        by_title = [t is not None and r[1].startswith(t) for r in rows]
        tier, best = 3, (None,) * 8
        for level, hits in ((2, [x or y for x, y in zip(by_artist, by_title)]),
                            (1, [x and y for x, y in zip(by_artist, by_title)])):
            found = [r for r, hit in zip(rows, hits) if hit]
            if found:
                tier, best = level, min(found, key=lambda r: (len(r[0]) + len(r[1]),
                                                              [(v is not None, v or 0) for v in r]))
        want.append((i, *best, tier))
    assert {w[-1] for w in want} == {1, 2, 3}
    rows_equal([tuple(r) for r in linkage.match_tiers(requests, features).collect()], want)


def test_best_match_looks_at_each_name_once(spark):
    """Rows that share artist and title are one candidate, however many there are."""
    features = spark.range(5000).selectExpr(
        "'ab' AS artist", "'cd' AS title", "'r' AS release", "1.0D AS price", "1 AS confidence_id",
        "0.5D AS artist_familiarity_imputed", "0.5D AS artist_hotness_imputed", "int(id) AS downloads")
    requests = spark.createDataFrame([(1, "a", "c")], "request_id int, artist string, title string")
    tiers = linkage.match_tiers(requests, features)
    plan = tiers._jdf.queryExecution().optimizedPlan().toString()
    deepest = plan[plan.rindex("Generate"):]  # what the copies by prefix are made from
    assert "Aggregate" in deepest
    assert tiers.select("downloads", "match_tier").collect() == [(0, 1)]


@pytest.fixture(scope="module")
def matching(spark):
    """Rows that differ in nothing that is returned, and requests with missing and empty parts."""
    rng = random.Random(6)

    def text(size):
        return "".join(rng.choice("ab") for _ in range(size))
    rows = [(text(rng.randint(1, 9)), text(rng.randint(1, 9)), None, 1.0, 0, 0.5, 0.5, rng.randint(0, 3), c)
            for _ in range(60) for c in ("unknown", None)]
    asked = [(i, rng.choice([None, "", text(rng.randint(1, 5))]), rng.choice([None, "", text(rng.randint(1, 5))]))
             for i in range(60)]
    features = spark.createDataFrame(rows, "artist string, title string, release string, price double, "
                                           "confidence_id int, artist_familiarity_imputed double, "
                                           "artist_hotness_imputed double, downloads int, confidence string")
    return asked, rows, spark.createDataFrame(asked, "request_id int, artist string, title string"), features


def check_matches(found, asked, rows, both):
    want = set()
    for i, a, t in asked:
        for r in rows:
            hits = [bool(a) and r[0].startswith(a), bool(t) and r[1].startswith(t)]
            if all(hits) if both else any(hits):
                want.add((i, *r[:8]))
    assert want
    rows_equal([tuple(r) for r in found.collect()], list(want))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_matches_of_both_parts_are_distinct_without_a_shuffle_of_matches(matching):
    asked, rows, requests, features = matching
    check_matches(linkage.match_all(requests, features), asked, rows, both=True)


def test_matches_of_either_part_are_distinct_without_a_shuffle_of_matches(matching):
    asked, rows, requests, features = matching
    check_matches(linkage.match_any(requests, features), asked, rows, both=False)


def test_links_are_distinct_without_a_shuffle_of_links(spark):
    """Titles that begin each other, repeated and null records, and songs dealt over slices."""
    rng = random.Random(4)
    records = [(rng.choice("xy"), "ab ab abba"[:rng.randint(1, 10)], rng.choice([None, 1.0]), rng.choice([None, 1, 2]),
                rng.choice([None, "good"]), 4) for _ in range(80)]
    catalog = [(rng.choice("xyz"), "ab ab abba ba"[:rng.randint(1, 13)], rng.choice([None, "r"]),
                rng.choice([None, 0.5]), 0.25) for _ in range(40)]
    want = {(*r[2:], c[2], c[1], c[0], *c[3:]) for r in records for c in catalog if r[0] == c[0] and c[1].startswith(r[1])}
    linked = linkage.link_downloads(
        spark.createDataFrame(records, "artist string, title string, price double, downloads int, confidence string, "
                                       "confidence_id int"),
        spark.createDataFrame(catalog, "artist string, title string, release string, artist_familiarity double, "
                                       "artist_hotness double"), rows_per_slice=5)
    rows_equal([tuple(r) for r in linked.collect()], [tuple(w) for w in want])
    plan = linked._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_fill_values_come_from_link_counts(spark):
    """Medians over all linked rows without building those rows."""
    rng = random.Random(6)
    records = spark.createDataFrame(
        [(rng.choice("xy"), "ab abba"[:rng.randint(1, 7)], rng.choice([None, 1.0]), rng.randint(1, 9), "good", 4)
         for _ in range(60)],
        "artist string, title string, price double, downloads int, confidence string, confidence_id int")
    catalog = spark.createDataFrame(
        [(rng.choice("xyz"), "ab abba ba"[:rng.randint(1, 10)], None, rng.choice([None, rng.random()]), None)
         for _ in range(50)],
        "artist string, title string, release string, artist_familiarity double, artist_hotness double")
    found = sorted(r[0] for r in linkage.link_downloads(records, catalog).select("artist_familiarity").collect() if r[0])
    sides = linkage.link_sides(records, catalog)
    medians = features.lower_medians(linkage.weighted_songs(*sides), ["artist_familiarity", "artist_hotness"],
                                     times="links")
    assert {tuple(r) for r in medians.collect()} == {
        ("artist_familiarity", len(found), found[(len(found) - 1) // 2]), ("artist_hotness", 0, None)}


@pytest.mark.parametrize("rows_per_bucket", [1_000, 40])
def test_begun_values_equal_comparing_all_pairs(spark, rows_per_bucket):
    rng = random.Random(3)

    def text(size):
        return "".join(rng.choice("abé ") for _ in range(size))
    rows = [(i, rng.choice(["x", "x", "y", None]), rng.choice([text(rng.randint(0, 9)), None])) for i in range(250)]
    rows += [(250 + i, "x", "ab" * 5) for i in range(60)]  # one value over several ranges
    asked = [(rng.choice(["x", "y", "z", None]), rng.choice([text(rng.randint(0, 4)), None])) for _ in range(90)]
    asked += [("x", "ab"), ("x", "abab"), ("x", "abab")]
    got = linkage.begun_by(spark.createDataFrame(rows, "id int, artist string, title string"),
                           spark.createDataFrame(asked, "artist string, title string"),
                           "artist", "title", rows_per_bucket)
    want = {(*r, t) for r in rows for a, t in asked
            if a is not None and t and r[1] == a and r[2] is not None and r[2].startswith(t)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("bucket", [7, 1_000_000])
def test_order_in_ranges_equals_sorting(spark, bucket):
    rng = random.Random(bucket)
    rows = sorted({(rng.choice("ab"), rng.choice([None, 1.5, rng.random()]), rng.randint(0, 99)) for _ in range(200)},
                  key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
    shuffled = rng.sample(rows, len(rows))
    got = ordering.ordered_with_previous(spark.createDataFrame(shuffled, "g string, x double, n int"), ["g"],
                                         ["x", "n"], ["n"], bucket)
    want, before, at = [], None, 0
    for g, x, n in rows:
        before, at = (before, at) if want and want[-1][0] == g else (None, 0)
        want.append((g, x, n, at, before))
        before, at = n, at + 1
    assert got.columns == ["g", "x", "n", "position", "prev_n"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
