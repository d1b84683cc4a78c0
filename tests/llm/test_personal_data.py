"""Pattern spans equal plain regular expressions; the tagger finds held-out notations."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from aerotune.llm import personal_data
from tests.conftest import scale_dir

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    def fits(kind, found):
        number = re.sub("[^0-9]", "", found)
        return [True, kind == 1 and all(int(p) <= 255 for p in found.split(".")),
                16 <= len(number) <= 19 and luhn(number), 8 <= len(number) <= 15][kind]
    return [(kind, *m.span()) for kind, pattern in enumerate(PATTERNS)
            for m in re.finditer(pattern, text) if fits(kind, m.group())]


@pytest.fixture(scope="module")
def model(spark, sf001):
    return personal_data.fit(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "+", "1", "255", "256", "007", "(", ")", "4111 1111-11111111",
             "4111111111111111", "_", "é", "9.9.9.9", "+1 (555) 010-9999"]  # made-up values
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_tagger_finds_held_out_notations(model):
    rng = np.random.default_rng(123)
    for kind in range(4):
        hits = tries = 0
        while tries < 100:
            written = personal_data._invented(kind, rng)  # made-up personal data
            if personal_data._plausible(kind, written):
                tries += 1
                spans = personal_data._tagged_spans(model, [f"and the one was {written} over the"])[0]
                hits += (kind, 16, 16 + len(written)) in spans
        assert hits >= 65, (personal_data.KINDS[kind], hits)


def test_skipped_windows_hold_nothing(spark, model, sf001):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    texts += ["", "x" * 500 + " 10.20.30.40 " + "y" * 500]
    assert personal_data._tagged_spans(model, texts) == personal_data._tagged_spans(model, texts, every=True)


def test_spans_do_not_depend_on_where_windows_meet(model):
    written = "jane.doe (at) example.com"  # made up
    for before in range(0, 200, 7):
        text = ("some words of no note " * 20)[:before] + " " + written + " and more words" * 9
        assert personal_data._tagged_spans(model, [text])[0] == [(0, before + 1, before + 1 + len(written))]


def test_documents_and_odd_rows(spark, model):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet").select("doc_id", "text")
    added = [(None, "mail a@b.de"), (None, None), (7, ""), (8, "1" * 100_000), (8, "a" * 200_000 + "@"), (7, "")]
    docs = docs.unionByName(spark.createDataFrame(added, docs.schema)).selectExpr("*", "1 AS spans", "2 AS masked")
    got = personal_data.personal_data(docs, model, masked=True).collect()
    want = []
    for r in docs.collect():
        long = len(r["text"] or "") > 90_000  # the plain expressions would take too long
        spans = [] if long else plain_spans(r["text"] or "")
        base = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for k, s, e in spans)
        want.append((repr(r["doc_id"]), *[sum(s[0] == k for s in spans) for k in range(4)],
                     sha256(base.encode()).hexdigest()))
        if r["text"] == "mail a@b.de":
            assert [(g["spans"], g["masked"]) for g in got if g["n_email"] and g["doc_id"] is None] == [
                ("email:5:11", "mail [email]")]
    assert sorted((repr(g["doc_id"]), *g[1:6]) for g in got) == sorted(want)
    assert personal_data.personal_data(docs.limit(0), model).count() == 0


def test_learns_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.fit(empty, windows=100).bias.shape == (5,)
