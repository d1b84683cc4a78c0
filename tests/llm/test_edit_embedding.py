"""Fingerprints follow edits: few edits keep them alike, other texts are not."""

import hashlib
import random

import numpy as np

from aerotune.llm import edit_embedding as ee


def _text(rng, n):
    return "".join(rng.choice("abcdefghijklmnop  ") for _ in range(n))


def _edit(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(chars)), rng.random()
        if kind < 0.3:
            chars.insert(at, "q")
        elif kind < 0.6:
            del chars[at]
        else:
            chars[at] = "z"
    return "".join(chars)


def _walk(text):
    """One text, one step at a time: the notes at every step."""
    kinds = ee.mix(np.array([ord(c) & 0xFFFF for c in text], np.uint64) + np.uint64(7))
    notes, at, step = [], 0, 0
    for k in kinds.tolist():
        stay = int(ee._STAY[((k >> 40) & 63) * ee._PERIOD + step % ee._PERIOD])
        notes += ["0123456789abcdef"[(k >> 20) & 15]] * stay
        step += stay
    return (notes + notes[-1:] * 2 * len(text))[:2 * len(text)]


def test_fingerprint_is_the_sampled_walk():
    rng = random.Random(1)
    texts = [_text(rng, rng.randint(1, 4000)) for _ in range(40)] + ["é😀" * 30]
    texts += [_text(rng, n) for n in (4097, 9000, 30_000)] + [_text(rng, rng.randint(0, 300)) for _ in range(80)]
    for text, mark in zip(texts, ee.fingerprints(texts)):
        assert mark[1:] == "".join(_walk(text)[::1 << (ord(mark[0]) - 97)])


def test_likeness_follows_edits():
    rng = random.Random(2)
    texts = [_text(rng, rng.randint(300, 20_000)) for _ in range(120)]
    marks = ee.fingerprints(texts)
    near = [ee.likeness(a, b) for a, b in zip(marks, ee.fingerprints([_edit(rng, t, 2) for t in texts]))]
    far = [ee.likeness(a, b) for a, b in zip(marks, marks[1:])]
    assert np.median(near) > 0.9 and np.mean(near) > 0.8 and max(far) < 0.4
    assert ee.fingerprints(texts[3:5]) == marks[3:5]
    # A text just over and one just under a change of stride still compare.
    long = _text(rng, 8192)
    a, b = ee.fingerprints([long, long[:-1]])
    assert a[0] != b[0] and ee.likeness(a, b) > 0.98 and ee.likeness("a", "a") == 1.0


def test_long_text_stays_alike_after_an_insertion():
    rng = random.Random(4)
    texts = [_text(rng, 60_000) for _ in range(15)]
    moved = ee.fingerprints([_text(rng, 20) + t for t in texts])
    assert np.median([ee.likeness(a, b) for a, b in zip(ee.fingerprints(texts), moved)]) > 0.9


def test_report(spark):
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(200, 3000)) for _ in range(60)]
    texts += [_edit(rng, texts[0], 1), texts[5], None, "", "x" * 100_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in ee.fingerprint_report(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        r = got[i]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = ee.fingerprints([text, edited, after])
        assert (r["fingerprint"], r["edited_fingerprint"]) == (a, b)
        assert (r["near_edited"], r["near_next"]) == (ee.likeness(a, b), ee.likeness(a, c))
    assert got[61]["like_id"] == 5 and got[60]["like_id"] == 0 and got[7]["like_id"] is None
    assert ee.fingerprint_report(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "lone"), (4, "twice"), (4, "twice")], "doc_id long, text string")
    assert ee.fingerprint_report(odd).count() == 3


def test_packed_texts_come_back_in_bounded_groups(monkeypatch):
    monkeypatch.setattr(ee, "GROUP_CHARS", 1000)
    texts = ["", "é\U0001f600\x00", "x" * 5000, *["word " * 60] * 9]
    batch = ee.pa.RecordBatch.from_pydict({"doc_id": [None, *range(1, len(texts))], "text": texts})
    groups = [g for packed in ee._pack([batch]) for g in ee._unpack(packed)]
    assert [t for _, group in groups for t in group] == texts
    assert [i for ids, _ in groups for i in ids] == [None, *range(1, len(texts))]
    assert all(len(group) == 1 or sum(map(len, group)) <= 1000 for _, group in groups)


def test_copies_with_a_rewritten_start_share_a_band():
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1000, 4000)) for _ in range(300)]
    edited = [_text(rng, len(t) // 10) + t[len(t) // 10:] for t in texts]
    one, other = ee.fingerprints(texts), ee.fingerprints(edited)
    shared = [bool(set(a.tolist()) & set(b.tolist())) for a, b, x, y in zip(
        ee.band_keys(one), ee.band_keys(other), one, other) if ee.likeness(x, y) >= ee.ALIKE]
    assert len(shared) > 100 and np.mean(shared) > 0.98


def test_every_candidate_is_compared(spark, monkeypatch):
    """Each text is like the one before it, and the first of a bucket is not like all of them."""
    monkeypatch.setattr(ee, "BLOCK", 3)
    rng = random.Random(6)
    texts = [_text(rng, 2000)]
    for i in range(40):
        at = i * 130 % 1870
        texts.append(texts[-1][:at] + _text(rng, 130) + texts[-1][at + 130:])
    marks = ee.fingerprints(texts)
    frame = spark.createDataFrame(list(enumerate(marks)), "doc_id long, fingerprint string")
    got = {r["doc_id"]: (r["like_id"], r["likeness"]) for r in ee.similar_texts(frame).collect()}
    for i in range(1, len(marks)):
        value, other = max((ee.likeness(marks[i], marks[j]), -j) for j in range(i))
        assert got[i] == ((-other, value) if value >= ee.ALIKE else (None, None))
