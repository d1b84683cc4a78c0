"""Compressed token files give back every id, by document, by range and in order."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerotune.llm import repair
from aerotune.llm.tokens import tokenizer_json


@pytest.mark.parametrize("seed", range(12))
def test_grammar_round_trip_and_random_access(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 200, rng.integers(1, 60))
    ids = rng.choice([3, 5, 70_000, 9], int(counts.sum()), p=[0.6, 0.2, 0.1, 0.1])
    if seed % 3 == 0:
        ids = np.tile([1, 2, 3, 4, 1, 1], len(ids) // 6 + 1)[:len(ids)]
    grammar = repair.compress(ids, counts)
    reader = repair.Reader(grammar)
    again, sizes = reader.documents()
    assert again.tolist() == ids.tolist() and sizes.tolist() == counts.tolist()
    assert grammar["spans"].tolist() == reader.length[grammar["first"]:].tolist()
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert all(reader.document(i).tolist() == p.tolist() for i, p in enumerate(parts))
    for _ in range(20):
        a, b = sorted(rng.integers(0, len(ids) + 1, 2))
        if a < b:
            assert reader.slice(a, b).tolist() == ids[a:b].tolist()
    if len(ids) > 2000:
        assert len(grammar["symbols"]) < 0.8 * len(ids)


def test_files_in_id_order(spark, tmp_path, sf01):
    library = Tokenizer.from_str(tokenizer_json())
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(150).collect()]
    rows += [(5000, None), (5001, ""), (7, "again"), (7, "again"), (-3, "below zero"), (None, "no id")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, part int, tokens int")
    repair.write_tokens(docs, tokenizer_json(), str(tmp_path / "a"))
    got = sorted(repair.read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    at = 0
    assert len(got) == len(rows)
    for r, (i, text) in zip(got, rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    repair.write_tokens(docs.limit(0), tokenizer_json(), str(tmp_path / "b"))
    assert repair.read_tokens(spark, str(tmp_path / "b")).count() == 0
