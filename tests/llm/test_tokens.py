"""Token ids equal those of the tokenizers library; length sums equal brute force."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotune.llm import bpe, lengths
from aerotune.llm.tokens import LibraryEncoder, PieceIds, tokenizer_json, with_ids
from tests.conftest import scale_dir

# Made up to meet special tokens, contractions, combining marks, odd spaces and long words.
ODD = [None, "", " \n ", "it's 'S <|endoftext|>x <|ENDOFTEXT|> a", "É é œuvre ﬁ İI",
       "Σας ΟΔΟΣ", "a b\x1cc\x85d e", "µm ªq x²y ½",
       "12,345.67 don't.'s ab'll'RE we'Ve", "a" * 3000, "\U0001f600 ‍ x", "\x00 a\x00b", "to be " * 5000]


@pytest.fixture(scope="module")
def config():
    return tokenizer_json()


@pytest.fixture(scope="module")
def library(config):
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_both_encoders_equal_the_library_on_random_text(config, library):
    rng = random.Random(5)
    letters = "aaeinrst ,.'éßSTD0\ń<|>"
    texts = [t for t in ODD if t] + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]
    for make in (LibraryEncoder, bpe.PrefixEncoder):
        known = PieceIds(make(config))
        ids, counts = known.encode_texts(texts)
        assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
        assert counts.tolist() == known.lengths(texts).tolist()


def test_round_trip_digests(spark, config, library, sf01):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(40).collect()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, config).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_null_ids_and_empty_tables(spark, config):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "one two")], "doc_id long, text string")
    assert sorted(map(len, (r["ids"] for r in with_ids(docs, config).collect()))) == [0, 0, 2]
    nulls = docs.withColumn("ids", F.lit(None).cast("array<int>"))
    assert {r["decoded"] for r in bpe.decode(nulls, config).collect()} == {""}
    assert bpe.round_trip_digests(docs.limit(0), config).count() == 0
    assert lengths.limit_table(lengths.length_histogram(docs.limit(0), config)).count() == 0


def test_limits_equal_brute_force(spark):
    rng = random.Random(2)
    sizes = [rng.choice([0, 3, rng.randint(0, 40), rng.randint(0, 9000)]) for _ in range(800)]
    histogram = (spark.createDataFrame([(n,) for n in sizes], "n_tokens long").groupBy("n_tokens")
                 .agg(F.count(F.lit(1)).alias("documents")))
    rows = lengths.limit_table(histogram).collect()
    assert len(rows) == len(set(sizes))
    for r in rows:
        limit = r["n_tokens"]
        assert r["documents"] == sizes.count(limit)
        assert r["kept_tokens"] == sum(min(n, limit) for n in sizes)
        assert r["kept_tokens"] + r["lost_tokens"] == sum(sizes)
        assert r["cut_documents"] == sum(n > limit for n in sizes)
        assert abs(r["whole_share"] - sum(n <= limit for n in sizes) / len(sizes)) < 1e-12
    some = lengths.kept_at(histogram, [1, 50, 5000]).first()
    assert list(some) == [sum(min(n, c) for n in sizes) for c in (1, 50, 5000)]


def test_lengths_of_all_documents(spark, config, library):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet")
    found = {r["n_tokens"]: r["documents"] for r in lengths.length_histogram(docs, config).collect()}
    want: dict[int, int] = {}
    for r in docs.select("text").collect():
        n = len(library.encode(r["text"] or "", add_special_tokens=False).ids)
        want[n] = want.get(n, 0) + 1
    assert found == want


def test_tasks_of_one_worker_share_known_pieces():
    from aerotune.llm.tokens import known_pieces
    first = known_pieces(tokenizer_json())
    first.encode_texts(["shared words"])
    again = known_pieces(tokenizer_json())
    assert again is first and "shared" in again.table


def test_a_failed_encoding_leaves_no_piece_without_ids():
    encoder, calls = LibraryEncoder(tokenizer_json()), []

    def failing_once(pieces):
        calls.append(pieces)
        if len(calls) == 1:
            raise MemoryError
        return encoder(pieces)
    known = PieceIds(failing_once)
    with pytest.raises(MemoryError):
        known.encode_texts(["some words"])
    assert known.encode_texts(["some words"])[0].tolist() == encoder._ids("some words")


def test_round_trip_needs_one_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    plan = bpe.round_trip(docs, tokenizer_json())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
