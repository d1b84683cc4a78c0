"""Aligned tokens equal those found by comparing all byte ends of whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerotune.llm import alignment
from tests.conftest import scale_dir

# Made up to meet special token names, odd spaces, combining marks, control characters and long words.
ODD = [None, "", " ", "  a  b ", "it's <|endoftext|> </s>x", "a\n b\n\nc \n d\r\n", "x\xa0 \xa0y\x1c z", "é ﬁ ½ ß",
       "▁x y", "a▁ b", "end▁", "\U0001f600 \U0001f600‍x", "\x00 a", "y" * 3000, "to be or " * 3000, " lead", "trail \n"]


@pytest.fixture(scope="module")
def pair():
    return alignment.tokenizer_pair()


PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in PLAIN} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*PLAIN}))}


def brute_force(texts):
    """Per text: groups, and links as pairs of ids; from whole texts and sets of byte ends."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out = []
    for text in texts:
        if not text:
            out.append(([], []))
            continue
        a = a_side.encode(" " + text, add_special_tokens=False).ids
        b = b_side.encode(text)
        a_bytes = [bytes(BYTES[c] for c in a_side.id_to_token(i)) for i in a]
        pieces = [b_side.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(([], []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
        groups, links, at_a, at_b = [], [], 0, 0
        for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
            i, j = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append((a[at_a:i], b[at_b:j]))
            links.append((a[i - 1], b[j - 1]))
            at_a, at_b = i, j
        out.append((groups, links))
    return out


def expected(rows):
    found = brute_force([t for _, t in rows])
    counts = Counter(link for _, links in found for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    out = []
    for (i, _), (groups, links) in zip(rows, found):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), text))
    return sorted(out, key=repr)


def test_merge_path_finds_all_common_values():
    rng = random.Random(4)
    for _ in range(300):
        high = rng.choice([5, 60, 900])
        a, b = (np.array(sorted(rng.sample(range(high), rng.randint(0, high)))) for _ in range(2))
        i, j = alignment.common_ends(a.astype(np.int64), b.astype(np.int64), rng.choice([1, 2, 7, 64]))
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist())) if len(i) else \
            not set(a.tolist()) & set(b.tolist())


def test_equals_brute_force(spark, pair):
    rng = random.Random(8)
    letters = ["a", "the", "ing", " ", " ", "  ", "\n", ".", "É", "ß", "12", "'s", "\xa0", "▁", "<s>", "ñ", "\t"]
    rows = list(enumerate(ODD + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(400)]))
    rows += [(None, "no id here"), (None, None), (3, "  a  b "), (3, "  a  b ")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n int, pair int")
    want = expected(rows)
    for head in (0, 20, 300_000):  # every link joined, some, none
        assert sorted(map(tuple, alignment.align_documents(frame, pair, head).collect()), key=repr) == want


def test_digests_of_documents(spark, pair):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet")
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    got = alignment.align_documents(docs, pair, digest=True).collect()
    digests = [(*r[:-1], sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in want]
    assert sorted(map(tuple, got), key=repr) == sorted(digests, key=repr)
    assert alignment.align_documents(docs.limit(0), pair).count() == 0
