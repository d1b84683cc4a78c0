"""Archives round-trip, and damaged files give up every record that is still whole."""

import gzip
import hashlib
import random
import re

import pytest

from aerotune.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: shared payloads, short ones, nulls, repeated rows and payloads like records."""
    big = "<p>größe 😀</p>\r\n\r\n" * 90
    trap = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 30
    rows = [(1, "http://a", big), (2, "http://b", big), (9, "http://c\r\nx: y", big), (3, None, "small"),
            (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", trap), (8, "u", trap), (7, "u", trap),
            (None, "u", big), (10, "u", "x" * 999), (11, "u", "x" * 999), (12, "u", "y" * 1000), (13, "u", "y" * 1000)]
    return spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, digest string")


def expected(rows):
    best = {}
    for i, html in rows:
        if i is not None:
            best[html] = max(best.get(html, i), i)
    out = []
    for i, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and i != best.get(html, i)
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    best[html] if revisit else None))
    return sorted(map(repr, out))


def test_round_trip(spark, pages, tmp_path, sf01):
    got = warc.archived_pages(pages, str(tmp_path / "a")).collect()
    assert sorted(repr(tuple(r)) for r in got) == expected([(r["page_id"], r["html"]) for r in pages.collect()])
    real = spark.read.parquet(f"{sf01}/pages.parquet")
    got = warc.archived_pages(real, str(tmp_path / "b")).collect()
    assert sorted(repr(tuple(r)) for r in got) == expected([(r["page_id"], r["html"]) for r in real.collect()])
    assert warc.archived_pages(pages.limit(0), str(tmp_path / "c")).count() == 0


def test_records_have_all_required_fields(pages):
    kinds = set()
    for record in warc.page_records(pages).collect():
        head = record["record"].split("\r\n\r\n", 1)[0].split("\r\n")
        assert head[0] == "WARC/1.0"
        fields = dict(line.split(": ", 1) for line in head[1:])
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type", "WARC-Target-URI"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
        kinds.add(fields["WARC-Type"])
    assert kinds == {"response", "revisit"}


def test_urls_of_any_length(spark, tmp_path):
    big = "<p>shared</p>" * 100
    rows = [(1, "http://a/" + "x" * 70_000, "short"), (2, "http://b", big), (3, "http://c/" + "y" * 300_000, big)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.archived_pages(frame, str(tmp_path / "a")).collect()
    assert sorted(repr(tuple(r)) for r in got) == expected([(i, html) for i, _, html in rows])


def _file(pages):
    """Bytes of all records, and where each starts."""
    records = [r["record"].encode() + warc.END for r in warc.page_records(pages).collect()]
    starts, at = [], 0
    for r in records:
        starts.append(at)
        at += len(r)
    return records, starts


def test_salvage_after_damage(pages):
    # The damage is made up: bytes are cut out of, or overwritten in, a valid file.
    records, starts = _file(pages.filter("page_id < 7 OR page_id > 8"))
    whole = b"".join(records)
    assert [r["at"] for r in warc.read_records(whole)] == starts
    rng = random.Random(6)
    for _ in range(60):
        hit = rng.randrange(len(records))
        at = starts[hit] + rng.randrange(len(records[hit]) - 1)
        cut = rng.random() < 0.5
        data = whole[:at] + (b"" if cut else b"\xff") + whole[at + 1:]
        found = list(warc.read_records(data))
        good = [r for r in found if "fault" not in r]
        assert sum(r["length"] for r in found) == len(data)  # every byte is in a record or a gap
        want = [records[i] for i in range(len(records)) if i != hit]
        kept = [data[r["at"]:r["at"] + r["length"]] for r in good]
        assert [k for k in kept if k in want] == want


def test_salvage_of_compressed_members(spark, pages):
    records, _ = _file(pages.filter("page_id < 7"))
    members = [gzip.compress(r) for r in records]
    broken = members[2][:25] + b"\x00\x01" + members[2][27:]
    data = b"".join([*members[:2], broken, *members[3:], b"\x1f\x8b\x08"])
    found = warc.read_archive(spark.createDataFrame(
        [("f", bytearray(data)), ("empty", bytearray()), ("null", None)], "path string, content binary")).collect()
    assert [r["fault"] is None for r in found] == [True, True, False, *[True] * (len(records) - 3), False]
    assert sum(r["length"] for r in found) == len(data)
