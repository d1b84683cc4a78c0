"""Key normalization, tokens, number parsing and raw flight line parsing."""

from __future__ import annotations

import csv
import random

from pyspark.sql import functions as F

from aerotune.functions import text
from aerotune.sources import flights as feed
from tests.conftest import rows_equal


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_normalize_key(spark):
    assert one(spark, text.normalize_key("s"), " Café D'Or! ") == "caf d'or"
    assert one(spark, text.normalize_key("s"), "  A  b  ") == "a  b"


def test_confidence_codes(spark):
    got = [one(spark, text.confidence_code("s"), v) for v in ["very good", "Good", None, "excellent"]]
    assert got == [5, 0, 0, 6]


def test_space_tokens(spark):
    cases = {" a  b ": ["", "a", "", "b"], "   ": [], "": [], "x": ["x"], None: None}
    for value, expected in cases.items():
        assert one(spark, text.space_tokens("s"), value) == expected


def test_parse_decimal(spark):
    cases = {" 12.5 ": 12.5, "NA": None, "nan": None, "": None, "0": 0.0, "-3e2": -300.0, "1.5d": None,
             "1e999": None, "-1e999": None}
    for value, expected in cases.items():
        assert one(spark, text.parse_decimal("s"), value) == expected


def _line(fields):
    return ",".join(fields)


def test_feed_lines(spark):
    good = ["2010", "", "3", "4", "", "", '"AA"', "19805", '"AA"', "", "12"] + ["1"] * 45
    good[15] = '"Town, ST"'
    good[24] = '"He said ""hub"", ok"'
    rows = [(1, _line(good)), (2, _line(good[:40])), (3, _line(good + ["x"])),
            (4, _line(good).replace('"Town, ST"', '"Town, ST')), (5, ""),
            (6, _line(["Year"] + good[1:]))]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    parsed = {r.line_id: r for r in feed.parse_flight_lines(df).collect()}
    assert set(parsed) == {1, 2, 3, 4, 6}
    assert parsed[1].reason is None and parsed[1].origin_city == "Town, ST"
    assert parsed[1].dest_city == 'He said "hub", ok'
    assert parsed[1].year == 2010 and parsed[1].unique_carrier == "AA"
    assert parsed[2].reason == "width" and parsed[3].reason == "width"
    assert parsed[4].reason == "quotes" and parsed[6].reason == "type"


def split_by_character(line):
    """Fields of a line, one character at a time: commas inside double quotes do not split."""
    fields, inside = [""], False
    for c in line:
        inside ^= c == '"'
        if c == "," and not inside:
            fields.append("")
        else:
            fields[-1] += c
    whole = [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
    return [f or None for f in whole]


def test_fields_split_at_commas_outside_quotes(spark):
    rng = random.Random(12)
    lines = [',x', 'Town "The Hub",1', 'Town "Hub, ST",2', '"a, ""b"" c",,', '""', '"a" "b"']
    lines += ["".join(rng.choices('ab ,,""', k=rng.randint(1, 25))) for _ in range(2000)]
    lines = [x for x in lines if x.count('"') % 2 == 0]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    field = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(feed.FIELD_PATTERN), 1)
    got = df.select("line_id", F.transform(field, feed._unquote).alias("f")).collect()
    assert all(r.f == split_by_character(lines[r.line_id]) for r in got)


def test_feed_table_matches_csv_module(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/flight_feed.parquet")
    parsed = {r.line_id: r for r in feed.parse_flight_lines(lines).collect()}
    for r in lines.collect():
        if r.line == "":
            assert r.line_id not in parsed
            continue
        got = parsed[r.line_id]
        if r.line.count('"') % 2:
            assert got.reason == "quotes"
            continue
        fields = next(csv.reader([r.line]))
        if len(fields) != 56:
            assert got.reason == "width"
            continue
        if got.reason is None:
            assert (got.dest or "") == fields[23] and (got.origin_city or "") == fields[15]
            assert got.crs_dep_time == (int(fields[29]) if fields[29] else None)


def test_flight_file_round_trip(spark, sf01, tmp_path):
    from aerotune.sources.flights import read_flight_files
    lines = spark.read.parquet(f"{sf01}/flight_feed.parquet")
    lines.select("line").write.text(str(tmp_path / "raw"))
    from_files = read_flight_files(spark, str(tmp_path / "raw"))
    from_table = feed.parse_flight_lines(lines)
    key = ["reason", "year", "month", "day", "airline_id", "flight_num", "dest", "arr_delay"]
    assert sorted((tuple(r) for r in from_files.select(*key).collect()), key=str) == \
        sorted((tuple(r) for r in from_table.select(*key).collect()), key=str)


def test_delay_report_from_flight_files(spark, sf001, tmp_path):
    from aerotune.plans import flights as jobs
    from aerotune.sources.flights import FEED_FIELDS, FEED_WIDTH
    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    # Made-up city names with everything that means something in such files.
    hard = F.element_at(F.array(*[F.lit(t) for t in HARD_TEXTS]),
                        (F.pmod(F.xxhash64("flight_num", "day"), F.lit(len(HARD_TEXTS))) + 1).cast("int"))
    records = records.withColumn("dest_city", F.when(F.col("dest_city") != "", hard))
    fields = [F.col(FEED_FIELDS[i][0]) if i in FEED_FIELDS else F.lit("").alias(f"x{i}") for i in range(FEED_WIDTH)]
    for part, codec in enumerate(["gzip", "none"]):
        (records.filter(F.col("day") % 2 == part).select(*fields).write.options(
            header=True, escape='"', compression=codec, ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "in" / codec)))
    # A made-up file of a broken record; the flights around it would count if they were valid.
    (tmp_path / "in" / "broken.csv").write_text('1,2,"never closed\n\n3,4\n')
    got = jobs.delay_report_from_files(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    want = jobs.run_delay_report(records, str(tmp_path / "direct"))
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert want.count() > 0
    back = jobs.flight_source.read_flight_files(spark, str(tmp_path / "in"))
    texts = ["dest_city", "dest", "flight_num", "arr_delay"]
    assert with_nulls(back.filter("reason IS NULL").select(*texts)) == with_nulls(records.select(*texts))


def write_records(df, path):
    (df.write.option("sep", ";").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(str(path)))
    return str(path)


def with_nulls(df):
    """Rows as tuples, with empty text as null: files cannot tell the two apart."""
    return sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=repr)


# Made-up texts with everything that means something in such files.
HARD_TEXTS = ['a;b', '"', 'say "so"', ';"', '\\', 'end\\', '\\"', 'two\nlines', 'cr\rlf\r\nend', ' outer ', 'NA', '""',
              '\n', "'", 'é\u2028ß\U0001f600', '#no comment', 'tab\t', '\ufeffmark']


def test_song_file_round_trips(spark, sf01, tmp_path):
    from aerotune.sources import songs as song_files
    catalog = spark.read.parquet(f"{sf01}/song_catalog.parquet")
    hard = spark.createDataFrame([tuple(f"{t}" for _ in catalog.columns) for t in HARD_TEXTS], catalog.schema)
    catalog = catalog.unionByName(hard)
    back = song_files.read_song_catalog(spark, write_records(catalog, tmp_path / "catalog"))
    assert with_nulls(back) == with_nulls(catalog)
    assert back.columns[:6] == ["track_id", "audio_md5", "end_of_fade_in", "start_of_fade_out",
                                "analysis_sample_rate", "duration"]
    downloads = spark.read.parquet(f"{sf01}/downloads.parquet")
    hard = spark.createDataFrame([(t, t, 0.1 + i, i, t) for i, t in enumerate(HARD_TEXTS)], downloads.schema)
    downloads = downloads.unionByName(hard)
    assert with_nulls(song_files.read_downloads(spark, write_records(downloads, tmp_path / "downloads"))) == \
        with_nulls(downloads)
    requests = spark.read.parquet(f"{sf01}/song_requests.parquet")
    requests.select("line").write.text(str(tmp_path / "requests"))
    req = song_files.read_song_requests(spark, str(tmp_path / "requests"))
    assert req.count() == requests.select("line").distinct().count()


def test_feature_table_from_files(spark, sf001, tmp_path):
    from aerotune.plans import downloads as jobs
    catalog = write_records(jobs.read_catalog(spark, sf001).repartition(3), tmp_path / "catalog")
    records = write_records(jobs.read_downloads(spark, sf001), tmp_path / "downloads")
    got = jobs.feature_table_from_files(spark, catalog, records, str(tmp_path / "store"))
    want = jobs.song_feature_table(spark, sf001)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert with_nulls(got) == with_nulls(want) and want.count() > 0
