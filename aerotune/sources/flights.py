"""Flight inputs: typed flight records and raw comma-separated flight file lines.

Raw monthly on-time files are comma-separated with text fields in double
quotes; a doubled quote inside quotes stands for one quote. Each file starts
with a header line and may hold blank, short, long or broken lines. Lines are
split into fields with one linear regular-expression scan per line (no Python),
typed by position, and malformed lines are quarantined with the first reason
they fail: ``quotes`` (odd number of quote characters), ``width`` (wrong number
of fields) or ``type`` (a number field that does not parse, which is how header
lines are caught).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotune.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN

FEED_WIDTH = 56

# Field position -> (column, type) of the on-time file layout.
FEED_FIELDS: dict[int, tuple[str, str]] = {
    0: ("year", "int"), 2: ("month", "int"), 3: ("day", "int"),
    6: ("unique_carrier", "string"), 7: ("airline_id", "int"), 8: ("carrier", "string"),
    10: ("flight_num", "int"),
    11: ("origin_airport_id", "int"), 12: ("origin_seq_id", "int"),
    13: ("origin_market_id", "int"), 14: ("origin", "string"), 15: ("origin_city", "string"),
    16: ("origin_state", "string"), 17: ("origin_fips", "int"),
    18: ("origin_state_name", "string"), 19: ("origin_wac", "int"),
    20: ("dest_airport_id", "int"), 21: ("dest_seq_id", "int"), 22: ("dest_market_id", "int"),
    23: ("dest", "string"), 24: ("dest_city", "string"), 25: ("dest_state", "string"),
    26: ("dest_fips", "int"), 27: ("dest_state_name", "string"), 28: ("dest_wac", "int"),
    29: ("crs_dep_time", "int"), 30: ("dep_time", "int"), 31: ("dep_delay", "double"),
    40: ("crs_arr_time", "int"), 41: ("arr_time", "int"), 42: ("arr_delay", "double"),
    43: ("arr_delay_minutes", "double"), 44: ("arr_del15", "string"),
    47: ("cancelled", "int"), 50: ("crs_elapsed", "int"), 51: ("actual_elapsed", "int"),
}

# Column order of typed flight records.
FLIGHT_COLUMNS = [
    "year", "month", "day", "unique_carrier", "airline_id", "carrier", "flight_num",
    "origin_airport_id", "origin_seq_id", "origin_market_id", "origin", "origin_city",
    "origin_state", "origin_fips", "origin_state_name", "origin_wac",
    "dest_airport_id", "dest_seq_id", "dest_market_id", "dest", "dest_city", "dest_state",
    "dest_fips", "dest_state_name", "dest_wac",
    "crs_dep_time", "dep_time", "dep_delay", "crs_arr_time", "arr_time", "arr_delay",
    "arr_delay_minutes", "arr_del15", "cancelled", "crs_elapsed", "actual_elapsed",
]

# One field per match, for a line with a comma put before it: everything up to
# the next comma outside double quotes. Possessive quantifiers keep very long
# fields from deep backtracking.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'

QUARANTINE_REASONS = ("quotes", "width", "type")


def _unquote(field: Column) -> Column:
    """Field text without surrounding quotes, doubled quotes collapsed; empty is null.

    Quotes inside an otherwise unquoted field belong to its text.
    """
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, parse-failed flag) of one field."""
    if kind == "int":
        ok = value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()
        return F.when(ok, value.try_cast("int")), value.isNotNull() & ~ok
    if kind == "double":
        ok = value.rlike(DECIMAL_PATTERN)
        return F.when(ok, value.try_cast("double")), value.isNotNull() & ~ok
    return value, F.lit(False)


def _split(line: Column) -> Column:
    """The unquoted fields of a line and how many quote characters it has."""
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1), _unquote)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.struct(fields.alias("_fields"), quotes.alias("_quotes"))


def parse_flight_lines(lines: DataFrame, line_col: str = "line",
                       width: int = FEED_WIDTH) -> DataFrame:
    """Split and type raw flight lines.

    Returns the input columns plus every typed flight column and ``reason``:
    null for a well-formed line, else ``quotes``, ``width`` or ``type``.
    Empty lines are dropped. ``width`` is the number of fields a well-formed
    line has.
    """
    line = F.col(line_col)
    return _typed_rows(lines.filter(line != ""), F.array(_split(line)), width)


def _typed_rows(rows: DataFrame, records: Column, width: int) -> DataFrame:
    """``rows`` with typed columns and a reason for each of their split ``records``."""
    # The split runs once per line inside a generator: predicates on the typed
    # columns or the reason cannot be pushed below it, so the regular
    # expression is never copied into each of the ~60 places that read a field.
    staged = rows.select("*", F.inline(records))
    typed_cols, bad_flags = [], []
    for pos, (name, kind) in FEED_FIELDS.items():
        value, bad = _typed(F.get(F.col("_fields"), pos), kind)
        typed_cols.append(value.alias(name))
        bad_flags.append(bad)
    any_bad = F.lit(False)
    for flag in bad_flags:
        any_bad = any_bad | F.coalesce(flag, F.lit(False))
    reason = (F.when(F.pmod(F.col("_quotes"), F.lit(2)) == 1, F.lit("quotes"))
              .when(F.size("_fields") != width, F.lit("width"))
              .when(any_bad, F.lit("type")))
    return staged.select(*rows.columns, *typed_cols, reason.alias("reason"))


def split_feed(parsed: DataFrame, id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined lines with their reason) of :func:`parse_flight_lines`."""
    good = parsed.filter(F.col("reason").isNull()).select(
        *id_cols, *[c for c in FLIGHT_COLUMNS if c in parsed.columns])
    bad = parsed.filter(F.col("reason").isNotNull()).select(*id_cols, "reason")
    return good, bad


def feed_as_records(good: DataFrame, source_col: str = "file_name") -> DataFrame:
    """Typed feed rows in the flight-record layout, keeping ``line_id`` when present."""
    extra = ["line_id"] if "line_id" in good.columns else []
    return good.select(*extra, *FLIGHT_COLUMNS,
                       F.col(source_col).alias("source_file"),
                       F.lit(None).cast("timestamp_ntz").alias("loaded_at"))


def read_flight_files(spark: SparkSession, path: str, width: int = FEED_WIDTH) -> DataFrame:
    """Records of a folder of on-time CSV files, plain or compressed, with the file each came from.

    Quoted text may hold commas, doubled quotes and line breaks. A record without
    ``width`` fields is split again line by line, so a quote that is never closed
    costs its own line and not the lines after it. Headers are not skipped: they
    fail typing and end up quarantined like any other malformed line. Since a
    record may span lines, a file is read by one task.
    """
    names = [f"_{i}" for i in range(width)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in [*names, "_broken"]))
           .options(quote='"', escape='"', multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_broken",
                    columnPruning=False, recursiveFileLookup=True,
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    whole = F.struct(F.array(*[F.nullif(F.col(c), F.lit("")) for c in names]).alias("_fields"),
                     F.lit(0).alias("_quotes"))
    lines = F.filter(F.split("_broken", "\r\n|\r|\n", -1), lambda line: line != "")
    records = F.when(F.col("_broken").isNull(), F.array(whole)).otherwise(F.transform(lines, _split))
    rows = raw.select("*", F.col("_metadata.file_path").alias("file_name"))
    return _typed_rows(rows, records, width).drop(*names, "_broken")
