"""Validation of flight records.

Each record gets the first rule it breaks, in this order:

``missing``  a required field is null or empty text. The six actual-time
             fields (dep_time, arr_time, arr_delay, arr_delay_minutes,
             arr_del15, actual_elapsed) are required only for flights that
             were not cancelled.
``schedule`` a zero scheduled departure, arrival or elapsed time, or a time
             zone difference ``tz = m(crs_arr) - m(crs_dep) - crs_elapsed``
             that is not a whole number of hours (m = minutes after midnight).
``actual``   (not cancelled) actual clocks that disagree with actual elapsed
             time and ``tz`` by other than whole days.
``delay``    (not cancelled, delays truncated toward zero) a positive delay
             that differs from the delay minutes, a negative delay with
             non-zero delay minutes, or 15+ delay minutes without the
             15-minute flag (``true`` in any case, or a number equal to 1).
``ids``      a non-positive origin airport, origin sequence, destination
             market, FIPS or WAC id.

``compat=True`` reproduces the original, stricter checks: the actual fields are
required even for cancelled flights, schedule and actual checks subtract raw
HHMM numbers (actual must match exactly) and the flag must be the text ``true``
in any case, without trimming.

The rules are one ``CASE`` expression, so validation is a projection inside
whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerotune.functions.clocks import clock_minutes
from aerotune.functions.text import DECIMAL_PATTERN

REQUIRED_ALWAYS = [
    "year", "month", "unique_carrier", "airline_id", "origin_airport_id", "origin_seq_id",
    "origin", "dest_airport_id", "dest_market_id", "dest", "dest_city", "dest_state",
    "dest_fips", "dest_state_name", "dest_wac", "crs_dep_time", "crs_arr_time",
    "crs_elapsed", "cancelled",
]
REQUIRED_UNLESS_CANCELLED = [
    "dep_time", "arr_time", "arr_delay", "arr_delay_minutes", "arr_del15", "actual_elapsed",
]
POSITIVE_IDS = ["origin_airport_id", "origin_seq_id", "dest_market_id", "dest_fips", "dest_wac"]

REASONS = ["missing", "schedule", "actual", "delay", "ids"]
VALID = "valid"


def _absent(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def _truncated(name: str) -> Column:
    """Toward-zero integer part of a delay."""
    return F.col(name).try_cast("bigint")


def reason_column(df: DataFrame, compat: bool = False) -> Column:
    """``valid`` or the first rule the row breaks (see module docs)."""
    cancelled = F.col("cancelled") == 1
    live = ~cancelled

    missing = F.lit(False)
    for name in REQUIRED_ALWAYS:
        missing = missing | _absent(df, name)
    conditional = F.lit(False)
    for name in REQUIRED_UNLESS_CANCELLED:
        conditional = conditional | _absent(df, name)
    missing = missing | (conditional if compat else (live & conditional))

    zero = (F.col("crs_dep_time") == 0) | (F.col("crs_arr_time") == 0) | (F.col("crs_elapsed") == 0)
    if compat:
        tz = F.col("crs_arr_time") - F.col("crs_dep_time") - F.col("crs_elapsed")
        actual_gap = F.col("arr_time") - F.col("dep_time") - F.col("actual_elapsed") - tz
        bad_actual = actual_gap != 0
    else:
        tz = clock_minutes("crs_arr_time") - clock_minutes("crs_dep_time") - F.col("crs_elapsed")
        actual_gap = (clock_minutes("arr_time") - clock_minutes("dep_time")
                      - F.col("actual_elapsed") - tz)
        bad_actual = F.pmod(actual_gap, F.lit(1440)) != 0
    schedule = zero | (F.pmod(tz, F.lit(60)) != 0)

    delay = _truncated("arr_delay")
    minutes = _truncated("arr_delay_minutes")
    flag = F.col("arr_del15")
    if compat:
        flag_ok = F.lower(flag) == "true"
    else:
        trimmed = F.trim(flag)
        flag_ok = (F.lower(trimmed) == "true") | (
            trimmed.rlike(DECIMAL_PATTERN) & (trimmed.try_cast("double") == 1.0))
    bad_delay = (((delay > 0) & (delay != minutes))
                 | ((delay < 0) & (minutes != 0))
                 | ((minutes >= 15) & ~F.coalesce(flag_ok, F.lit(False))))

    ids = F.lit(False)
    for name in POSITIVE_IDS:
        ids = ids | (F.col(name) <= 0)

    return (F.when(missing, F.lit("missing"))
            .when(schedule, F.lit("schedule"))
            .when(live & bad_actual, F.lit("actual"))
            .when(live & bad_delay, F.lit("delay"))
            .when(ids, F.lit("ids"))
            .otherwise(F.lit(VALID)))


def with_reason(df: DataFrame, compat: bool = False, name: str = "reason") -> DataFrame:
    """``df`` with a ``reason`` column: ``valid`` or the first broken rule."""
    return df.withColumn(name, reason_column(df, compat))


def implied_by_validity() -> Column:
    """Simple conditions every valid row meets, stated so Parquet scans can use them.

    They change no result; they let the scan skip row groups (by column
    statistics) before the full rule expression runs.
    """
    cond = F.lit(True)
    for name in REQUIRED_ALWAYS:
        cond = cond & F.col(name).isNotNull()
    for name in POSITIVE_IDS:
        cond = cond & (F.col(name) > 0)
    for name in ("crs_dep_time", "crs_arr_time", "crs_elapsed"):
        cond = cond & (F.col(name) != 0)
    return cond


def valid_flights(df: DataFrame, compat: bool = False) -> DataFrame:
    """Rows that pass every rule."""
    return df.filter(implied_by_validity()).filter(reason_column(df, compat) == VALID)


def rejected_flights(df: DataFrame, compat: bool = False) -> DataFrame:
    """Rows that break a rule, with the first broken rule in ``reason``."""
    return with_reason(df, compat).filter(F.col("reason") != VALID)


def outcome_counts(df: DataFrame, by: list[str], compat: bool = False) -> DataFrame:
    """Row counts per ``by`` columns and validation outcome (map-side combined)."""
    return (with_reason(df, compat).groupBy(*by, "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# The route job's own validity rules.

ROUTE_TEXT = ["origin", "dest", "origin_city", "dest_city", "origin_state", "dest_state",
              "origin_state_name", "dest_state_name"]
ROUTE_IDS = ["origin_airport_id", "dest_airport_id", "origin_seq_id", "dest_seq_id",
             "origin_market_id", "dest_market_id", "origin_fips", "dest_fips",
             "origin_wac", "dest_wac"]


def route_valid_condition(first_year: int = 1989, last_year: int = 2017) -> Column:
    """True for flights usable as route legs.

    Text place fields present and non-empty, every id of both ends positive,
    non-zero scheduled clocks, a real calendar date within the year range and a
    schedule whose time-zone difference is whole hours (zero elapsed allowed).
    """
    ok = F.lit(True)
    for name in ROUTE_TEXT:
        ok = ok & F.col(name).isNotNull() & (F.col(name) != "")
    for name in ROUTE_IDS:
        ok = ok & (F.col(name) > 0)
    ok = (ok & (F.col("crs_dep_time") != 0) & (F.col("crs_arr_time") != 0)
          & F.col("crs_elapsed").isNotNull()
          & F.col("month").between(1, 12)
          & F.col("year").between(first_year, last_year)
          & F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"),
                                     F.lit(0), F.lit(0), F.lit(0)).isNotNull())
    tz = clock_minutes("crs_arr_time") - clock_minutes("crs_dep_time") - F.col("crs_elapsed")
    # A plain conjunction (null counts as failing in a filter), so the simple
    # parts reach the Parquet scan as pushed filters.
    return ok & (F.pmod(tz, F.lit(60)) == 0)


def route_flights(df: DataFrame, first_year: int = 1989, last_year: int = 2017) -> DataFrame:
    """Flights usable as route legs, in the leg layout."""
    return df.filter(route_valid_condition(first_year, last_year)).select(
        "year", "month", "day", "carrier", "origin", "dest", "crs_dep_time",
        "crs_arr_time", "crs_elapsed", "arr_delay", "cancelled")
