"""Clock arithmetic on HHMM integers (local times without a zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an HHMM clock: ``60 * floor(t / 100) + t mod 100``.

    ``2400`` gives 1440, the next midnight; ``4`` gives 4 (00:04).
    """
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return (F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))).cast("int")


def day_start(year: Column, month: Column, day: Column) -> Column:
    """Midnight of a calendar date as ``timestamp_ntz``; null when the date does not exist."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """A ``timestamp_ntz`` moved by a whole number of minutes (may cross midnight)."""
    return F.timestamp_add("MINUTE", minutes, ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")
