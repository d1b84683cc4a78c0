"""Text keys, number parsing and tokens, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Words such as NA, nan or inf are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Characters kept by key normalization: ASCII letters, digits, whitespace and the apostrophe.
KEY_DROP_PATTERN = r"[^a-z0-9\s']"

# Download confidence levels, lowest first; the position is the ordinal code (1..6).
CONFIDENCE_LEVELS = ["terrible", "bad", "average", "good", "very good", "excellent"]

# Text that marks a missing artist or title.
MISSING_TEXT = ["", "NA"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Trimmed text parsed as a finite double; null for NA, nan, empty or junk."""
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column | str) -> Column:
    """Text of an optionally signed integer parsed as int; null otherwise or on overflow."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def normalize_key(text: Column | str) -> Column:
    """Join key of an artist or title.

    Trim spaces, lower-case, then delete every character that is not an ASCII
    letter, digit, whitespace or apostrophe. Accented letters are deleted and no
    second trim is applied, so ``" Café D'Or! "`` becomes ``"caf d'or"``.
    """
    return F.regexp_replace(F.lower(F.trim(_col(text))), KEY_DROP_PATTERN, "")


def is_missing_text(text: Column | str) -> Column:
    """True when text is null, empty or exactly ``NA``."""
    t = _col(text)
    return t.isNull() | t.isin(*MISSING_TEXT)


def confidence_code(text: Column | str) -> Column:
    """Ordinal code of a confidence level (exact, case-sensitive match); 0 otherwise."""
    levels = F.array(*[F.lit(v) for v in CONFIDENCE_LEVELS])
    return F.coalesce(F.array_position(levels, _col(text)).cast("int"), F.lit(0))


def space_tokens(text: Column | str) -> Column:
    """Split at every single space.

    Leading and inner empty tokens stay, trailing ones are dropped; text of only
    spaces (or empty) gives an empty list and null stays null.
    """
    t = F.rtrim(_col(text))
    return F.when(t.isNull(), F.lit(None).cast("array<string>")) \
        .when(t == "", F.array().cast("array<string>")) \
        .otherwise(F.split(t, " ", -1))


def space_tokens_sql(column: str) -> str:
    """SQL text of :func:`space_tokens` for use inside a ``SQLTransformer`` stage."""
    return (f"CASE WHEN rtrim({column}) IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
            f"WHEN rtrim({column}) = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split(rtrim({column}), ' ', -1) END")


def hashed_tokens_sql(column: str, buckets: int) -> str:
    """SQL text of :func:`space_tokens` with each token replaced by the number of its hash bucket."""
    return f"transform({space_tokens_sql(column)}, t -> CAST(pmod(xxhash64(t), {buckets}) AS STRING))"
