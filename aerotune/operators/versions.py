"""Re-delivered and repeated flight records.

A flight is identified by its date, airline, flight number, end airports and
scheduled departure. Monthly files are sometimes delivered again with
corrected arrival data, so the latest delivery of a flight wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLIGHT_IDENTITY = ["year", "month", "day", "airline_id", "flight_num", "origin_airport_id",
                   "dest_airport_id", "crs_dep_time"]


def latest_versions(df: DataFrame, identity: list[str] = FLIGHT_IDENTITY,
                    order: tuple[str, ...] = ("loaded_at", "source_file")) -> DataFrame:
    """One row per identity (nulls equal): the greatest by ``order``, then by the other columns.

    Few rows collapse, so they are shuffled by identity first and then sorted
    once, for a ``max`` over a struct.
    """
    rest = [c for c in df.columns if c not in identity and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return (df.repartition(*identity).groupBy(*identity).agg(best)
            .select(*identity, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]])
            .select(*df.columns))


def _digest(columns: list[str], name: str) -> list[Column]:
    """Two 64-bit hashes of ``columns``, ``name`` 1 and 2, that tell apart which of them are null."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(k), nulls, *columns).alias(f"{name}{k}") for k in (1, 2)]


def duplicate_audit(df: DataFrame, identity: list[str] = FLIGHT_IDENTITY,
                    file_col: str = "source_file", time_col: str = "loaded_at") -> DataFrame:
    """Per source file: rows, distinct rows, repeated rows, and distinct rows superseded.

    A distinct row is superseded when some row of the same flight was loaded
    later. The records are read once: repeated rows collapse before the
    shuffle, and a window over what is left finds each flight's latest load.
    Digests stand for flights and whole rows, which are much wider.
    """
    short = df.select(file_col, time_col, *_digest(identity, "_flight"), *_digest(df.columns, "_row"))
    latest = F.max(time_col).over(Window.partitionBy("_flight1", "_flight2"))
    marked = short.groupBy(*short.columns).agg(F.count(F.lit(1)).alias("_copies")).select(
        file_col, "_copies", (latest > F.col(time_col)).cast("int").alias("_superseded"))
    return (marked.groupBy(file_col)
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum("_superseded"), F.lit(0)).cast("bigint").alias("superseded"))
            .select(file_col, "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "superseded"))
