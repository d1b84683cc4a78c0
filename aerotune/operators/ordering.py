"""Global order within groups without putting a whole group into one window.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task. Here Spark's range partitioner first cuts the rows into ranges of
values, windows run per range, and what one range needs from those before it
-- its position offset and the last row of the previous range -- comes from a
summary table. That table has one row per group and range, and the number of
ranges is fixed by ``rows_per_bucket``, so it is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotune.session import ensure_checkpoint_dir


def with_buckets(df: DataFrame, group: list[str], key: str,
                 rows_per_bucket: int = 1_000_000, rows: int | None = None) -> DataFrame:
    """Adds ``_bucket``: a range of ``key`` within each group (equal keys share one).

    ``rows`` is the number of rows, where it is known; else they are counted.

    The partition that a row was sent to is its bucket. Boundaries come from a
    sample, so rows are stored once with their bucket rather than sent again.
    """
    buckets = max(1, math.ceil((df.count() if rows is None else rows) / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0))
    ensure_checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(buckets, *[F.col(c).asc_nulls_first() for c in [*group, key]])
            .withColumn("_bucket", F.spark_partition_id()).checkpoint())


def ordered_with_previous(df: DataFrame, group: list[str], order: list[str],
                          carry: list[str], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Adds ``position`` (0-based order within the group) and ``prev_<c>`` for each carried column.

    ``order`` must be a total order within each group; its first column is the
    bucketing key. A ``_bucket`` column already present (from
    :func:`with_buckets`) is reused and kept.
    """
    keep = "_bucket" in df.columns
    bucketed = df if keep else with_buckets(df, group, order[0], rows_per_bucket)
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    summary = (bucketed.groupBy(*group, "_bucket")
               .agg(F.count(F.lit(1)).alias("_n"), last.alias("_last")))
    w = Window.partitionBy(*group).orderBy("_bucket")
    summary = (summary
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_prev_last", F.lag("_last").over(w))
               .drop("_n", "_last"))
    wb = Window.partitionBy(*group, "_bucket").orderBy(*order)
    rn = F.row_number().over(wb)
    out = (bucketed.join(F.broadcast(summary), [*group, "_bucket"])
           .withColumn("_rn", rn)
           .withColumn("position", (F.col("_offset") + F.col("_rn") - 1).cast("bigint")))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}"))
                             .otherwise(F.lag(c).over(wb)))
    out = out.drop("_offset", "_prev_last", "_rn")
    return out if keep else out.drop("_bucket")
