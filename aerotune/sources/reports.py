"""Writers for job outputs: report CSVs, text lines and cluster files.

Writers create their output folder and refuse an existing one: nothing is
ever deleted or overwritten. Jobs get a fresh folder per run (see
:func:`aerotune.plans.common.out_dir`), so a rerun after a stop writes the
same files again beside the abandoned ones. Nothing is collected to the
driver; the only ordered outputs are the ranking files, which hold at most
``k`` rows per record type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERIES_SCHEMA = ("code int, rank int, year int, month int, name string, flights bigint, "
                 "mean_delay double, record_type int")


def write_delay_report(series: DataFrame, out_dir: str) -> None:
    """Four headerless CSV outputs, split by record type (1 airports, 2 airlines).

    ``ranking/record_type=N`` lists the ranked codes in rank order;
    ``series/record_type=N`` holds the monthly rows.
    """
    ranking = series.select("record_type", "rank", "code").distinct()
    (ranking.repartition(1).sortWithinPartitions("record_type", "rank")
     .select("code", "record_type")
     .write.partitionBy("record_type").csv(f"{out_dir}/ranking"))
    (series.select("code", "rank", "year", "month", "name", "flights", "mean_delay", "record_type")
     .write.partitionBy("record_type")
     .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)  # names stay as they are
     .csv(f"{out_dir}/series"))


def read_delay_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monthly series written by :func:`write_delay_report`."""
    return (spark.read.schema(SERIES_SCHEMA).csv(f"{out_dir}/series")
            .select("record_type", "code", "rank", "year", "month", "name", "flights",
                    "mean_delay"))


def write_lines(df: DataFrame, line_col: str, out_dir: str,
                partition_by: list[str] | None = None, compression: str = "none") -> None:
    """Write one text line per row, optionally one folder per partition value, and compressed."""
    cols = [*(partition_by or []), line_col]
    writer = df.select(*cols).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(out_dir, compression=compression)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counts(df: DataFrame, path: str) -> None:
    """A small summary table as one headed CSV file."""
    df.coalesce(1).write.option("header", "true").csv(path)
