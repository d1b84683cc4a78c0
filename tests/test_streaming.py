"""Streaming jobs equal their batch versions and resume without double counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerotune.plans import flights
from aerotune.streaming import flights as streams
from tests.conftest import rows_equal


def _land(spark, folder, tmp_path, by):
    """Write a table as files grouped by ``by`` to act as a landing folder."""
    path = str(tmp_path / "landing")
    df = spark.read.parquet(f"{folder}/flight_records.parquet")
    df.withColumn("landing", by).repartition("landing").write.partitionBy("landing").parquet(path)
    return path


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_totals_stream_resumes(spark, sf001, tmp_path):
    landing = _land(spark, sf001, tmp_path, F.date_format("loaded_at", "yyyy"))
    state = str(tmp_path / "state")
    batch = flights.monthly_delay_all_entities(spark, sf001)
    first = streams.monthly_delay_stream(spark, landing, state, files_per_batch=2)
    rows_equal(_rows(first.select(*batch.columns)), _rows(batch))
    again = streams.monthly_delay_stream(spark, landing, state, files_per_batch=2)
    rows_equal(_rows(again.select(*batch.columns)), _rows(batch))


def test_quality_stream_counts_every_row(spark, sf001, tmp_path):
    landing = _land(spark, sf001, tmp_path, F.col("source_file"))
    counts = streams.quality_count_stream(spark, landing, str(tmp_path / "state"), files_per_batch=5)
    batch = flights.flight_quality_audit(spark, sf001)
    rows_equal(_rows(counts.select(*batch.columns)), _rows(batch))
    total = spark.read.parquet(f"{sf001}/flight_records.parquet").count()
    assert counts.agg(F.sum("rows")).first()[0] == total
    quarantined = spark.read.parquet(str(tmp_path / "state" / "quarantine")).count()
    assert quarantined == counts.filter("reason != 'valid'").agg(F.sum("rows")).first()[0]
