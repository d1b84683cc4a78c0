"""Structured Streaming versions of the flight jobs.

Flight records (or raw flight lines) land as files in a folder; each job reads
that folder as a stream and keeps its outputs current. Progress lives in a
checkpoint folder under the job's state folder, so a stopped job resumes where
it stopped.

Running totals are a streaming aggregation without a watermark: a record that
arrives months after its flight still updates its own month, and the state
holds one row per (record type, code, year, month), which grows with entities
and months but not with flights. Each micro-batch's changed totals are
upserted into a :class:`~aerotune.sources.tables.VersionedTable`; the batch id
is recorded with the commit, so a batch replayed after a restart is skipped
instead of applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotune.operators import delays, quality
from aerotune.sources import flights as flight_source
from aerotune.sources import reports
from aerotune.sources.tables import VersionedTable

FLIGHT_RECORD_SCHEMA = (
    "year int, month int, day int, unique_carrier string, airline_id int, carrier string, "
    "flight_num int, origin_airport_id int, origin_seq_id int, origin_market_id int, origin string, "
    "origin_city string, origin_state string, origin_fips int, origin_state_name string, "
    "origin_wac int, dest_airport_id int, dest_seq_id int, dest_market_id int, dest string, "
    "dest_city string, dest_state string, dest_fips int, dest_state_name string, dest_wac int, "
    "crs_dep_time int, dep_time int, dep_delay double, crs_arr_time int, arr_time int, "
    "arr_delay double, arr_delay_minutes double, arr_del15 string, cancelled int, crs_elapsed int, "
    "actual_elapsed int, source_file string, loaded_at timestamp_ntz")
FEED_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
TOTALS_SCHEMA = ("record_type int, code int, year int, month int, flights bigint, "
                 "delay_sum double, name string")
SERIES_SCHEMA = ("record_type int, code int, rank int, year int, month int, name string, "
                 "flights bigint, mean_delay double")


def _stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def upsert_by_key(store: VersionedTable, batch: DataFrame, batch_id: int, key: list[str]) -> None:
    """Replace the rows of ``key`` present in ``batch``; skip a batch id seen before."""
    tag = str(batch_id)
    if tag in store.merged_batches():
        return
    current = store.read()
    merged = batch if current is None else (
        current.join(batch.select(*key), key, "left_anti").unionByName(batch))
    store.commit(merged, batch=tag)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_monthly_totals(spark: SparkSession, landing: str, state: str,
                          files_per_batch: int = 32, on_commit=None) -> VersionedTable:
    """Maintain monthly delay totals of all entities from flight-record files in ``landing``.

    Processes everything available (in micro-batches of ``files_per_batch``
    files), then stops. ``on_commit(store)`` runs after each batch's upsert.
    Returns the totals table.
    """
    store = VersionedTable(spark, f"{state}/totals")
    flights = _stream(spark, landing, FLIGHT_RECORD_SCHEMA, files_per_batch)
    totals = (delays.delay_entries(quality.valid_flights(flights))
              .groupBy(*delays.KEY)
              .agg(F.count(F.lit(1)).alias("flights"), F.sum("value").alias("delay_sum"),
                   F.min("name").alias("name")))

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(store, batch, batch_id, delays.KEY)
        if on_commit is not None:
            on_commit(store)

    _run(totals.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", f"{state}/checkpoints/totals")
         .trigger(availableNow=True).start())
    return store


def monthly_delay_stream(spark: SparkSession, landing: str, state: str,
                         files_per_batch: int = 32) -> DataFrame:
    """Monthly totals and mean delay per airport and airline, kept current by a stream."""
    store = stream_monthly_totals(spark, landing, state, files_per_batch)
    totals = store.read()
    if totals is None:  # nothing has landed yet
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    return delays.with_mean(totals).select(*delays.KEY, "flights", "delay_sum", "mean_delay")


def delay_report_stream(spark: SparkSession, landing: str, state: str, k: int = 5,
                        files_per_batch: int = 32) -> DataFrame:
    """The busiest-entity report, republished from the stored totals after every batch."""
    published = VersionedTable(spark, f"{state}/report")

    def publish(store: VersionedTable) -> None:
        series = delays.report_rows(store.read(), k)
        published.commit_with(lambda folder: reports.write_delay_report(series, folder))

    stream_monthly_totals(spark, landing, state, files_per_batch, on_commit=publish)
    if published.current_path() is None:  # nothing has landed yet
        return spark.createDataFrame([], SERIES_SCHEMA)
    return reports.read_delay_series(spark, published.current_path())


def quality_count_stream(spark: SparkSession, landing: str, state: str,
                         files_per_batch: int = 32) -> DataFrame:
    """Validation outcome counts per source file, plus a quarantine of rejected rows.

    Two queries share the landing folder: a stateful count and an append-only
    Parquet sink of rejected rows with their reason (exactly-once through its
    own checkpoint).
    """
    store = VersionedTable(spark, f"{state}/counts")
    marked = quality.with_reason(_stream(spark, landing, FLIGHT_RECORD_SCHEMA, files_per_batch))
    counts = marked.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: upsert_by_key(store, b, i, ["source_file", "reason"]))
         .option("checkpointLocation", f"{state}/checkpoints/counts")
         .trigger(availableNow=True).start())
    rejects = marked.filter(F.col("reason") != quality.VALID)
    _run(rejects.writeStream.format("parquet").outputMode("append")
         .option("path", f"{state}/quarantine")
         .option("checkpointLocation", f"{state}/checkpoints/quarantine")
         .trigger(availableNow=True).start())
    counts_now = store.read()
    if counts_now is None:  # nothing has landed yet
        return spark.createDataFrame([], "source_file string, reason string, rows bigint")
    return counts_now


def feed_ingest_stream(spark: SparkSession, landing: str, state: str,
                       files_per_batch: int = 4) -> DataFrame:
    """Type raw flight lines as their files land; quarantine malformed lines.

    Typed rows are appended to a Parquet table partitioned by year and month,
    malformed lines to a quarantine table with their reason. Both are file
    sinks with their own checkpoints, so a restart neither loses nor repeats
    lines.
    """
    lines = _stream(spark, landing, FEED_SCHEMA, files_per_batch)
    parsed = flight_source.parse_flight_lines(lines, "line")
    good = (parsed.filter(F.col("reason").isNull())
            .select("line_id", "file_name", *flight_source.FLIGHT_COLUMNS)
            .withColumn("_y", F.col("year")).withColumn("_m", F.col("month")))
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    _run(good.writeStream.format("parquet").outputMode("append").partitionBy("_y", "_m")
         .option("path", f"{state}/flights")
         .option("checkpointLocation", f"{state}/checkpoints/flights")
         .trigger(availableNow=True).start())
    _run(bad.writeStream.format("parquet").outputMode("append")
         .option("path", f"{state}/quarantine")
         .option("checkpointLocation", f"{state}/checkpoints/quarantine")
         .trigger(availableNow=True).start())
    return spark.read.schema(good.schema).parquet(f"{state}/flights").select(
        "line_id", "year", "month", "day", "airline_id", "dest_airport_id", "arr_delay", "cancelled")
