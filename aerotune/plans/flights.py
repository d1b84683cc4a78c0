"""Flight delay jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its result as a DataFrame. Jobs that produce
files write them under the session's state folder (see
:func:`aerotune.session.state_dir`) and return what they wrote.

The upper-case ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotune.operators import delays, quality, stats, versions
from aerotune.plans.common import out_dir, state_dir_for, table
from aerotune.session import ensure_checkpoint_dir
from aerotune.sources import flights as flight_source
from aerotune.sources import reports
from aerotune.sources.tables import VersionedTable

REJECT_COLUMNS = ["year", "month", "day", "airline_id", "flight_num", "origin_airport_id",
                  "dest_airport_id", "crs_dep_time", "source_file", "loaded_at", "reason"]
LATEST_COLUMNS = ["year", "month", "day", "airline_id", "flight_num", "origin_airport_id",
                  "dest_airport_id", "crs_dep_time", "source_file", "loaded_at", "arr_delay",
                  "arr_delay_minutes", "cancelled", "unique_carrier", "origin", "dest"]
MERGE_CUTOFF = "2013-01-01 00:00:00"
NEVER = "0001-01-01 00:00:00"  # stands for a missing arrival time


# ---------------------------------------------------------------------------
# Validation


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that fails validation, with the first rule it breaks.

    The rejects are kept as a quarantine table and read back from it.
    """
    flights = table(spark, data_dir, "flight_records")
    path = out_dir(spark, "flight_rejects", data_dir)
    reports.write_table(quality.rejected_flights(flights).select(*REJECT_COLUMNS), path)
    return spark.read.parquet(path)


def reject_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per flight month and first broken rule.

    Shows when a rule starts failing in the delivered data, e.g. a month whose
    files spell the 15-minute flag differently.
    """
    flights = table(spark, data_dir, "flight_records")
    return (quality.rejected_flights(flights)
            .groupBy("year", "month", "reason").agg(F.count(F.lit(1)).alias("rows")))


def flight_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source file and validation outcome (``valid`` or the rule broken)."""
    flights = table(spark, data_dir, "flight_records")
    return quality.outcome_counts(flights, ["source_file"])


# ---------------------------------------------------------------------------
# Entries, totals and the report


def _totals(flights: DataFrame, compat: bool = False) -> DataFrame:
    return delays.monthly_totals(delays.delay_entries(quality.valid_flights(flights, compat)))


def flight_delay_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and airline delay entries of every valid flight."""
    flights = table(spark, data_dir, "flight_records")
    return delays.delay_entries(quality.valid_flights(flights))


def monthly_delay_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, delay sum and mean delay of every airport and airline."""
    flights = table(spark, data_dir, "flight_records")
    return delays.with_mean(_totals(flights)).select(
        *delays.KEY, "flights", "delay_sum", "mean_delay")


def entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights per destination airport and per airline over the whole period."""
    flights = table(spark, data_dir, "flight_records")
    return delays.entity_activity(_totals(flights))


def busiest_entities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest destination airports and airlines with their names."""
    flights = table(spark, data_dir, "flight_records")
    top = delays.busiest(delays.entity_activity(_totals(flights)), k)
    named = delays.with_entity_names(top, table(spark, data_dir, "airports"),
                                     table(spark, data_dir, "carriers"))
    return named.select("record_type", "rank", "code", "flights", "short_name", "full_name")


def run_delay_report(flights: DataFrame, out: str, k: int = 5, compat: bool = False) -> DataFrame:
    """The delay report job: validate, count rejects, aggregate, rank and write.

    Writes under ``out``: ``rejects`` (quarantined rows with their reason),
    ``reject_counts``, ``totals`` (monthly totals of all entities) and the four
    report outputs. The totals are written once and both the ranking and the
    series are computed from that small table, so the flights are scanned for
    the totals and once more for the quarantine. Returns the series as written.
    """
    spark = flights.sparkSession
    reports.write_table(quality.rejected_flights(flights, compat), f"{out}/rejects")
    reports.write_counts(
        spark.read.parquet(f"{out}/rejects").groupBy("reason").agg(F.count(F.lit(1)).alias("rows")),
        f"{out}/reject_counts")
    reports.write_table(_totals(flights, compat), f"{out}/totals")
    series = delays.report_rows(spark.read.parquet(f"{out}/totals"), k)
    reports.write_delay_report(series, out)
    return reports.read_delay_series(spark, out)


def _publish_report(flights: DataFrame, job: str, data_dir: str, k: int, compat: bool = False) -> DataFrame:
    """Run the report job and make its outputs the current version of ``job``'s table.

    Readers find the current report through that table; a run that stops
    half-way leaves the report before it in force.
    """
    spark = flights.sparkSession
    published = VersionedTable(spark, state_dir_for(spark, job, data_dir))
    return reports.read_delay_series(
        spark, published.commit_with(lambda folder: run_delay_report(flights, folder, k, compat)))


def delay_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Monthly mean normalized delay of the ``k`` busiest airports and airlines."""
    return _publish_report(table(spark, data_dir, "flight_records"), "delay_report", data_dir, k)


def delay_report_compat(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The delay report under the original, stricter validation."""
    return _publish_report(table(spark, data_dir, "flight_records"), "delay_report_compat", data_dir, k,
                           compat=True)


def _series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    ensure_checkpoint_dir(spark)
    flights = table(spark, data_dir, "flight_records")
    return delays.report_rows(_totals(flights).checkpoint(), k)  # short, and read twice


def years_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years covered by the busiest entities' series, per record type."""
    return stats.distinct_years(_series(spark, data_dir))


def seasonal_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, mean and spread of the busiest entities' monthly means."""
    return stats.seasonal_profile(_series(spark, data_dir))


def delay_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of monthly mean delay per busiest airport and airline."""
    out = stats.box_summary(_series(spark, data_dir), ["record_type", "code"])
    return out.select("record_type", "code", "name", "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def delay_density_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of monthly mean delay per busiest airport and airline."""
    return stats.density_profile(_series(spark, data_dir), ["record_type", "code"])


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each busiest entity's monthly mean delay rises or falls: slope per year of its trend line."""
    return stats.linear_trend(_series(spark, data_dir), ["record_type", "code"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of per-flight normalized delay for every airport and airline."""
    flights = table(spark, data_dir, "flight_records")
    entries = delays.delay_entries(quality.valid_flights(flights))
    return stats.approx_quantiles(entries, ["record_type", "code"])


# ---------------------------------------------------------------------------
# Re-deliveries and incremental totals


def _early() -> Column:
    """Records of the first of two deliveries; those without an arrival time belong to it."""
    return F.coalesce(F.col("loaded_at") < F.lit(MERGE_CUTOFF).cast("timestamp_ntz"), F.lit(True))


def upsert_latest(store: VersionedTable, batch: DataFrame) -> None:
    """Merge a batch of records into the table keyed by flight identity; latest wins.

    The table is kept by flight month. Only the months in the batch are read
    and written again.
    """
    month = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("year", "month")])
    touched = {r[0] for r in batch.select(month).distinct().collect()}
    stored = [path for name, path in store.latest_paths().items() if name in touched]
    if stored:
        batch = batch.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(*stored))
    latest = versions.latest_versions(batch).withColumn("flight_month", month)
    # A few files per month, however many tasks made its rows.
    store.commit_parts(latest.repartition("flight_month", F.col("day") % 4), "flight_month")


def flight_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's latest delivered version, kept by upserting delivery batches."""
    flights = table(spark, data_dir, "flight_records").select(*LATEST_COLUMNS)
    store = VersionedTable(spark, state_dir_for(spark, "flight_latest_version", data_dir))
    for batch in (flights.filter(_early()), flights.filter(~_early())):
        upsert_latest(store, batch)
    paths = store.latest_paths().values()
    return spark.read.schema(flights.schema).parquet(*paths) if paths else flights.limit(0)


def flight_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and superseded re-deliveries per source file."""
    return versions.duplicate_audit(table(spark, data_dir, "flight_records"))


def merge_totals(store: VersionedTable, flights: DataFrame, keep: tuple[str, ...] = ()) -> bool:
    """Add the monthly totals of records that the stored totals do not cover yet.

    ``keep`` names columns of ``flights`` to total by besides entity and month.

    Beside the totals, every version keeps up to which arrival time each source
    file was merged. Both are committed together, so records are counted once
    whether a run is repeated, stops half-way, or finds files that arrived
    since. Returns False when there is nothing new.
    """
    spark = flights.sparkSession
    ensure_checkpoint_dir(spark)
    arrived = F.coalesce("loaded_at", F.lit(NEVER).cast("timestamp_ntz"))
    path = store.current_path()
    merged = None if path is None else spark.read.parquet(f"{path}/files")
    if merged is not None:
        seen = merged.withColumnsRenamed({"source_file": "_file", "merged_to": "_to"})
        flights = (flights.join(seen, F.col("source_file").eqNullSafe(F.col("_file")), "left")
                   .filter(F.col("_to").isNull() | (arrived > F.col("_to"))).drop("_file", "_to"))
    files = flights.groupBy("source_file").agg(F.max(arrived).alias("merged_to")).checkpoint()
    if files.isEmpty():
        return False
    totals = delays.monthly_totals(delays.delay_entries(quality.valid_flights(flights), keep=keep), keep)
    if merged is not None:
        files = merged.unionByName(files).groupBy("source_file").agg(F.max("merged_to").alias("merged_to"))
        totals = (spark.read.parquet(f"{path}/totals").unionByName(totals).groupBy(*delays.KEY, *keep)
                  .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"),
                       F.min("name").alias("name")))

    def write(folder: str) -> None:
        reports.write_table(totals, f"{folder}/totals")
        reports.write_table(files, f"{folder}/files")
    store.commit_with(write)
    return True


def delay_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monthly totals kept current by merging what was delivered since the last run."""
    flights = table(spark, data_dir, "flight_records")
    store = VersionedTable(spark, state_dir_for(spark, "delay_totals_merge", data_dir))
    merge_totals(store, flights.filter(_early()))
    merge_totals(store, flights)
    if store.current_path() is None:  # no records at all
        return delays.with_mean(_totals(flights)).select(*delays.KEY, "flights", "delay_sum", "mean_delay")
    return delays.with_mean(spark.read.parquet(f"{store.current_path()}/totals")).select(
        *delays.KEY, "flights", "delay_sum", "mean_delay")


def delay_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which monthly delay figures each month's arrivals created or changed, and by how much.

    Totals are stored per month of arrival, so a figure before and after an
    arrival is a running sum over that short table.
    """
    batch = F.trunc("loaded_at", "month")
    flights = table(spark, data_dir, "flight_records").withColumn("batch", batch)
    store = VersionedTable(spark, state_dir_for(spark, "delay_restatements", data_dir))
    merge_totals(store, flights, ("batch",))
    if store.current_path() is None:  # no records at all
        increments = delays.monthly_totals(delays.delay_entries(flights, keep=("batch",)), ("batch",))
    else:
        increments = spark.read.parquet(f"{store.current_path()}/totals")
    upto = Window.partitionBy(*delays.KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    after = increments.select("batch", *delays.KEY, F.col("flights").alias("_n"), F.col("delay_sum").alias("_s"),
                              F.sum("flights").over(upto).alias("flights_after"),
                              F.sum("delay_sum").over(upto).alias("_after"))
    before = F.col("flights_after") - F.col("_n")
    return after.select(
        "batch", *delays.KEY, before.alias("flights_before"),
        F.when(before > 0, (F.col("_after") - F.col("_s")) / before).alias("mean_before"),
        "flights_after", (F.col("_after") / F.col("flights_after")).alias("mean_after"))


# ---------------------------------------------------------------------------
# Raw flight files


FEED_TABLE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spark.read.schema(FEED_TABLE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/flight_feed.parquet")
    return flight_source.parse_flight_lines(lines, "line")


def flight_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of well-formed raw flight lines, written partitioned by year and month."""
    parsed = _parsed_feed(spark, data_dir)
    good, bad = flight_source.split_feed(parsed, ["line_id", "file_name", "line_no"])
    out = out_dir(spark, "flight_feed_parse", data_dir)
    reports.write_table(bad, f"{out}/quarantine")
    typed = good.withColumn("_y", F.col("year")).withColumn("_m", F.col("month"))
    reports.write_table(typed, f"{out}/flights", partition_by=["_y", "_m"])
    return spark.read.schema(typed.schema).parquet(f"{out}/flights").select(*FEED_PARSE_COLUMNS)


def flight_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight lines that cannot be parsed, with the first reason."""
    parsed = _parsed_feed(spark, data_dir)
    _, bad = flight_source.split_feed(parsed, ["line_id", "file_name", "line_no"])
    path = out_dir(spark, "flight_feed_quarantine", data_dir)
    reports.write_table(bad, path)
    return spark.read.parquet(path)


def delay_report_from_feed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The whole report job from raw flight lines to the four outputs."""
    # Lines are parsed once; the quarantine and the report both read the parsed table.
    staged = out_dir(spark, "delay_report_from_feed", data_dir)
    reports.write_table(_parsed_feed(spark, data_dir), f"{staged}/parsed")
    good, bad = flight_source.split_feed(spark.read.parquet(f"{staged}/parsed"),
                                         ["line_id", "file_name", "line_no"])
    reports.write_table(bad, f"{staged}/quarantine")
    return _publish_report(flight_source.feed_as_records(good), "delay_report_from_feed_current", data_dir, k)


def delay_report_from_files(spark: SparkSession, files: str, store: str, k: int = 5) -> DataFrame:
    """The whole report job from a folder of delivered flight files, some of them compressed.

    ``store`` is a versioned table: each run adds a version with the parsed
    records, those that cannot be read (with their file and reason) and the four
    report outputs, and makes it the current one. A file delivered twice counts twice.
    """
    def run(folder: str) -> None:
        reports.write_table(flight_source.read_flight_files(spark, files), f"{folder}/parsed")
        good, bad = flight_source.split_feed(spark.read.parquet(f"{folder}/parsed"), ["file_name"])
        reports.write_table(bad, f"{folder}/unreadable")
        run_delay_report(flight_source.feed_as_records(good), folder, k)
    return reports.read_delay_series(spark, VersionedTable(spark, store).commit_with(run))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.

_STRINGS = {"unique_carrier", "origin", "dest", "dest_city", "dest_state", "dest_state_name",
            "arr_del15", "carrier", "origin_city", "origin_state", "origin_state_name"}


def _absent_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')" if c in _STRINGS else f"({c} IS NULL)"


def _m(c: str) -> str:
    return f"(60 * floor({c} / 100) + (({c} % 100) + 100) % 100)"


def _reason_sql(compat: bool) -> str:
    always = " OR ".join(_absent_sql(c) for c in quality.REQUIRED_ALWAYS)
    cond = " OR ".join(_absent_sql(c) for c in quality.REQUIRED_UNLESS_CANCELLED)
    missing = f"{always} OR {cond}" if compat else f"{always} OR (cancelled <> 1 AND ({cond}))"
    if compat:
        tz = "(crs_arr_time - crs_dep_time - crs_elapsed)"
        bad_actual = f"(arr_time - dep_time - actual_elapsed - {tz}) <> 0"
        flag_ok = "coalesce(lower(arr_del15) = 'true', false)"
    else:
        tz = f"({_m('crs_arr_time')} - {_m('crs_dep_time')} - crs_elapsed)"
        bad_actual = f"({_m('arr_time')} - {_m('dep_time')} - actual_elapsed - {tz}) % 1440 <> 0"
        flag_ok = ("coalesce(lower(trim(arr_del15)) = 'true' OR (regexp_matches(trim(arr_del15), "
                   "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                   "AND TRY_CAST(trim(arr_del15) AS DOUBLE) = 1), false)")
    d, dm = "trunc(arr_delay)", "trunc(arr_delay_minutes)"
    bad_delay = (f"(({d} > 0 AND {d} <> {dm}) OR ({d} < 0 AND {dm} <> 0) "
                 f"OR ({dm} >= 15 AND NOT {flag_ok}))")
    ids = " OR ".join(f"{c} <= 0" for c in quality.POSITIVE_IDS)
    return (f"CASE WHEN {missing} THEN 'missing' "
            f"WHEN crs_dep_time = 0 OR crs_arr_time = 0 OR crs_elapsed = 0 OR {tz} % 60 <> 0 "
            f"THEN 'schedule' "
            f"WHEN cancelled <> 1 AND {bad_actual} THEN 'actual' "
            f"WHEN cancelled <> 1 AND {bad_delay} THEN 'delay' "
            f"WHEN {ids} THEN 'ids' ELSE 'valid' END")


def _entries_sql(compat: bool = False, source: str = "flight_records") -> str:
    return f"""
    checked AS (SELECT *, {_reason_sql(compat)} AS reason FROM {source}),
    valid AS (SELECT * FROM checked WHERE reason = 'valid'),
    entries AS (
      SELECT 1 AS record_type, dest_airport_id AS code, dest AS name, year, month, cancelled,
             CASE WHEN cancelled = 1 THEN 4.0 ELSE arr_delay_minutes / crs_elapsed END AS value
      FROM valid
      UNION ALL
      SELECT 2, airline_id, unique_carrier, year, month, cancelled,
             CASE WHEN cancelled = 1 THEN 4.0 ELSE arr_delay_minutes / crs_elapsed END
      FROM valid),
    totals AS (
      SELECT record_type, code, year, month, count(*) AS flights, sum(value) AS delay_sum,
             min(name) AS name
      FROM entries GROUP BY ALL)"""


def _report_sql(compat: bool = False, k: int = 5, ctes: str = "",
                source: str = "flight_records") -> str:
    return f"""WITH {ctes}{_entries_sql(compat, source)},
    activity AS (SELECT record_type, code, sum(flights) AS flights FROM totals GROUP BY ALL),
    ranked AS (SELECT record_type, code,
                 row_number() OVER (PARTITION BY record_type ORDER BY flights DESC, code) AS rank
               FROM activity)
    SELECT t.record_type, t.code, r.rank, t.year, t.month, t.name, t.flights,
           t.delay_sum / t.flights AS mean_delay
    FROM totals t JOIN ranked r USING (record_type, code) WHERE r.rank <= {k}"""


FLIGHT_REJECTS_SQL = f"""WITH checked AS (SELECT *, {_reason_sql(False)} AS reason FROM flight_records)
SELECT {', '.join(REJECT_COLUMNS)} FROM checked WHERE reason <> 'valid'"""

FLIGHT_QUALITY_AUDIT_SQL = f"""WITH checked AS (SELECT *, {_reason_sql(False)} AS reason FROM flight_records)
SELECT source_file, reason, count(*) AS rows FROM checked GROUP BY ALL"""

REJECT_REASONS_BY_MONTH_SQL = f"""WITH checked AS (SELECT *, {_reason_sql(False)} AS reason FROM flight_records)
SELECT year, month, reason, count(*) AS rows FROM checked WHERE reason <> 'valid' GROUP BY ALL"""

FLIGHT_DELAY_ENTRIES_SQL = f"WITH {_entries_sql()} SELECT * FROM entries"

MONTHLY_DELAY_ALL_ENTITIES_SQL = f"""WITH {_entries_sql()}
SELECT record_type, code, year, month, flights, delay_sum, delay_sum / flights AS mean_delay
FROM totals"""

ENTITY_ACTIVITY_SQL = f"""WITH {_entries_sql()}
SELECT record_type, code, sum(flights) AS flights FROM totals GROUP BY ALL"""

BUSIEST_ENTITIES_SQL = f"""WITH {_entries_sql()},
activity AS (SELECT record_type, code, sum(flights) AS flights FROM totals GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY record_type ORDER BY flights DESC, code) AS rank
           FROM activity),
names AS (SELECT 1 AS record_type, airport_id AS code, code AS short_name, full_name FROM airports
          UNION ALL SELECT 2, airline_id, code, full_name FROM carriers)
SELECT r.record_type, r.rank, r.code, r.flights, n.short_name, n.full_name
FROM ranked r LEFT JOIN names n USING (record_type, code) WHERE r.rank <= 5"""

DELAY_REPORT_SQL = _report_sql(False)
DELAY_REPORT_COMPAT_SQL = _report_sql(True)

YEARS_COVERED_SQL = f"""WITH series AS ({DELAY_REPORT_SQL})
SELECT record_type, count(DISTINCT year) AS years, count(*) AS series_rows FROM series GROUP BY ALL"""

SEASONAL_DELAY_PROFILE_SQL = f"""WITH series AS ({DELAY_REPORT_SQL})
SELECT record_type, month, count(*) AS n, round(avg(mean_delay), 4) AS avg_delay,
       stddev_samp(mean_delay) AS sd_delay
FROM series GROUP BY ALL"""

DELAY_BOX_SUMMARY_SQL = f"""WITH series AS ({DELAY_REPORT_SQL}),
q AS (SELECT record_type, code, min(name) AS name, count(*) AS n,
             quantile_cont(mean_delay, 0.25) AS q1, quantile_cont(mean_delay, 0.5) AS median,
             quantile_cont(mean_delay, 0.75) AS q3
      FROM series GROUP BY record_type, code)
SELECT q.record_type, q.code, q.name, q.n, q.q1, q.median, q.q3,
       min(s.mean_delay) FILTER (WHERE s.mean_delay >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.mean_delay) FILTER (WHERE s.mean_delay <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.mean_delay < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR s.mean_delay > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN series s USING (record_type, code)
GROUP BY q.record_type, q.code, q.name, q.n, q.q1, q.median, q.q3"""

DELAY_DENSITY_PROFILE_SQL = f"""WITH series AS ({DELAY_REPORT_SQL}),
g AS (SELECT record_type, code, count(*) AS n, min(mean_delay) AS lo0, max(mean_delay) AS hi0,
             0.9 * least(stddev_samp(mean_delay),
                         (quantile_cont(mean_delay, 0.75) - quantile_cont(mean_delay, 0.25)) / 1.34)
                 * pow(count(*), -0.2) AS bandwidth
      FROM series GROUP BY record_type, code HAVING count(*) >= 2),
pts AS (SELECT record_type, code, bandwidth, i AS point,
               (lo0 - 3 * bandwidth) + i * ((hi0 + 3 * bandwidth) - (lo0 - 3 * bandwidth)) / 511 AS x
        FROM g, range(0, 512) r(i) WHERE bandwidth > 0)
SELECT p.record_type, p.code, p.point, p.x,
       avg(exp(-(((p.x - s.mean_delay) / p.bandwidth) ^ 2) / 2) / (p.bandwidth * sqrt(2 * pi()))) AS density,
       p.bandwidth
FROM pts p JOIN series s USING (record_type, code)
GROUP BY p.record_type, p.code, p.point, p.x, p.bandwidth"""

DELAY_TREND_SQL = f"""WITH series AS (SELECT *, year + (month - 1) / 12.0 AS t FROM ({DELAY_REPORT_SQL})),
g AS (SELECT record_type, code, count(*) AS months, covar_samp(mean_delay, t) AS c, var_samp(t) AS vt,
             var_samp(mean_delay) AS vd, min(mean_delay) = max(mean_delay) AS flat
      FROM series GROUP BY record_type, code)
SELECT record_type, code, months, CASE WHEN months > 1 THEN c / vt END AS slope_per_year,
       CASE WHEN months > 1 AND NOT flat THEN c * c / (vt * vd) END AS r_squared
FROM g"""

DELAY_TOTALS_MERGE_SQL = MONTHLY_DELAY_ALL_ENTITIES_SQL

DELAY_RESTATEMENTS_SQL = f"""WITH {_entries_sql()},
arrivals AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS batch, record_type, code, year, month,
         count(*) AS n, sum(value) AS s
  FROM (SELECT *, CASE WHEN cancelled = 1 THEN 4.0 ELSE arr_delay_minutes / crs_elapsed END AS value,
               unnest([{{'record_type': 1, 'code': dest_airport_id}}, {{'record_type': 2, 'code': airline_id}}],
                      recursive := true) FROM valid)
  GROUP BY ALL),
running AS (SELECT *, sum(n) OVER w AS n2, sum(s) OVER w AS s2 FROM arrivals
            WINDOW w AS (PARTITION BY record_type, code, year, month ORDER BY batch NULLS FIRST))
SELECT batch, record_type, code, year, month, n2 - n AS flights_before,
       CASE WHEN n2 > n THEN (s2 - s) / (n2 - n) END AS mean_before, n2 AS flights_after, s2 / n2 AS mean_after
FROM running"""

FLIGHT_LATEST_VERSION_SQL = f"""SELECT {', '.join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, month, day, airline_id, flight_num, origin_airport_id, dest_airport_id, crs_dep_time
    ORDER BY loaded_at DESC, source_file DESC, arr_delay DESC NULLS LAST,
             arr_delay_minutes DESC NULLS LAST, cancelled DESC NULLS LAST,
             unique_carrier DESC NULLS LAST, origin DESC NULLS LAST, dest DESC NULLS LAST) AS rn
  FROM flight_records) WHERE rn = 1"""

FLIGHT_DUPLICATE_AUDIT_SQL = """WITH d AS (
  SELECT *, count(*) AS copies FROM flight_records GROUP BY ALL),
m AS (SELECT *, max(loaded_at) OVER (
        PARTITION BY year, month, day, airline_id, flight_num, origin_airport_id, dest_airport_id,
                     crs_dep_time) AS latest FROM d)
SELECT source_file, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE latest > loaded_at) AS superseded
FROM m GROUP BY source_file"""



def _feed_ctes() -> str:
    """CTEs ``feed_typed`` (every non-empty line, typed, with its reason) and ``feed_records``."""
    split = ("list_transform(regexp_extract_all(',' || line, ',((?:[^\",]|\"[^\"]*\")*)', 1), "
             "lambda f: CASE WHEN length(f) > 1 AND starts_with(f, '\"') AND ends_with(f, '\"') "
             "THEN nullif(replace(substring(f, 2, length(f) - 2), '\"\"', '\"'), '') ELSE nullif(f, '') END)")
    typed, bad = [], []
    for pos, (name, kind) in flight_source.FEED_FIELDS.items():
        f = f"f[{pos + 1}]"
        if kind == "int":
            ok = f"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
            typed.append(f"CASE WHEN {ok} THEN TRY_CAST({f} AS INTEGER) END AS {name}")
            bad.append(f"coalesce({f} IS NOT NULL AND NOT {ok}, false)")
        elif kind == "double":
            ok = (f"regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')")
            typed.append(f"CASE WHEN {ok} THEN TRY_CAST({f} AS DOUBLE) END AS {name}")
            bad.append(f"coalesce({f} IS NOT NULL AND NOT {ok}, false)")
        else:
            typed.append(f"{f} AS {name}")
    return f"""feed_lines AS (
      SELECT line_id, file_name, line_no, length(line) - length(replace(line, '"', '')) AS quotes,
             {split} AS f
      FROM flight_feed WHERE line <> ''),
    feed_typed AS (
      SELECT line_id, file_name, line_no, {', '.join(typed)},
             CASE WHEN quotes % 2 = 1 THEN 'quotes' WHEN len(f) <> {flight_source.FEED_WIDTH} THEN 'width'
                  WHEN {' OR '.join(bad)} THEN 'type' END AS reason
      FROM feed_lines),
    feed_records AS (
      SELECT * EXCLUDE (reason), file_name AS source_file, CAST(NULL AS TIMESTAMP) AS loaded_at
      FROM feed_typed WHERE reason IS NULL),
    """


FEED_PARSE_COLUMNS = [
    "line_id", "year", "month", "day", "unique_carrier", "airline_id", "carrier", "flight_num",
    "origin_airport_id", "origin_seq_id", "origin", "origin_city", "dest_airport_id",
    "dest_market_id", "dest", "dest_city", "dest_fips", "dest_wac", "crs_dep_time", "dep_time",
    "crs_arr_time", "arr_time", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled",
    "crs_elapsed", "actual_elapsed"]

FLIGHT_FEED_PARSE_SQL = f"""WITH {_feed_ctes().rstrip().rstrip(',')}
SELECT {', '.join(FEED_PARSE_COLUMNS)} FROM feed_typed WHERE reason IS NULL"""

FLIGHT_FEED_QUARANTINE_SQL = f"""WITH {_feed_ctes().rstrip().rstrip(',')}
SELECT line_id, file_name, line_no, reason FROM feed_typed WHERE reason IS NOT NULL"""

DELAY_REPORT_FROM_FEED_SQL = _report_sql(False, 5, _feed_ctes(), "feed_records")
