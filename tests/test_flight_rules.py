"""Hand-built flight records for each validation rule, in both modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerotune.operators import delays, quality, versions
from aerotune.sources.tables import VersionedTable

COLUMNS = ("year int, month int, day int, unique_carrier string, airline_id int, flight_num int, "
           "origin_airport_id int, origin_seq_id int, origin string, dest_airport_id int, "
           "dest_market_id int, dest string, dest_city string, dest_state string, dest_fips int, "
           "dest_state_name string, dest_wac int, crs_dep_time int, dep_time int, crs_arr_time int, "
           "arr_time int, arr_delay double, arr_delay_minutes double, arr_del15 string, cancelled int, "
           "crs_elapsed int, actual_elapsed int, source_file string, loaded_at timestamp_ntz")

BASE = dict(year=2010, month=3, day=4, unique_carrier="AA", airline_id=19805, flight_num=1,
            origin_airport_id=10, origin_seq_id=1001, origin="AAA", dest_airport_id=20,
            dest_market_id=30, dest="BBB", dest_city="Town, ST", dest_state="ST", dest_fips=5,
            dest_state_name="State", dest_wac=7, crs_dep_time=900, dep_time=900, crs_arr_time=1200,
            arr_time=1200, arr_delay=0.0, arr_delay_minutes=0.0, arr_del15="0.00", cancelled=0,
            crs_elapsed=180, actual_elapsed=180, source_file="f.csv", loaded_at=None)
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def frame(spark, *rows):
    return spark.createDataFrame([tuple({**BASE, **r}[n] for n in NAMES) for r in rows], COLUMNS)


def reason(spark, compat=False, **changes):
    return quality.with_reason(frame(spark, changes), compat).first()["reason"]


def test_clean_row_is_valid_in_both_modes(spark):
    assert reason(spark) == "valid"
    assert reason(spark, compat=True) == "valid"


def test_schedule_across_time_zone(spark):
    # 0900 -> 1000 in 60 minutes: no zone change; raw HHMM arithmetic also passes here
    assert reason(spark, crs_arr_time=1000, arr_time=1000, crs_elapsed=60, actual_elapsed=60) == "valid"
    # 0950 -> 1050 scheduled 60 minutes: fine in minutes, raw HHMM says 40 + 60 = 100 -> rejected
    row = dict(crs_dep_time=950, dep_time=950, crs_arr_time=1050, arr_time=1050, crs_elapsed=60,
               actual_elapsed=60)
    assert reason(spark, **row) == "valid"
    assert reason(spark, compat=True, **{**row, "crs_arr_time": 1110}) == "schedule"


def test_zero_schedule_and_odd_zone(spark):
    assert reason(spark, crs_elapsed=0) == "schedule"
    assert reason(spark, crs_elapsed=170) == "schedule"


def test_actual_clock_mismatch(spark):
    assert reason(spark, actual_elapsed=175) == "actual"
    # a full day off is allowed in minutes
    assert reason(spark, arr_time=1200, actual_elapsed=180 + 1440) == "valid"


def test_delay_flag_spellings(spark):
    late = dict(arr_time=1220, actual_elapsed=200, arr_delay=20.0, arr_delay_minutes=20.0)
    assert reason(spark, arr_del15="1.00", **late) == "valid"
    assert reason(spark, arr_del15=" TRUE ", **late) == "valid"
    assert reason(spark, arr_del15="0.00", **late) == "delay"
    assert reason(spark, compat=True, arr_del15="1.00", **late) == "delay"
    assert reason(spark, compat=True, arr_del15="True", **late) == "valid"


def test_delay_sign_rules(spark):
    assert reason(spark, arr_delay=-5.0, arr_delay_minutes=3.0) == "delay"
    assert reason(spark, arr_delay=0.0, arr_delay_minutes=3.0) == "valid"
    assert reason(spark, arr_delay=-0.5, arr_delay_minutes=3.0) == "valid"  # truncates to 0
    assert reason(spark, arr_delay=7.9, arr_delay_minutes=7.2) == "valid"   # both truncate to 7


def test_missing_and_cancelled(spark):
    blank = dict(cancelled=1, dep_time=None, arr_time=None, arr_delay=None, arr_delay_minutes=None,
                 arr_del15=None, actual_elapsed=None)
    assert reason(spark, **blank) == "valid"
    assert reason(spark, compat=True, **blank) == "missing"
    assert reason(spark, dest_city="") == "missing"
    assert reason(spark, origin=None) == "missing"
    assert reason(spark, arr_time=None) == "missing"


def test_ids_rule_is_last(spark):
    assert reason(spark, dest_wac=0) == "ids"
    assert reason(spark, dest_wac=0, crs_elapsed=0) == "schedule"


def test_normalized_delay_and_penalty(spark):
    df = frame(spark, dict(crs_arr_time=1100, arr_time=1130, crs_elapsed=120, actual_elapsed=150,
                           arr_delay=30.0, arr_delay_minutes=30.0, arr_del15="1.00"),
               dict(cancelled=1, dep_time=None, arr_time=None, arr_delay=None,
                    arr_delay_minutes=None, arr_del15=None, actual_elapsed=None))
    values = sorted(r.value for r in delays.delay_entries(quality.valid_flights(df))
                    .filter("record_type = 2").collect())
    assert values == [0.25, 4.0]


def test_one_code_two_names_is_one_group(spark):
    df = frame(spark, dict(unique_carrier="XX"), dict(unique_carrier="XX (1)"))
    totals = delays.monthly_totals(delays.delay_entries(df)).filter("record_type = 2").collect()
    assert len(totals) == 1 and totals[0].flights == 2 and totals[0].name == "XX"


def test_ranking_ties_go_to_smaller_code(spark):
    activity = spark.createDataFrame([(2, 10, 5), (2, 9, 5), (1, 3, 1)],
                                     "record_type int, code int, flights bigint")
    top = delays.busiest(activity, 1).collect()
    assert sorted((r.record_type, r.code) for r in top) == [(1, 3), (2, 9)]


def test_latest_version_and_idempotent_upsert(spark, tmp_path):
    import datetime as dt
    early, late = dt.datetime(2010, 4, 1), dt.datetime(2010, 9, 1)
    df = frame(spark, dict(loaded_at=early, arr_delay=1.0, source_file="a.csv"),
               dict(loaded_at=late, arr_delay=2.0, source_file="a_rev1.csv"),
               dict(loaded_at=late, arr_delay=2.0, source_file="a_rev1.csv"),
               dict(loaded_at=early, crs_dep_time=None, source_file="a.csv"))
    store = VersionedTable(spark, str(tmp_path / "latest"))
    for _ in range(2):
        current = store.read()
        combined = df if current is None else current.unionByName(df)
        store.commit(versions.latest_versions(combined))
    rows = store.read().collect()
    assert len(rows) == 2
    main = [r for r in rows if r.crs_dep_time == 900][0]
    assert main.arr_delay == 2.0 and main.source_file == "a_rev1.csv"
    audit = {r.source_file: r for r in versions.duplicate_audit(df).collect()}
    assert audit["a_rev1.csv"].repeated_rows == 1 and audit["a.csv"].superseded == 1


def _stored(store):
    rows = store.spark.read.parquet(f"{store.current_path()}/totals")
    return sorted((*[r[k] for k in delays.KEY], r["flights"], round(r["delay_sum"], 9)) for r in rows.collect())


def test_totals_follow_files_that_arrive_later(spark, sf001, tmp_path):
    from aerotune.plans import flights as plans
    flights = spark.read.parquet(f"{sf001}/flight_records.parquet")
    want = sorted((*[r[k] for k in delays.KEY], r["flights"], round(r["delay_sum"], 9))
                  for r in plans.monthly_delay_all_entities(spark, sf001).collect())
    store = VersionedTable(spark, str(tmp_path / "totals"))
    for until in ("2010-01-01", "2010-01-01", "2012-06-01"):
        plans.merge_totals(store, flights.filter(f"loaded_at < timestamp_ntz'{until}'"))
    assert store.current_version() == 2  # the repeated run found nothing new
    assert plans.merge_totals(store, flights) and not plans.merge_totals(store, flights)
    assert _stored(store) == want


def test_a_stop_between_write_and_log_loses_nothing(spark, sf001, tmp_path, monkeypatch):
    from aerotune.plans import flights as plans
    flights = spark.read.parquet(f"{sf001}/flight_records.parquet")
    store = VersionedTable(spark, str(tmp_path / "totals"))
    plans.merge_totals(store, flights.filter("year < 2011"))
    before, commit = _stored(store), store.commit_with

    def stop_after_writing(write, batch=None):
        write(str(tmp_path / "abandoned"))
        raise RuntimeError("stopped")
    monkeypatch.setattr(store, "commit_with", stop_after_writing)
    later = flights.filter("year >= 2011").withColumn("source_file", F.concat(F.lit("later-"), "source_file"))
    with pytest.raises(RuntimeError):
        plans.merge_totals(store, later)
    assert _stored(store) == before
    monkeypatch.setattr(store, "commit_with", commit)
    assert plans.merge_totals(store, later)
    valid = quality.valid_flights(flights).count()
    assert sum(r[4] for r in _stored(store) if r[0] == 1) == valid


def test_report_keeps_names_and_one_current_version(spark, sf001, tmp_path):
    from aerotune.plans import flights as plans
    from aerotune.plans.common import state_dir_for
    padded = spark.read.parquet(f"{sf001}/flight_records.parquet").withColumn(
        "unique_carrier", F.concat(F.lit(" "), "unique_carrier", F.lit("  ")))
    series = plans.run_delay_report(padded, str(tmp_path / "report"))
    assert all(r.name.startswith(" ") and r.name.endswith("  ")
               for r in series.filter("record_type = 2").collect())
    store = VersionedTable(spark, state_dir_for(spark, "delay_report", sf001))
    first = plans.delay_report(spark, sf001).count()
    version, path = store.current_version(), store.current_path()
    assert plans.delay_report(spark, sf001).count() == first
    assert store.current_version() == version + 1 and store.current_path() != path


def test_totals_scan_gets_pushed_filters(spark, sf001):
    from aerotune.plans import flights as plans
    plan = plans._totals(spark.read.parquet(f"{sf001}/flight_records.parquet"))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull" in plan


def test_untouched_months_keep_their_files(spark, sf001, tmp_path):
    from aerotune.plans import flights as plans
    flights = spark.read.parquet(f"{sf001}/flight_records.parquet").select(*plans.LATEST_COLUMNS)
    store = VersionedTable(spark, str(tmp_path / "latest"))
    plans.upsert_latest(store, flights)
    before = store.latest_paths()
    plans.upsert_latest(store, flights.filter("year = 2010 AND month = 3"))
    after = store.latest_paths()
    assert {m for m in before if after[m] != before[m]} == {"2010-3"}
    rows = spark.read.schema(flights.schema).parquet(*after.values())
    assert rows.count() == flights.select(*versions.FLIGHT_IDENTITY).distinct().count()


def test_audit_tells_rows_apart_by_which_values_are_null(spark):
    """Only short digests of the rows are shuffled; equal values in other columns are other rows."""
    flight = BASE | {"source_file": "a.csv", "loaded_at": None}
    rows = [flight | {"dep_time": 930, "arr_time": None}, flight | {"dep_time": None, "arr_time": 930}]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    audit = versions.duplicate_audit(spark.createDataFrame([[r.get(n) for n in names] for r in rows + rows[:1]], COLUMNS))
    assert [tuple(r) for r in audit.collect()] == [("a.csv", 3, 2, 1, 0)]
    grouped = [line for line in audit._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in line]
    assert grouped and not any("dest_city" in line for line in grouped)
