import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import records as R
from contrail.plans import maintenance as M
from tests.oracle import assert_same

CASES = {
    "dedupe_flight_records": (M.run_dedupe_flight_records, M.DEDUPE_FLIGHT_RECORDS_SQL),
    "upsert_flight_records": (M.run_upsert_flight_records, M.UPSERT_FLIGHT_RECORDS_SQL),
    "revised_leg_report": (M.run_revised_leg_report, M.REVISED_LEG_REPORT_SQL),
    "validate_flight_records": (M.run_validate_flight_records, M.VALIDATE_FLIGHT_RECORDS_SQL),
    "late_delivery_report": (M.run_late_delivery_report, M.LATE_DELIVERY_REPORT_SQL),
    "duplicate_schedule_publications": (M.run_duplicate_schedule_publications,
                                        M.DUPLICATE_SCHEDULE_PUBLICATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_maintenance_matches_sql(spark, data_dir, name, folder):
    run, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    assert assert_same(run(spark, base), sql, base) > 0


SCHEMA = "fl_date date, airline_code string, fl_number int, origin string, dest string, " \
         "crs_dep_time int, dep_delay double, loaded_at timestamp_ntz"


# Legs built here are made up for the tests.
def _leg(delay, day, code="AA"):
    return (dt.date(2021, 1, 1), code, 1, "JFK", "LAX", 900, delay, dt.datetime(2021, 2, day))


def test_latest_version_prefers_later_load_then_greater_delay(spark):
    rows = [_leg(5.0, 3), _leg(9.0, 7), _leg(None, 7), _leg(float("nan"), 7), _leg(9.0, 7),
            _leg(1.0, 1, code=None), _leg(2.0, 2, code=None)]
    out = {r["airline_code"]: r for r in R.latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == 2
    assert out["AA"]["dep_delay"] == 9.0
    assert out[None]["dep_delay"] == 2.0


def test_leg_table_merge_is_idempotent_and_order_free(spark, scratch_dir):
    rows = [_leg(5.0, 3), _leg(9.0, 7), _leg(1.0, 1, code="BB"), _leg(3.0, 9, code="BB")]
    first = spark.createDataFrame(rows[:2] + rows[3:], SCHEMA)
    second = spark.createDataFrame(rows[2:3] + rows[:1], SCHEMA)
    table = os.path.join(scratch_dir, "legs")
    M.merge_into_leg_table(spark, second, table)
    M.merge_into_leg_table(spark, first, table)
    M.merge_into_leg_table(spark, first, table)
    got = sorted((r["airline_code"], r["dep_delay"]) for r in M.current_leg_table(spark, table).collect())
    assert got == [("AA", 9.0), ("BB", 3.0)]


def test_copies_of_a_leg_are_combined_before_the_shuffle(spark):
    rows = spark.range(0, 10000, 1, 4).selectExpr(
        "date'2021-01-01' AS fl_date", "'AA' AS airline_code", "CAST(id % 2 AS int) AS fl_number", "'JFK' AS origin", "'LAX' AS dest", "900 AS crs_dep_time",
        "CAST(id AS double) AS dep_delay", "timestamp_ntz'2021-02-01 00:00:00' AS loaded_at")
    latest = R.latest_versions(rows)
    assert sorted(r["dep_delay"] for r in latest.collect()) == [9998.0, 9999.0]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "Partial" in plan[plan.index("Exchange"):]


def test_validate_first_failure_wins(spark):
    schema = ("fl_date date, airline_code string, fl_number int, origin string, dest string, "
              "crs_dep_time int, dep_delay double, distance double, cancelled double")
    d = dt.date(2021, 1, 1)
    rows = [
        (d, "AA", 1, "JFK", "LAX", 900, 1.0, 100.0, 0.0),
        (d, "AA", 1, "JFK", "LAX", 960, float("nan"), None, 0.0),
        (d, "AA", 1, "JFK", "LAX", 2401, 1.0, 100.0, 0.0),
        (d, "AA", 1, "JFK", "LAX", 900, 1.0, 0.0, 0.0),
        (d, "AA", 1, " JF", "LAX", 900, 1.0, 10.0, 0.0),
        (d, "AA", 1, "jfk", "LAX", 900, 1.0, 10.0, 0.0),
        (d, "AA", 1, "JFK", "JFK", 900, 1.0, 10.0, 0.0),
        (d, "", 1, "JFK", "LAX", 900, 1.0, 10.0, 0.0),
        (d, "AA", 1, "JFK", "LAX", 900, 1.0, 10.0, 1.0),
        (d, "AA", 1, "JFK", "LAX", 900, None, 10.0, 1.0),
    ]
    got = [r["rule"] for r in R.validate(spark.createDataFrame(rows, schema)).collect()]
    assert got == [None, "bad_delay", "bad_time", "bad_distance", "bad_airport", "bad_airport",
                   "bad_airport", "bad_carrier", "cancel_mismatch", None]


def test_write_validated_splits_every_row(spark, data_dir, scratch_dir):
    records = M.T.flight_records(spark, os.path.join(data_dir, "odd"))
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    M.write_validated(records, clean, quarantine)
    n_clean = spark.read.parquet(clean).count()
    q = spark.read.parquet(quarantine)
    assert n_clean + q.count() == records.count()
    assert q.filter(F.col("rule").isNull()).count() == 0
