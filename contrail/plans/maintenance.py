"""Jobs that keep the flight record tables clean and current.

* dedupe      - collapse exact repeated deliveries
* validate    - split records into a clean table and a quarantine by rule
* leg table   - merge deliveries so a later version of a leg replaces an
                earlier one, safely re-runnable
* reports     - revised legs, late deliveries, duplicate schedule publications
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import records as R
from contrail.sources import snapshots
from contrail.sources import tables as T

DEDUPE_COLUMNS = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time",
                  "dep_delay", "arr_delay", "loaded_at", "copies"]
LEG_COLUMNS = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time",
               "dep_delay", "arr_delay", "cancelled", "loaded_at"]
VALIDATE_COLUMNS = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time",
                    "dep_delay", "distance", "loaded_at", "rule"]


def write_deduped(records: DataFrame, path: str) -> DataFrame:
    """Write the distinct records, all columns plus ``copies``, and return them as stored."""
    return T.store(R.dedupe(records), path)


def write_validated(records: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records to ``clean_path`` and failed ones, with their rule,
    to ``quarantine_path``; returns both as stored."""
    checked = R.validate(records)
    return (T.store(checked.filter(F.col("rule").isNull()).drop("rule"), clean_path),
            T.store(checked.filter(F.col("rule").isNotNull()), quarantine_path))


# --- the keyed leg table -----------------------------------------------------------

#: Partition column of the leg table: the first day of the flight's month.
LEG_PARTITION = "month"


def current_leg_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current leg table, or None when nothing has been merged yet."""
    return snapshots.read_partitions(spark, table_dir, LEG_PARTITION)


def merge_into_leg_table(spark: SparkSession, delivery: DataFrame, table_dir: str,
                         number: int | None = None) -> str:
    """Merge a delivery into the leg table under ``table_dir``.

    The table is partitioned by flight month.  Only the months the delivery
    touches are read and rewritten: their merged rows (the latest version of
    every leg over the current rows plus the delivery) go into a new version
    folder, which counts only once complete, so a job lost midway leaves the
    previous versions current.  Re-running the same delivery gives the same
    table.  Returns the new version's path.
    """
    month = F.coalesce(F.trunc("fl_date", "month").cast("string"), F.lit("undated"))
    # One row per month of the delivery: bounded by the calendar.  Days are told apart first, as naming the month of every row is slow.
    touched = [r[0] for r in delivery.select("fl_date").distinct().select(month).distinct().collect()]
    current = snapshots.read_partitions(spark, table_dir, LEG_PARTITION, touched)
    combined = delivery if current is None else current.unionByName(delivery.select(*current.columns))
    merged = R.latest_versions(combined).withColumn(LEG_PARTITION, month)
    # Brings each month together, so that tasks don't write a file for every month; large months are split.
    merged = merged.hint("rebalance", F.col(LEG_PARTITION))
    return snapshots.write_partitions(merged, table_dir, LEG_PARTITION, number)


# --- entry points -----------------------------------------------------------------

def run_dedupe_flight_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the distinct records as ``records`` under ``out_dir``; returns their main columns."""
    out_dir = out_dir or T.output_dir(spark, "dedupe_flight_records")
    return write_deduped(T.flight_records(spark, base_dir), f"{out_dir}/records").select(*DEDUPE_COLUMNS)


def run_upsert_flight_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the records into the leg table under ``out_dir`` (a new one by default); returns the table."""
    table = f"{out_dir or T.output_dir(spark, 'upsert_flight_records')}/legs"
    records = T.flight_records(spark, base_dir)
    merge_into_leg_table(spark, records, table)
    legs = current_leg_table(spark, table)
    return (records.limit(0) if legs is None else legs).select(*LEG_COLUMNS)


def run_revised_leg_report(spark, base_dir):
    return R.revised_legs(T.flight_records(spark, base_dir))


def run_validate_flight_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store ``clean`` and ``quarantine`` records under ``out_dir``; returns both with the failed rule."""
    out_dir = out_dir or T.output_dir(spark, "validate_flight_records")
    clean, failed = write_validated(T.flight_records(spark, base_dir), f"{out_dir}/clean", f"{out_dir}/quarantine")
    return clean.withColumn("rule", F.lit(None).cast("string")).unionByName(failed).select(*VALIDATE_COLUMNS)


def run_late_delivery_report(spark, base_dir):
    return R.late_deliveries(T.flight_records(spark, base_dir))


def run_duplicate_schedule_publications(spark, base_dir):
    return R.duplicate_publications(T.flight_schedule(spark, base_dir))


# --- the same results in plain SQL -------------------------------------------------

DEDUPE_FLIGHT_RECORDS_SQL = """
WITH g AS (SELECT *, COUNT(*) AS copies FROM flight_records GROUP BY ALL)
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, dep_delay, arr_delay, loaded_at, copies FROM g
"""

UPSERT_FLIGHT_RECORDS_SQL = """
WITH k AS (SELECT *, ROW_NUMBER() OVER (
             PARTITION BY fl_date, airline_code, fl_number, origin, dest, crs_dep_time
             ORDER BY loaded_at DESC,
                      CASE WHEN dep_delay IS NULL OR isnan(dep_delay) THEN '-inf'::DOUBLE ELSE dep_delay END DESC,
                      arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST) AS rn
           FROM flight_records)
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, dep_delay, arr_delay, cancelled, loaded_at
FROM k WHERE rn = 1
"""

REVISED_LEG_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM flight_records),
g AS (SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, COUNT(*) AS versions,
             MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
             arg_min_null(dep_delay, (loaded_at, CASE WHEN dep_delay IS NULL THEN 'inf'::DOUBLE
                                                 WHEN isnan(dep_delay) THEN '-inf'::DOUBLE ELSE -dep_delay END)) AS first_delay,
             arg_max_null(dep_delay, (loaded_at, CASE WHEN dep_delay IS NULL THEN '-inf'::DOUBLE
                                                 WHEN isnan(dep_delay) THEN 'inf'::DOUBLE ELSE dep_delay END)) AS last_delay
      FROM v GROUP BY ALL)
SELECT * FROM g WHERE versions >= 2
"""

VALIDATE_FLIGHT_RECORDS_SQL = """
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, dep_delay, distance, loaded_at,
  CASE WHEN isnan(dep_delay) THEN 'bad_delay'
       WHEN crs_dep_time IS NULL OR crs_dep_time < 1 OR crs_dep_time > 2400 OR crs_dep_time % 100 > 59 THEN 'bad_time'
       WHEN distance IS NULL OR isnan(distance) OR distance <= 0 THEN 'bad_distance'
       WHEN NOT COALESCE(regexp_full_match(origin, '[A-Z]{3}'), false)
         OR NOT COALESCE(regexp_full_match(dest, '[A-Z]{3}'), false) OR origin = dest THEN 'bad_airport'
       WHEN airline_code IS NULL OR airline_code = '' THEN 'bad_carrier'
       WHEN cancelled = 1.0 AND dep_delay IS NOT NULL THEN 'cancel_mismatch'
  END AS rule
FROM flight_records
"""

LATE_DELIVERY_REPORT_SQL = """
SELECT CAST(date_trunc('month', fl_date) AS DATE) AS month_start, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE loaded_at > CAST(last_day(fl_date) + INTERVAL 60 DAY AS TIMESTAMP)) AS late_records,
       COUNT(*) FILTER (WHERE loaded_at > CAST(last_day(fl_date) + INTERVAL 60 DAY AS TIMESTAMP)) / COUNT(*) AS late_share,
       MAX(loaded_at) AS last_loaded
FROM flight_records GROUP BY 1
"""

DUPLICATE_SCHEDULE_PUBLICATIONS_SQL = """
WITH g AS (SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, COUNT(*) AS publications,
                  arg_max(schedule_id, (published_at, schedule_id)) AS kept_id, list(schedule_id) AS ids
           FROM flight_schedule GROUP BY ALL)
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, publications, kept_id,
       list_sort(list_filter(ids, lambda x: x <> kept_id)) AS dropped_ids
FROM g WHERE publications >= 2
"""
