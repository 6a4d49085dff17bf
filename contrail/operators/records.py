"""Maintenance of delivered flight records: repeats, revisions, validation.

Flight records arrive in deliveries.  A delivery may repeat rows exactly, and
a leg (date, carrier, flight number, airports, scheduled departure) may be
delivered again later with changed values.  These operators reduce the
deliveries per leg with partial aggregates (``min_by`` / ``max_by``) or keep each
task's newest version only, so a leg delivered many times is combined map-side
and no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.tables import LEG_KEY

_NEG_INF = float("-inf")
_POS_INF = float("inf")


def dedupe(records: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct record, all columns kept, with its number of copies.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias(count_col))


def delay_rank(delay: str | Column = "dep_delay") -> Column:
    """Order key for 'greatest delay wins': nulls and NaN rank lowest."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return F.when(d.isNull() | F.isnan(d), F.lit(_NEG_INF)).otherwise(d)


def latest_versions(records: DataFrame, key: list[str] | None = None,
                    order: str = "loaded_at", delay: str = "dep_delay") -> DataFrame:
    """For each leg, the record with the greatest ``loaded_at``; among records
    sharing it, the greatest delay (nulls and NaN lowest).  Exact repeats
    collapse to one row; remaining ties resolve on the whole row, so the
    result never depends on arrival order.

    Applying it to the union of a table and a new delivery gives the merged
    table, which makes the merge idempotent and order-free.
    """
    key = key or LEG_KEY
    rest = [F.desc(c) for c in records.columns if c not in key]
    newest = Window.partitionBy(*key).orderBy(F.desc(order), delay_rank(delay).desc(), *rest)
    # Spark keeps each leg's first row only before the shuffle too.
    return records.withColumn("__version", F.row_number().over(newest)).where("__version = 1").drop("__version")


def revised_legs(records: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Legs delivered in two or more distinct versions, with how the delay moved.

    A version is a distinct full row.  first/last are the versions loaded
    first and last; a tie on ``loaded_at`` takes the greatest delay.
    """
    key = key or LEG_KEY
    # distinct() combines exact copies map-side before its shuffle, so a row
    # delivered a huge number of times costs no more than one copy.
    versions = records.distinct()
    d = F.col("dep_delay")
    # min_by on (loaded_at, -delay) picks the earliest load, greatest delay.
    neg = F.when(d.isNull(), F.lit(_POS_INF)).when(F.isnan(d), F.lit(_NEG_INF)).otherwise(-d)
    pos = F.when(d.isNull(), F.lit(_NEG_INF)).when(F.isnan(d), F.lit(_POS_INF)).otherwise(d)
    out = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.min_by(d, F.struct(F.col("loaded_at"), neg)).alias("first_delay"),
        F.max_by(d, F.struct(F.col("loaded_at"), pos)).alias("last_delay"))
    return out.filter(F.col("versions") >= 2).select(
        *key, "versions", "first_loaded", "last_loaded", "first_delay", "last_delay")


#: Domain rules, in the order they are checked; the first failure names the row.
VALIDATION_RULES = ["bad_delay", "bad_time", "bad_distance", "bad_airport", "bad_carrier",
                    "cancel_mismatch"]


def first_failed_rule(df: DataFrame) -> Column:
    """Name of the first rule a record fails, null for a valid record."""
    t, dist = F.col("crs_dep_time"), F.col("distance")
    airport_ok = lambda c: F.coalesce(F.col(c).rlike(r"\A[A-Z]{3}\z"), F.lit(False))
    checks = [
        ("bad_delay", F.isnan("dep_delay")),
        ("bad_time", t.isNull() | (t < 1) | (t > 2400) | (t % 100 > 59)),
        ("bad_distance", dist.isNull() | F.isnan(dist) | (dist <= 0)),
        ("bad_airport", ~airport_ok("origin") | ~airport_ok("dest") | (F.col("origin") == F.col("dest"))),
        ("bad_carrier", F.col("airline_code").isNull() | (F.col("airline_code") == "")),
        ("cancel_mismatch", (F.col("cancelled") == 1.0) & F.col("dep_delay").isNotNull()),
    ]
    expr = None
    for name, cond in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def validate(records: DataFrame, out: str = "rule") -> DataFrame:
    """Every record with the first rule it fails (null when valid)."""
    return records.withColumn(out, first_failed_rule(records))


def late_deliveries(records: DataFrame, grace_days: int = 60) -> DataFrame:
    """Per flight month: records, records loaded more than ``grace_days`` after
    the month's last day, their share and the latest load time."""
    deadline = F.date_add(F.last_day("fl_date"), grace_days).cast("timestamp_ntz")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    return (records.withColumn("month_start", F.trunc("fl_date", "month"))
            .groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(loaded > deadline).alias("late_records"),
                 F.max("loaded_at").alias("last_loaded"))
            .select("month_start", "records", "late_records",
                    (F.col("late_records") / F.col("records")).alias("late_share"), "last_loaded"))


SCHEDULE_LEG_KEY = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time"]


def duplicate_publications(schedule: DataFrame) -> DataFrame:
    """Legs published two or more times: the id kept (latest publication,
    then greatest id) and the other ids in ascending order.

    Counts and the kept id are partial aggregates; the id list is the
    result itself, one entry per publication of the leg.
    """
    grouped = schedule.groupBy(*SCHEDULE_LEG_KEY).agg(
        F.count(F.lit(1)).alias("publications"),
        F.max_by("schedule_id", F.struct("published_at", "schedule_id")).alias("kept_id"),
        F.collect_list("schedule_id").alias("__ids"))
    return (grouped.filter(F.col("publications") >= 2)
            .withColumn("dropped_ids", F.array_sort(F.array_remove("__ids", F.col("kept_id"))))
            .drop("__ids"))
