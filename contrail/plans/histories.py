"""Delays followed through time: what was known on a day, and how late aircraft pass delay on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.delays import with_delay_minutes
from contrail.operators import stats as S
from contrail.operators.cleaning import drop_incomplete
from contrail.session import stable
from contrail.sources import tables as T

DELAY_PROPAGATION_BY_TAIL_SQL = """
WITH legs AS (
    SELECT *, lag(dest) OVER w = origin AND delay_due_late_aircraft > 0 AND NOT isnan(delay_due_late_aircraft) AS follows
    FROM aircraft_legs WHERE cancelled IS DISTINCT FROM 1 AND tail_number <> ''
    WINDOW w AS (PARTITION BY tail_number ORDER BY sched_dep_utc, leg_id)),
chains AS (
    SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY tail_number ORDER BY sched_dep_utc, leg_id) AS chain
    FROM legs)
SELECT arg_min(leg_id, (sched_dep_utc, leg_id)) AS first_leg_id, arg_max(leg_id, (sched_dep_utc, leg_id)) AS last_leg_id,
       tail_number, arg_min(origin, (sched_dep_utc, leg_id)) AS origin, min(sched_dep_utc) AS started_at, count(*) AS legs,
       min(arr_delay) FILTER (follows IS NOT TRUE) AS first_arr_delay,
       sum(delay_due_late_aircraft) FILTER (follows) AS passed_on_minutes
FROM chains GROUP BY tail_number, chain HAVING count(*) > 1
"""

KNOWN_DELAY_HISTORY_SQL = """
WITH usable AS (SELECT *, coalesce(dep_delay, 0) AS d FROM flight_records WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
asked AS (SELECT DISTINCT fl_date, origin, dest FROM usable),
loads AS (SELECT origin, dest, CAST(loaded_at AS DATE) AS day, count(*) AS n, sum(d) AS total FROM usable GROUP BY ALL)
SELECT a.fl_date, a.origin, a.dest, CAST(coalesce(sum(n), 0) AS BIGINT) AS origin_flights,
       coalesce(sum(total) / sum(n), 0) AS hist_origin_delay,
       CAST(coalesce(sum(n) FILTER (l.dest = a.dest), 0) AS BIGINT) AS route_flights,
       coalesce(sum(total) FILTER (l.dest = a.dest) / sum(n) FILTER (l.dest = a.dest), 0) AS hist_route_delay
FROM asked a LEFT JOIN loads l ON l.origin = a.origin AND l.day < a.fl_date
GROUP BY a.fl_date, a.origin, a.dest
"""

DROP_INCOMPLETE_FEATURES_SQL = """
WITH usable AS (
    SELECT *, coalesce(dep_delay, 0) AS d FROM flight_records WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
means AS (SELECT *, avg(d) OVER (PARTITION BY origin) AS o, avg(d) OVER (PARTITION BY origin, dest) AS r FROM usable)
SELECT fl_date, coalesce(airline_code, '') AS airline, origin, dest, CAST(coalesce(crs_dep_time, 0) AS DOUBLE) AS crs_dep_time,
       coalesce(distance, 0) AS distance, o AS hist_origin_delay, r AS hist_route_delay, CAST(d >= 15 AS INT) AS delayed
FROM means WHERE (distance IS NULL OR NOT isnan(distance)) AND NOT isnan(o) AND NOT isnan(r)
"""


def delay_propagation_by_tail(legs: DataFrame) -> DataFrame:
    """Chains of two or more legs of one aircraft in which each leg was late because of the one before.

    An aircraft flies a few legs a day, so its legs are ordered in one task.
    Cancelled legs and legs without a tail number take no part.
    """
    flown = legs.where("NOT cancelled <=> 1.0D AND tail_number <> ''")
    order = Window.partitionBy("tail_number").orderBy("sched_dep_utc", "leg_id")
    late = F.col("delay_due_late_aircraft")
    follows = F.coalesce((F.lag("dest").over(order) == F.col("origin")) & (late > 0) & ~F.isnan(late), F.lit(False))
    chained = flown.withColumn("follows", follows).withColumn("chain", F.sum((~F.col("follows")).cast("long")).over(order))
    place = F.struct("sched_dep_utc", "leg_id")
    first = F.min(F.struct("sched_dep_utc", "leg_id", "origin", "arr_delay"))
    return (chained.groupBy("tail_number", "chain")
            .agg(first.alias("first"), F.max(place).alias("last"), F.count("*").alias("legs"),
                 F.sum(F.when(F.col("follows"), late)).alias("passed_on_minutes")).where("legs > 1")
            .select(F.col("first.leg_id").alias("first_leg_id"), F.col("last.leg_id").alias("last_leg_id"), "tail_number",
                    "first.origin", F.col("first.sched_dep_utc").alias("started_at"), "legs",
                    F.col("first.arr_delay").alias("first_arr_delay"), "passed_on_minutes"))


def _known(changes: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Flights and mean delay per key, as known on each day that has a change or a flight."""
    daily = changes.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    flights = F.sum("n").over(so_far)
    mean: Column = F.when(flights > 0, F.sum("total").over(so_far) / flights).otherwise(0.0)
    return daily.select(*keys, "day", flights.alias(f"{prefix}_flights"), mean.alias(f"hist_{prefix}_delay"))


def known_delay_history(records: DataFrame) -> DataFrame:
    """Delay history of every day's origins and routes, from the records loaded before that day.

    Records are summed by route and day first, so running totals pass over
    days and not over flights, even at the busiest airport.
    """
    rows = with_delay_minutes(records)
    asked = rows.select(F.col("fl_date").alias("day"), "origin", "dest").distinct()
    loads = rows.where("loaded_at IS NOT NULL").groupBy(
        F.date_add(F.to_date("loaded_at"), 1).alias("day"), "origin", "dest").agg(F.count("*").alias("n"), F.sum("d").alias("total"))
    changes = stable(loads.unionByName(asked.withColumns({"n": F.lit(0).cast("long"), "total": F.lit(0.0)})))
    by_route = _known(changes, ["origin", "dest"], "route")
    by_origin = _known(changes, ["origin"], "origin")
    return (asked.join(by_route, ["day", "origin", "dest"]).join(by_origin, ["day", "origin"])
            .select(F.col("day").alias("fl_date"), "origin", "dest", "origin_flights", "hist_origin_delay",
                    "route_flights", "hist_route_delay"))


def complete_features(records: DataFrame) -> DataFrame:
    """Flights whose model inputs are all usable numbers; one NaN would stop the training.

    Null text reads as empty and null numbers as 0.  Flights that go for
    another reason than their delay still count in the history means.
    """
    rows = with_delay_minutes(records)
    totals = stable(S.route_totals(rows))
    inputs = S.attach_history(rows.select(
        "fl_date", F.coalesce("airline_code", F.lit("")).alias("airline"), "origin", "dest",
        F.coalesce("crs_dep_time", F.lit(0)).cast("double").alias("crs_dep_time"),
        F.coalesce("distance", F.lit(0.0)).alias("distance"), (F.col("d") >= 15).cast("int").alias("delayed")),
        stable(S.origin_history(totals)), S.route_history(totals))
    numbers = ["crs_dep_time", "distance", "hist_origin_delay", "hist_route_delay"]
    return drop_incomplete(inputs, numbers).select("fl_date", "airline", "origin", "dest", *numbers, "delayed")


def run_delay_propagation_by_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = T.read_table(spark, base_dir, "aircraft_legs")
    return delay_propagation_by_tail(T.as_timestamps(legs, ["sched_dep_utc", "sched_arr_utc"]))


def run_known_delay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return known_delay_history(T.flight_records(spark, base_dir))


def run_drop_incomplete_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_features(T.flight_records(spark, base_dir))
