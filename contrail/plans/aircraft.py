"""What one leg means for another: aircraft that arrive late, and passengers who take the next flight."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import sampling as SM
from contrail.plans import models as MD
from contrail.session import stable
from contrail.sources import tables as T

REBOOKING_AFTER_CANCELLATION_SQL = """
SELECT c.leg_id, c.airline_code, c.origin, c.dest, n.leg_id AS next_leg_id,
       date_diff('microsecond', c.sched_dep_utc, n.sched_dep_utc) / 6e7 AS wait_minutes,
       CASE WHEN NOT isnan(n.arr_delay) THEN date_diff('microsecond', c.sched_arr_utc, n.sched_arr_utc) / 6e7 + n.arr_delay END AS late_minutes
FROM aircraft_legs c LEFT JOIN LATERAL (
    SELECT * FROM aircraft_legs f WHERE f.cancelled <> 1 AND f.origin = c.origin AND f.dest = c.dest AND f.sched_dep_utc > c.sched_dep_utc
    ORDER BY f.sched_dep_utc, f.leg_id LIMIT 1) n ON true
WHERE c.cancelled = 1
"""

INBOUND_MODEL_SCHEMA = ("model string, n_train long, n_test long, auc double, accuracy double, precision double, "
                        "recall double, f1 double")
SCHEDULE_INPUTS = ["departure_hour", "departure_weekday", "duration"]
INBOUND_INPUTS = ["has_inbound", "inbound_delay", "turnaround", "expected_delay"]


def _minutes(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000


def rebooking_after_cancellation(legs: DataFrame) -> DataFrame:
    """For every cancelled leg the next flight on its route, the wait for it and how late it brings the passengers.

    Routes are searched month by month, so that a task sorts one month of one
    route; where a month has no later flight, the first one of the following months is taken.
    """
    route, month = ["origin", "dest"], F.trunc("sched_dep_utc", "month").alias("month")
    at = F.unix_micros("sched_dep_utc")
    flight = F.when(F.coalesce(F.col("cancelled"), F.lit(0.0)) != 1, F.struct(
        at.alias("at"), "leg_id", "sched_dep_utc", "sched_arr_utc", "arr_delay"))
    placed = legs.select("leg_id", "airline_code", *route, "cancelled", "sched_dep_utc", "sched_arr_utc", month, at.alias("at"), flight.alias("flight"))
    # In falling order the rows before a leg are those that depart after it.
    later = Window.partitionBy(*route, "month").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy(*route).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(*route, "month").agg(F.min("flight").alias("first")).select(
        *route, "month", F.min("first").over(following).alias("following"))
    found = (placed.withColumn("next", F.min("flight").over(later)).where("cancelled = 1").join(firsts, [*route, "month"], "left")
             .withColumn("next", F.coalesce("next", "following")))
    delay = F.when(~F.isnan("next.arr_delay"), F.col("next.arr_delay"))
    return found.select("leg_id", "airline_code", *route, F.col("next.leg_id").alias("next_leg_id"),
                        _minutes(F.col("next.sched_dep_utc"), F.col("sched_dep_utc")).alias("wait_minutes"),
                        (_minutes(F.col("next.sched_arr_utc"), F.col("sched_arr_utc")) + delay).alias("late_minutes"))


def with_inbound_leg(legs: DataFrame) -> DataFrame:
    """Uncancelled legs with ``inbound``: scheduled arrival and arrival delay of the leg that brought the aircraft, or null.

    Legs without a tail number have none, and are not sorted.
    """
    flown = legs.where("NOT cancelled <=> 1.0D")
    order = Window.partitionBy("tail_number").orderBy("sched_dep_utc", "leg_id")
    before = F.lag(F.struct("dest", "sched_arr_utc", "arr_delay")).over(order)
    known = flown.where("tail_number <> ''").withColumn("inbound", before)
    known = known.withColumn("inbound", F.when(F.col("inbound.dest") == F.col("origin"), F.col("inbound")))
    return known.unionByName(flown.where("coalesce(tail_number, '') = ''"), allowMissingColumns=True)


def leg_inputs(legs: DataFrame) -> DataFrame:
    """Model inputs of the legs whose departure delay is known: from the schedule, and from the inbound leg."""
    delay = F.coalesce(F.nanvl("inbound.arr_delay", F.lit(0.0)), F.lit(0.0))
    turnaround = F.least(_minutes(F.col("sched_dep_utc"), F.col("inbound.sched_arr_utc")), F.lit(1440.0))
    has = F.col("inbound").isNotNull()
    return with_inbound_leg(legs).where("dep_delay IS NOT NULL AND NOT isnan(dep_delay)").select(
        "leg_id", F.coalesce("airline_code", F.lit("")).alias("airline"), "origin", "dest", F.hour("sched_dep_utc").alias("departure_hour"),
        F.weekday("sched_dep_utc").alias("departure_weekday"), _minutes(F.col("sched_arr_utc"), F.col("sched_dep_utc")).alias("duration"),
        has.cast("double").alias("has_inbound"), delay.alias("inbound_delay"), F.coalesce(turnaround, F.lit(0.0)).alias("turnaround"),
        F.when(has, F.greatest(delay - turnaround, F.lit(0.0))).otherwise(0.0).alias("expected_delay"),
        (F.col("dep_delay") >= 15).cast("double").alias(MD.LABEL))


def inbound_delay_model(legs: DataFrame, setting: dict | None = None) -> DataFrame:
    """Holdout metrics of two models of late departures: one knows the schedule, one also how late the aircraft arrives.

    Both are logistic regressions of one setting on the same split.  Metrics are null where either side has one class only.
    """
    rows = stable(SM.hash_split(leg_inputs(legs), (0.7, 0.3), MD.SEED, key=["leg_id"]))
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    counts = [SM.class_counts(side, MD.LABEL) for side in (train, test)]
    results = []
    balanced = stable(SM.balance_classes(train, MD.LABEL, MD.SEED, key=["leg_id"])) if min(map(min, counts)) else None
    words = ["airline", "origin", "dest", "departure_hour"]
    for name, inputs in (("schedule", SCHEDULE_INPUTS), ("inbound", SCHEDULE_INPUTS + INBOUND_INPUTS)):
        metrics = {}
        if balanced is not None:
            encoders = [StringIndexer(inputCols=words, outputCols=[f"{c}_idx" for c in words], handleInvalid="keep"),
                        OneHotEncoder(inputCols=[f"{c}_idx" for c in words], outputCols=[f"{c}_slots" for c in words], dropLast=True),
                        VectorAssembler(inputCols=[*(f"{c}_slots" for c in words), *inputs], outputCol="features")]
            encoding = Pipeline(stages=encoders).fit(balanced)
            model = MD.estimator("logistic", setting or MD.SCORING_SETTING).fit(encoding.transform(balanced))
            metrics = MD.evaluate(model, encoding.transform(test))
        results.append((name, *map(sum, counts), *(metrics.get(m) for m in MD.METRIC_COLUMNS)))
    return legs.sparkSession.createDataFrame(results, INBOUND_MODEL_SCHEMA)


def _legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.as_timestamps(T.read_table(spark, base_dir, "aircraft_legs"), ["sched_dep_utc", "sched_arr_utc"])


def run_rebooking_after_cancellation(spark: SparkSession, base_dir: str) -> DataFrame:
    return rebooking_after_cancellation(_legs(spark, base_dir))


def run_inbound_delay_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return inbound_delay_model(_legs(spark, base_dir))
