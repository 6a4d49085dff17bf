"""How the delay figures of past months changed while late and revised records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources import tables as T

RESTATED_MONTHLY_DELAYS_SQL = """
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS DATE) AS as_of_month
    FROM flight_records),
known AS (
    SELECT m.as_of_month, r.*, row_number() OVER (
        PARTITION BY m.as_of_month, fl_date, airline_code, fl_number, origin, dest, crs_dep_time
        ORDER BY loaded_at DESC, CASE WHEN dep_delay IS NULL THEN 1 WHEN isnan(dep_delay) THEN 0 ELSE 2 END DESC, dep_delay DESC) AS place
    FROM months m JOIN flight_records r ON r.loaded_at < m.as_of_month + INTERVAL 1 MONTH)
SELECT CAST(date_trunc('month', fl_date) AS DATE) AS flight_month, as_of_month, count(*) AS legs, avg(coalesce(dep_delay, 0)) AS avg_delay,
       count(*) FILTER (dep_delay >= 15) / count(*) AS delayed_share
FROM known WHERE place = 1 AND (dep_delay IS NULL OR NOT isnan(dep_delay)) GROUP BY ALL
"""


def restated_monthly_delays(records: DataFrame) -> DataFrame:
    """Delay figures of every flight month as they stood at the end of every calendar month.

    Each version of a leg adds its delay in the month it arrives and takes it back in
    the month of the next version, so that running totals over a few thousand
    pairs of months give all figures.  Records without a load time were never known.
    """
    d = F.col("dep_delay")
    kind = F.when(d.isNull(), 1).when(F.isnan(d), 0).otherwise(2)
    month = F.trunc("loaded_at", "month").alias("as_of_month")
    version = F.max(F.struct("loaded_at", kind.alias("kind"), F.coalesce(d, F.lit(0.0)).alias("d"))).alias("version")
    versions = records.where("loaded_at IS NOT NULL").groupBy(*T.LEG_KEY, month).agg(version)
    replaced = F.lead("as_of_month").over(Window.partitionBy(*T.LEG_KEY).orderBy("as_of_month"))
    changes = (versions.withColumn("replaced", replaced).where("version.kind > 0")
               .select(F.trunc("fl_date", "month").alias("flight_month"), "version.d", F.explode(F.array(
                   F.struct("as_of_month", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("as_of_month"), F.lit(-1).alias("sign")))).alias("change"))
               .where("change.as_of_month IS NOT NULL").groupBy("flight_month", "change.as_of_month").agg(
                   F.sum("change.sign").alias("legs"), F.sum(F.col("change.sign") * F.col("d")).alias("total"),
                   F.sum(F.when(F.col("d") >= 15, F.col("change.sign")).otherwise(0)).alias("delayed")))
    # Months without a delivery have figures too.
    first, last = records.agg(F.trunc(F.min("loaded_at"), "month"), F.trunc(F.max("loaded_at"), "month")).first()
    quiet = records.where(F.lit(first is not None)).select(F.trunc("fl_date", "month").alias("flight_month")).distinct().select(
        "flight_month", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"),
        F.lit(0).alias("legs"), F.lit(0.0).alias("total"), F.lit(0).alias("delayed"))
    so_far = Window.partitionBy("flight_month").orderBy("as_of_month")
    figures = ["legs", "total", "delayed"]
    return (changes.unionByName(quiet).groupBy("flight_month", "as_of_month").agg(*(F.sum(c).alias(c) for c in figures))
            .select("flight_month", "as_of_month", *(F.sum(c).over(so_far).alias(c) for c in figures)).where("legs > 0")
            .select("flight_month", "as_of_month", "legs", (F.col("total") / F.col("legs")).alias("avg_delay"),
                    (F.col("delayed") / F.col("legs")).alias("delayed_share")))


def run_restated_monthly_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return restated_monthly_delays(T.flight_records(spark, base_dir))
