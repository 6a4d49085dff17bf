"""Model-free baselines: the route's historical mean delay as a score.

These give the floor a trained model has to beat: the area under the ROC
curve of the route mean as a score, and the rule 'predict delayed when the
route's mean delay is at least 15 minutes' with the project's metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.delays import with_delay_minutes
from contrail.operators import metrics as M
from contrail.sources import tables as T


def route_outcomes(records: DataFrame) -> DataFrame:
    """Per directed route: ``score``, its mean delay, and its ``late`` and ``on_time`` flights.

    A route's flights all have the same score, so these few rows stand for all
    flights, and no flight is joined with its route.
    """
    late = F.count_if(F.col("d") >= 15)
    return with_delay_minutes(records).groupBy("origin", "dest").agg(
        F.avg("d").alias("score"), late.alias("late"), (F.count(F.lit(1)) - late).alias("on_time"))


def route_history_auc(records: DataFrame) -> DataFrame:
    """One row: auc of the route mean as a score, positives and negatives."""
    return M.auc_from_counts(route_outcomes(records).groupBy(F.col("score").alias("s")).agg(
        F.sum("late").alias("pos"), F.sum("on_time").alias("neg")))


ROUTE_HISTORY_AUC_SQL = """
WITH r AS (SELECT origin, dest, COALESCE(dep_delay, 0.0) AS d FROM flight_records
           WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
s AS (SELECT AVG(d) OVER (PARTITION BY origin, dest) AS score, CASE WHEN d >= 15 THEN 1 ELSE 0 END AS y FROM r),
g AS (SELECT score, SUM(y) AS pos, SUM(1 - y) AS neg FROM s GROUP BY score),
c AS (SELECT *, SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g),
t AS (SELECT SUM(pos) AS p, SUM(neg) AS n, SUM(pos * (COALESCE(below, 0) + 0.5 * neg)) AS w FROM c)
SELECT CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END AS auc, CAST(p AS BIGINT) AS positives,
       CAST(n AS BIGINT) AS negatives FROM t
"""


def rule_confusion_matrix(records: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Flights per label and prediction of the rule, for the pairs that occur."""
    predicted = F.when(F.col("score") >= threshold, 1.0).otherwise(0.0).alias("prediction")
    counts = route_outcomes(records).select(predicted, F.explode(F.array(
        F.struct(F.lit(0.0).cast("float").alias("delayed"), F.col("on_time").alias("n")),
        F.struct(F.lit(1.0).cast("float").alias("delayed"), F.col("late").alias("n")))).alias("part"))
    return (counts.groupBy("part.delayed", "prediction").agg(F.sum("part.n").alias("count")).where("count > 0")
            .orderBy("delayed", "prediction"))


def rule_classification_metrics(records: DataFrame, threshold: float = 15.0) -> DataFrame:
    yes = F.col("score") >= threshold
    total = lambda n, when: F.coalesce(F.sum(F.when(when, F.col(n))), F.lit(0))
    return M.metrics_from_cells(route_outcomes(records).agg(
        total("on_time", ~yes).alias("tn"), total("on_time", yes).alias("fp"),
        total("late", ~yes).alias("fn"), total("late", yes).alias("tp")))


RULE_CONFUSION_MATRIX_SQL = """
WITH r AS (SELECT origin, dest, COALESCE(dep_delay, 0.0) AS d FROM flight_records
           WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
s AS (SELECT CAST(CASE WHEN d >= 15 THEN 1 ELSE 0 END AS FLOAT) AS delayed,
             CASE WHEN AVG(d) OVER (PARTITION BY origin, dest) >= 15 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM r)
SELECT delayed, prediction, COUNT(*) AS count FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""

RULE_CLASSIFICATION_METRICS_SQL = """
WITH r AS (SELECT origin, dest, COALESCE(dep_delay, 0.0) AS d FROM flight_records
           WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
s AS (SELECT CASE WHEN d >= 15 THEN 1 ELSE 0 END AS y,
             CASE WHEN AVG(d) OVER (PARTITION BY origin, dest) >= 15 THEN 1 ELSE 0 END AS p FROM r),
c AS (SELECT COUNT(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn, COUNT(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
             COUNT(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, COUNT(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp FROM s),
m AS (SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
                CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
                CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1 FROM c)
SELECT CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) ELSE 0.0 END AS accuracy,
       p0 AS precision, r0 AS recall,
       CASE WHEN tn + fp + fn + tp > 0 THEN
         ((tn + fp) * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END
          + (tp + fn) * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END) / (tn + fp + fn + tp)
       ELSE 0.0 END AS f1
FROM m
"""


def run_route_history_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_history_auc(T.flight_records(spark, base_dir))


def run_rule_confusion_matrix(spark, base_dir):
    return rule_confusion_matrix(T.flight_records(spark, base_dir))


def run_rule_classification_metrics(spark, base_dir):
    return rule_classification_metrics(T.flight_records(spark, base_dir))
