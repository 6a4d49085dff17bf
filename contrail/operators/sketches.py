"""Approximate summaries: quantiles, distinct counts and heavy routes.

Quantiles use Spark's mergeable percentile sketch, so each task summarises
its rows and only the sketches are shuffled; a hub carrier with a large share
of the flights costs no more than any other group.  Distinct destinations and
the busiest routes go through the (origin, dest) route table, which is small
next to the flights: counting it exactly costs the same single partial
aggregation a sketch would, and its result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy of the percentile sketch: rank error about 1 / ACCURACY of the group.
ACCURACY = 10000


def delay_quantiles(records: DataFrame, keys: list[str], quantiles=(0.5, 0.9, 0.99),
                    names=("p50", "p90", "p99"), accuracy: int = ACCURACY) -> DataFrame:
    """Approximate departure delay quantiles per group; null and NaN delays left out."""
    d = F.col("dep_delay")
    rows = records.filter(d.isNotNull() & ~F.isnan(d))
    q = F.percentile_approx("dep_delay", list(quantiles), accuracy)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), q.alias("__q"))
    return agg.select(*keys, "flights", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def distinct_destinations(records: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Flights and distinct destinations per origin.

    ``exact`` counts through the route table; ``sketch`` uses a HyperLogLog
    sketch per origin with relative error ``rsd``.
    """
    if method == "sketch":
        return records.groupBy("origin").agg(
            F.count(F.lit(1)).alias("flights"),
            F.approx_count_distinct(F.coalesce(F.col("dest"), F.lit("\u0000")), rsd).alias("destinations"))
    routes = records.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    return routes.groupBy("origin").agg(F.sum("n").alias("flights"),
                                        F.count(F.lit(1)).alias("destinations"))


def median_delay_by_route(records: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median departure delay per directed route."""
    return delay_quantiles(records, ["origin", "dest"], (0.5,), ("median_delay",), accuracy)


def busiest_routes(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` directed routes with the most flights, in one aggregation pass.

    Ties at the cut are broken by origin, then destination.
    """
    return (records.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
            .orderBy(F.desc("flights"), "origin", "dest").limit(n))
