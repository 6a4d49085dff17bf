"""Approximate delay summaries over the flight records (see ``contrail.operators.sketches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import sketches as K
from contrail.sources import tables as T


def run_approx_delay_quantiles_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.delay_quantiles(T.flight_records(spark, base_dir), ["airline_code"])


def run_approx_distinct_routes_per_origin(spark, base_dir):
    return K.distinct_destinations(T.flight_records(spark, base_dir))


def run_approx_median_delay_by_route(spark, base_dir):
    return K.median_delay_by_route(T.flight_records(spark, base_dir))


def run_approx_top_routes_by_flights(spark, base_dir):
    return K.busiest_routes(T.flight_records(spark, base_dir))


APPROX_DISTINCT_ROUTES_PER_ORIGIN_SQL = """
SELECT origin, COUNT(*) AS flights, COUNT(DISTINCT COALESCE(dest, chr(0))) AS destinations
FROM flight_records GROUP BY origin
"""

APPROX_TOP_ROUTES_BY_FLIGHTS_SQL = """
SELECT origin, dest, COUNT(*) AS flights FROM flight_records GROUP BY 1, 2
ORDER BY flights DESC, origin, dest LIMIT 20
"""
