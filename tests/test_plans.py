"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

import os
import re

import pytest
from contrail.plans import features as FT
from contrail.plans import reports as RP
from contrail.plans import splits as SP
from contrail.sources import tables as T


@pytest.fixture()
def small_broadcasts(spark):
    """A broadcast limit that only tables of few rows stay under."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(RP.run_most_delayed_routes(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<origin:string,dest:string,dep_delay:double>" in plan


def test_feature_joins_to_capped_tables_are_broadcast(spark, data_dir):
    plan = _plan(FT.build_flight_features(T.flight_records(spark, os.path.join(data_dir, "sf0.01"))))
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 6


def test_flights_stay_in_place_when_history_is_attached(spark, data_dir, small_broadcasts):
    """The origins' table is under the limit; the routes' table is too, once the limit exceeds its stored 250 KB."""
    records = T.flight_records(spark, os.path.join(data_dir, "sf0.1"))
    assert not re.search(r"hashpartitioning\(origin#\d+, \d", _plan(FT.build_flight_features(records)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500KB")
    assert "SortMergeJoin" not in _plan(FT.build_flight_features(records))
