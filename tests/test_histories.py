"""Known delay history, complete features and delay chains."""

import pytest

from contrail.plans import histories as H
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (H.run_delay_propagation_by_tail, H.DELAY_PROPAGATION_BY_TAIL_SQL),
    (H.run_known_delay_history, H.KNOWN_DELAY_HISTORY_SQL),
    (H.run_drop_incomplete_features, H.DROP_INCOMPLETE_FEATURES_SQL)])
def test_matches_sql(spark, data_dir, folder, run, sql):
    assert assert_same(run(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}") > 0


def test_chain_ends_at_a_gap_and_passes_midnight(spark):
    # Legs made up for this test: the third starts elsewhere, so it begins no chain with the second.
    rows = [(1, "N1", "AAA", "BBB", "2023-01-01 22:00:00", 50.0, None), (2, "N1", "BBB", "CCC", "2023-01-02 00:10:00", 40.0, 35.0),
            (3, "N1", "DDD", "EEE", "2023-01-02 05:00:00", 30.0, 30.0), (4, None, "EEE", "FFF", "2023-01-02 07:00:00", 30.0, 30.0)]
    legs = spark.createDataFrame(rows, "leg_id long, tail_number string, origin string, dest string, sched_dep_utc string, "
                                       "arr_delay double, delay_due_late_aircraft double").selectExpr(
        "*", "0D AS cancelled").withColumn("sched_dep_utc", H.F.to_timestamp("sched_dep_utc"))
    found = H.delay_propagation_by_tail(legs).collect()
    assert [(r.first_leg_id, r.last_leg_id, r.legs, r.first_arr_delay, r.passed_on_minutes) for r in found] == [(1, 2, 2, 50.0, 35.0)]
