"""Restated months, rebooking and inbound delays, against plain SQL and small cases made up for the tests."""

import os
from datetime import datetime

import pytest

from contrail.plans import aircraft as A
from contrail.plans import restatements as RS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert assert_same(RS.run_restated_monthly_delays(spark, base), RS.RESTATED_MONTHLY_DELAYS_SQL, base)
    assert assert_same(A.run_rebooking_after_cancellation(spark, base), A.REBOOKING_AFTER_CANCELLATION_SQL, base)


def test_inbound_leg(spark):
    at = [datetime(2023, 1, 1, h) for h in range(12)]
    rows = [(1, "T", "AAA", "BBB", at[0], at[1], 30.0, 0.0), (2, "T", "BBB", "CCC", at[2], at[3], 5.0, 0.0),
            (3, "T", "CCC", "DDD", at[4], at[5], None, 1.0), (4, "T", "CCC", "AAA", at[6], at[7], 9.0, 0.0),
            (5, "T", "BBB", "AAA", at[8], at[9], 1.0, 0.0), (6, None, "AAA", "BBB", at[9], at[10], 1.0, 0.0), (7, "", "BBB", "A", at[10], at[11], 1.0, None)]
    legs = spark.createDataFrame(rows, "leg_id long, tail_number string, origin string, dest string, sched_dep_utc timestamp, "
                                       "sched_arr_utc timestamp, arr_delay double, cancelled double")
    got = {r.leg_id: r.inbound and r.inbound.arr_delay for r in A.with_inbound_leg(legs).collect()}
    assert got == {1: None, 2: 30.0, 4: 5.0, 5: None, 6: None, 7: None}


def test_inbound_delay_improves_the_prediction(spark, data_dir):
    schedule, inbound = A.run_inbound_delay_model(spark, os.path.join(data_dir, "sf0.1")).collect()
    assert (schedule.model, inbound.model) == ("schedule", "inbound")
    assert inbound.auc > schedule.auc + 0.02 and 0.5 < schedule.auc
    assert (schedule.n_train, schedule.n_test) == (inbound.n_train, inbound.n_test)


def test_one_class_gives_no_metrics(spark, data_dir):
    legs = A._legs(spark, os.path.join(data_dir, "sf0.01")).where("dep_delay < 15")
    assert {r.auc for r in A.inbound_delay_model(legs).collect()} == {None}
