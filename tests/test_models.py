import os
import time

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contrail.operators import sampling as SM
from contrail.plans import features as FT
from contrail.plans import models as MD
from contrail.sources import tables as T


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return T.flight_records(spark, os.path.join(data_dir, "sf0.01"))


def test_prepared_rows_are_balanced_and_scored(spark, records):
    prepared = MD.prepare(records)
    c0, c1 = SM.class_counts(prepared.train, "delayed")
    assert abs(c0 - c1) <= 0.02 * max(c0, c1)
    assert prepared.n_scored == prepared.test.count() > 0
    assert prepared.train.first()["features"].size == 19
    results = MD.fit_grid(prepared, "logistic", {"reg_param": [0.01], "elastic_net_param": [0.0]})
    (r,) = results
    for m in ("auc", "accuracy", "precision", "recall", "f1"):
        assert 0.0 <= r[m] <= 1.0
    assert r["auc"] > 0.5


def test_train_only_history_keeps_test_delays_out(spark, records):
    """Changing every test delay changes no feature of any row, only test labels."""
    cols = ["fl_date", "airline", "origin", "dest", "hist_origin_delay", "hist_route_delay",
            "origin_congestion", "dest_congestion", "split", "row_key"]
    before = MD._split_features(records, "train", 42)
    test_keys = before.filter(F.col("split") == "test").select("row_key").distinct()
    key = F.xxhash64(*[F.col(c) for c in T.LEG_KEY + ["loaded_at"]])
    # Train rows stay as they are; every test row is 100 minutes later.
    train_part = records.withColumn("row_key", key).join(test_keys, "row_key", "left_anti").drop("row_key")
    test_part = records.withColumn("row_key", key).join(test_keys, "row_key", "left_semi").drop("row_key")
    changed = train_part.unionByName(test_part.withColumn("dep_delay", F.col("dep_delay") + 100.0))
    after = MD._split_features(changed, "train", 42)
    assert test_part.count() > 0
    assert before.select(*cols).exceptAll(after.select(*cols)).count() == 0
    assert after.select(*cols).exceptAll(before.select(*cols)).count() == 0


def test_boosting_runs_of_one_depth_share_their_trees(spark, records, monkeypatch):
    """Each setting gets the metrics of a fit of its own, from one fit per depth."""
    prepared = MD.prepare(records)
    alone = [MD.fit_settings(prepared, [("gbt", {"max_iter": n, "max_depth": 2})])[0] for n in (2, 5)]
    fits, estimator = [], MD.estimator
    monkeypatch.setattr(MD, "estimator", lambda *args: fits.append(args) or estimator(*args))
    assert MD.fit_grid(prepared, "gbt", {"max_iter": [2, 5], "max_depth": [2]}) == alone
    assert len(fits) == 1


def test_forests_of_one_size_share_their_levels(spark, records, monkeypatch):
    """Each setting gets the trees and metrics of a fit of its own, from one fit per number of trees."""
    prepared = MD.prepare(records)
    shallow, deep = (MD.estimator("random_forest", {"num_trees": 8, "max_depth": n}, 400).fit(prepared.train) for n in (4, 8))
    assert MD.first_levels(deep, 4).toDebugString.split("\n")[1:] == shallow.toDebugString.split("\n")[1:]
    alone = [MD.evaluate(model, prepared.test) for model in (shallow, deep)]
    fits, estimator = [], MD.estimator
    monkeypatch.setattr(MD, "estimator", lambda *args: fits.append(args) or estimator(args[0], args[1], 400))
    shared = MD.fit_grid(prepared, "random_forest", {"num_trees": [8], "max_depth": [4, 8]})
    assert [{k: r[k] for k in one} for r, one in zip(shared, alone)] == alone
    assert len(fits) == 1


def test_forest_is_the_same_whether_nodes_are_kept(spark, records):
    train = MD.prepare(records).train
    forest = MD.estimator("random_forest", {"num_trees": 3, "max_depth": 6}, 400)
    assert forest.getCacheNodeIds()
    assert forest.fit(train).toDebugString.split("\n")[1:] == forest.setCacheNodeIds(False).fit(train).toDebugString.split("\n")[1:]


# Grid results built here are made up for the test.
def test_results_rank_by_auc(spark):
    rows = [{"family": "gbt", "max_iter": 50, "max_depth": 3, "auc": 0.7},
            {"family": "gbt", "max_iter": 50, "max_depth": 5, "auc": 0.9},
            {"family": "gbt", "max_iter": 100, "max_depth": 3, "auc": 0.9}]
    out = {(r["max_iter"], r["max_depth"]): r["rank"] for r in MD.results_frame(spark, rows).collect()}
    assert out == {(50, 5): 1, (100, 3): 2, (50, 3): 3}
    ranked = MD.rank_settings(MD.results_frame(spark, rows), "gbt").orderBy("rank").collect()
    assert [r["setting"] for r in ranked] == ["max_iter=50,max_depth=5", "max_iter=100,max_depth=3",
                                              "max_iter=50,max_depth=3"]


def test_baseline_model_counts_every_test_row(spark, records):
    scored = MD.baseline_scores(records)
    out = MD.baseline_model_report(records).collect()
    assert sum(r["count"] for r in out) == scored.count()
    assert len({r["auc"] for r in out}) == 1 and out[0]["auc"] > 0.5
    probs = MD.delay_probabilities(scored)
    assert probs.filter((F.col("prob_delay") < 0) | (F.col("prob_delay") > 1)).count() == 0


def test_schedule_scores_cover_every_leg(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    schedule = T.flight_schedule(spark, base)
    scores = MD.run_score_scheduled_flights(spark, base)
    assert scores.count() == schedule.count()
    assert scores.select("model").distinct().count() == 1
    hours = scores.join(schedule, "schedule_id").withColumn("h", (F.col("crs_dep_time") / 100).cast("int"))
    evening = hours.filter(F.col("h") >= 18).agg(F.avg("prob_delay")).first()[0]
    morning = hours.filter(F.col("h") < 8).agg(F.avg("prob_delay")).first()[0]
    assert evening > morning


def test_encodings_agree_with_category_index(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    index = FT.run_category_index(spark, base)
    sizes = {r["column"]: r["n"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    onehot = FT.run_one_hot_schedule_categories(spark, base)
    for r in onehot.groupBy("column").agg(F.min("size").alias("lo"), F.max("size").alias("hi")).collect():
        assert r["lo"] == r["hi"] == sizes[r["column"]]
    feats = FT.run_build_flight_features(spark, base)
    vectors = FT.assemble_feature_vector(feats)
    first = vectors.first()["features"]
    assert len(first) == 19
    airline_idx = {r["value"]: r["index"] for r in index.filter("column = 'airline'").collect()}
    got = FT.category_indexer().fit(feats).transform(feats).select("airline", "airline_idx").distinct().collect()
    assert all(airline_idx[r["airline"]] == r["airline_idx"] for r in got)


def test_one_hot_slots_follow_the_index(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    index = FT.run_category_index(spark, base).filter("column = 'origin'")
    known = {r["value"]: r["index"] for r in index.collect()}
    schedule = T.flight_schedule(spark, base)
    stats = FT.S.DelayStatistics(FT.flight_rows(T.flight_records(spark, base)))
    capped = {r["schedule_id"]: r["origin"] for r in stats.cap(FT.schedule_rows(schedule)).collect()}
    onehot = FT.run_one_hot_schedule_categories(spark, base).filter("column = 'origin'").collect()
    assert len(onehot) == schedule.count()
    for r in onehot:
        assert r["active_slot"] == known.get(capped[r["schedule_id"]])


def test_calibration_bands_cover_the_holdout(spark, records):
    report = MD.calibration_report(records).collect()
    assert sum(r["rows"] for r in report) == MD.prepare(records).n_scored
    for r in report:
        assert 0 <= r["band"] <= 9
        assert r["band_low"] <= r["mean_prob"] <= r["band_low"] + 0.1 + 1e-12
        assert 0.0 <= r["observed_rate"] <= 1.0


def test_large_tables_are_fitted_one_setting_at_a_time(spark, records, monkeypatch):
    """Every fit keeps a copy of the training rows, so large tables have only one."""
    prepared, open_fits, most = MD.prepare(records), [], []

    class Fit:
        def fit(self, train):
            open_fits.append(self)
            time.sleep(0.2)
            most.append(len(open_fits))
            open_fits.remove(self)

    monkeypatch.setattr(MD, "estimator", lambda *args: Fit())
    monkeypatch.setattr(MD, "evaluate", lambda model, test: {})
    monkeypatch.setattr(MD, "SHARED_ROWS", prepared.n_train - 1)
    assert len(MD.fit_grid(prepared, "logistic")) == 4
    assert most == [1, 1, 1, 1]
