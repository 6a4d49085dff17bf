"""Jobs that persist their results write exactly what the frames hold."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from contrail.plans import features as FT
from contrail.plans import maintenance as M
from contrail.plans import models as MD
from contrail.plans import reports as RP
from contrail.plans import splits as SP
from contrail.sources import tables as T


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_and_history_tables_round_trip(spark, base, scratch_dir):
    records = T.flight_records(spark, base)
    path, baseline = os.path.join(scratch_dir, "features"), os.path.join(scratch_dir, "baseline")
    FT.write_flight_features(records, path)
    assert _same(spark.read.parquet(path).drop("row_key"), FT.build_flight_features(records))
    FT.write_flight_features(records, baseline, preset="baseline")
    assert _same(spark.read.parquet(baseline).drop("row_key"), FT.build_baseline_features(records))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        FT.write_flight_features(records, path)
    RP.write_history_tables(records, scratch_dir)
    assert _same(spark.read.parquet(os.path.join(scratch_dir, "route_delay_history")),
                 RP.route_delay_history(records))


def test_deduped_table_keeps_every_column(spark, base, scratch_dir):
    records = T.flight_records(spark, base)
    path = os.path.join(scratch_dir, "deduped")
    M.write_deduped(records, path)
    written = spark.read.parquet(path)
    assert written.columns == records.columns + ["copies"]
    assert written.agg(F.sum("copies")).first()[0] == records.count()
    assert _same(written.drop("copies"), records.distinct())


def test_schedule_scores_are_saved_with_model_and_lookups(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.01")
    MD.write_schedule_scores(T.flight_schedule(spark, base), T.flight_records(spark, base), scratch_dir)
    for name in ("model", "origin_history", "route_history", "scores"):
        assert os.path.isdir(os.path.join(scratch_dir, name))
    assert spark.read.parquet(os.path.join(scratch_dir, "scores")).count() == \
        T.flight_schedule(spark, base).count()


def test_validation_keeps_clean_and_quarantined_records(spark, base, scratch_dir):
    result = M.run_validate_flight_records(spark, base, scratch_dir)
    sizes = [spark.read.parquet(os.path.join(scratch_dir, x)).count() for x in ("clean", "quarantine")]
    assert min(sizes) > 0 and sizes == [result.where("rule IS NULL").count(), result.where("rule IS NOT NULL").count()]


def test_merging_the_same_records_again_changes_nothing(spark, base, scratch_dir):
    first = M.run_upsert_flight_records(spark, base, scratch_dir)
    assert first.count() > 0 and _same(first, M.run_upsert_flight_records(spark, base, scratch_dir))


def test_training_jobs_read_a_stored_feature_table(spark, base, scratch_dir):
    FT.run_build_flight_features(spark, base, scratch_dir)
    path = os.path.join(scratch_dir, "features")
    assert _same(SP.run_train_test_split(spark, base), SP.run_train_test_split(spark, base, path))
    assert _same(FT.run_category_index(spark, base), FT.run_category_index(spark, base, path))
