import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import sampling as SM
from contrail.plans import features as FT
from contrail.plans import splits as SP
from contrail.sources import tables as T


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_dev_sample_share_and_repeatability(spark, base):
    records = T.flight_records(spark, base)
    a = SP.run_dev_sample(spark, base)
    b = SM.dev_sample(records.repartition(7), 0.2, 42).select(*SP.SAMPLE_COLUMNS)
    n, k = records.count(), a.count()
    assert abs(k / n - 0.2) <= 0.01
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(records.select(*SP.SAMPLE_COLUMNS)).count() == 0


def test_split_is_complete_disjoint_and_stable(spark, base):
    split = SP.run_train_test_split(spark, base)
    feats = FT.run_build_flight_features(spark, base)
    total = feats.count()
    sizes = {r["split"]: r["rows"] for r in SP.run_split_sizes(spark, base).collect()}
    assert sizes["train"] + sizes["test"] == total == split.count()
    assert abs(sizes["test"] - 0.3 * total) <= 0.01 * total
    again = SM.hash_split(FT.build_flight_features(T.flight_records(spark, base).repartition(5), keep_key=True),
                          (0.7, 0.3), 42, key=["row_key"]).select(*SP.ROW_COLUMNS, "split")
    assert split.exceptAll(again).count() == 0


def test_oversampling_balances_training_rows(spark, base):
    train = SP.training_rows(FT.stored_features(spark, base))
    c0, c1 = SM.class_counts(train, "delayed")
    minority = 1 if c1 < c0 else 0
    over = SP.run_oversample_minority(spark, base)
    assert over.filter(F.col("delayed") != minority).count() == 0
    assert abs(over.count() - max(c0, c1)) <= 0.02 * max(c0, c1)
    minority_rows = train.filter(F.col("delayed") == minority).select(*SP.ROW_COLUMNS)
    assert over.join(minority_rows.distinct(), SP.ROW_COLUMNS, "left_anti").count() == 0
    balanced = SP.run_balance_classes(spark, base)
    b0, b1 = SM.class_counts(balanced, "delayed")
    assert abs(b0 - b1) <= 0.02 * max(b0, b1)


def test_oversampling_draws_with_replacement(spark):
    """As a bootstrap sample: of a class that is a third of the other, e^-3 of the rows are left out."""
    rows = spark.range(80_000).select("id", (F.col("id") % 4 == 0).cast("int").alias("late"))
    drawn = SM.oversample_minority(rows, "late", 42, key=["id"])
    draws = drawn.groupBy("id").count()
    assert abs(drawn.count() - 60_000) <= 100
    share = {k: draws.where(F.col("count") == k).count() / 20_000 for k in (1, 3, 6)}
    assert abs(1 - draws.count() / 20_000 - 0.0498) < 0.006
    assert abs(share[1] - 0.1494) < 0.01 and abs(share[3] - 0.2240) < 0.01 and abs(share[6] - 0.0504) < 0.006
    again = SM.oversample_minority(rows.repartition(13), "late", 42, key=["id"])
    assert drawn.exceptAll(again).isEmpty() and again.exceptAll(drawn).isEmpty()


@pytest.mark.parametrize("minority", [1, 40])
def test_oversampling_of_a_very_rare_class(spark, minority):
    rows = spark.range(100_000).select("id", (F.col("id") < minority).cast("int").alias("late"))
    drawn = SM.oversample_minority(rows, "late", 42, key=["id"])
    assert abs(drawn.count() / (100_000 - minority) - 1) < 0.02


def test_absent_class_fails_clearly(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0)], "k int, delayed double")
    with pytest.raises(ValueError, match="class 1 has 0"):
        SM.oversample_minority(df, "delayed", 42)


def test_random_oversampling_draws_only_minority_rows(spark, base):
    train = SP.training_rows(FT.stored_features(spark, base))
    c0, c1 = SM.class_counts(train, "delayed")
    minority = 1 if c1 < c0 else 0
    drawn = SM.oversample_minority(train, "delayed", 42, method="random")
    assert drawn.filter(F.col("delayed") != minority).count() == 0
    assert abs(drawn.count() - max(c0, c1)) <= 0.05 * max(c0, c1)
