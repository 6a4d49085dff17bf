"""Training data preparation: development sample, train/test split, balancing.

All draws are hashes of the source record (see ``contrail.operators.sampling``),
so every run and every partitioning gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import sampling as SM
from contrail.plans import features as FT
from contrail.sources import tables as T

SEED = 42
SAMPLE_COLUMNS = ["fl_date", "airline_code", "fl_number", "origin", "dest", "dep_delay", "loaded_at"]
ROW_COLUMNS = ["fl_date", "airline", "origin", "dest", "delayed"]


def split_features(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows with a ``row_key``, each labelled 'train' (70 %) or 'test' (30 %)."""
    return SM.hash_split(features, (0.7, 0.3), seed, key=["row_key"])


def training_rows(features: DataFrame, seed: int = SEED) -> DataFrame:
    return split_features(features, seed).filter(F.col("split") == "train")


def run_dev_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.dev_sample(T.flight_records(spark, base_dir), 0.2, SEED).select(*SAMPLE_COLUMNS)


def run_train_test_split(spark: SparkSession, base_dir: str, features_path: str | None = None) -> DataFrame:
    """``features_path`` names a stored feature table to split instead of building one from the records."""
    return split_features(FT.stored_features(spark, base_dir, features_path)).select(*ROW_COLUMNS, "split")


def run_split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable record gives one feature row, so the records are split and counted as they are."""
    split = split_features(FT.flight_rows(T.flight_records(spark, base_dir), keep_key=True))
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def run_oversample_minority(spark: SparkSession, base_dir: str, features_path: str | None = None) -> DataFrame:
    train = training_rows(FT.stored_features(spark, base_dir, features_path))
    return SM.oversample_minority(train, "delayed", SEED, key=["row_key"]).select(*ROW_COLUMNS)


def run_balance_classes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        features_path: str | None = None) -> DataFrame:
    """Store the balanced rows with all features as ``training`` under ``out_dir``, for the model fits; returns them."""
    train = training_rows(FT.stored_features(spark, base_dir, features_path))
    out_dir = out_dir or T.output_dir(spark, "balance_classes")
    return T.store(SM.balance_classes(train, "delayed", SEED, key=["row_key"]), f"{out_dir}/training").select(*ROW_COLUMNS)
