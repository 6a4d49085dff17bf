"""Delay classifiers: prepared data, parameter grids and scoring.

The main comparison builds the full feature table, splits it 70/30 by a hash
of each source record, balances the training rows by oversampling the
minority class, fits the category indexes once on the balanced rows and
assembles the 19-slot vectors.  The prepared training and test vectors are
stored once in the session's shared folder and reused by every fit of every grid.  Fits run concurrently from
a small thread pool, the way MLlib's tuning runs parallel fits, so small
stages of different fits share the cluster.

Settings are ranked on the holdout itself and no winner is refitted, so the
best row is optimistic.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from contrail.operators import metrics as M
from contrail.operators import sampling as SM
from contrail.operators import stats as S
from contrail.operators.cleaning import drop_incomplete
from contrail.plans import features as FT
from contrail.session import checkpoint_dir, stable
from contrail.sources import tables as T

SEED = 42
LABEL = "delayed"

#: The product's grids, per family: parameter name -> values.
LOGISTIC_GRID = {"reg_param": [0.01, 0.1], "elastic_net_param": [0.0, 0.5]}
FOREST_GRID = {"num_trees": [50, 100], "max_depth": [5, 10]}
GBT_GRID = {"max_iter": [50, 100], "max_depth": [3, 5]}
GRIDS = {"logistic": LOGISTIC_GRID, "random_forest": FOREST_GRID, "gbt": GBT_GRID}


@dataclass
class Prepared:
    """Training and test vectors ready for fitting."""
    train: DataFrame
    test: DataFrame
    n_scored: int
    max_categories: int
    indexer: object = None
    n_train: int = 0


def _split_features(records: DataFrame, stats_from: str, seed: int) -> DataFrame:
    """Feature rows with a ``split`` column.

    ``stats_from='all'`` learns history, caps and congestion from every row
    (the product's default, which lets a test row's own delay into its
    history); ``'train'`` learns them from training rows only.
    """
    if stats_from == "all":
        feats = FT.build_flight_features(records, keep_key=True)
        return SM.hash_split(feats, (0.7, 0.3), seed, key=["row_key"])
    rows = SM.hash_split(FT.flight_rows(records, keep_key=True), (0.7, 0.3), seed, key=["row_key"])
    stats = S.DelayStatistics(rows.filter(F.col("split") == "train"))
    return FT.full_features(rows, stats, ["row_key", "split"])


def prepare(records: DataFrame, stats_from: str = "all", seed: int = SEED) -> Prepared:
    """Split, balance, index and assemble the flight records."""
    return prepare_split(_split_features(records, stats_from, seed), seed)


def prepare_split(features: DataFrame, seed: int = SEED) -> Prepared:
    """Balance, index and assemble feature rows that have a ``split`` and a ``row_key``.

    Rows with a null or NaN model input are left out.  The feature table, the
    balanced training set and the vectors are each stored once: counting the
    classes, fitting the indexes and all model fits read them.
    """
    numbers = [c for c in FT.VECTOR_INPUTS if c in features.columns]
    feats = stable(drop_incomplete(features, numbers))
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    balanced = stable(SM.balance_classes(train, LABEL, seed, key=["row_key"]))
    indexer = FT.category_indexer(handle_invalid="skip").fit(balanced)
    assembler = FT.vector_assembler()
    # Every fit iterates over the training vectors many times, so spread them
    # over all task slots once, before they are materialised; large tables get more parts.
    slots = max(features.sparkSession.sparkContext.defaultParallelism, 2 * train.count() // PART_ROWS)
    train_vec = stable(assembler.transform(indexer.transform(balanced)).select("features", LABEL)
                       .repartition(slots))
    test_vec = stable(assembler.transform(indexer.transform(test)).select("features", LABEL))
    n_scored = test_vec.count()
    max_cat = max(len(labels) for labels in indexer.labelsArray)
    return Prepared(train_vec, test_vec, n_scored, max_cat, indexer, train_vec.count())


def estimator(family: str, params: dict, max_bins: int = 32):
    if family == "logistic":
        return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100,
                                  regParam=params["reg_param"],
                                  elasticNetParam=params["elastic_net_param"],
                                  standardization=True, fitIntercept=True, threshold=0.5)
    if family == "random_forest":
        # The node that each row has reached in each tree is kept, so that deep levels don't walk every tree from its root.
        return RandomForestClassifier(featuresCol="features", labelCol=LABEL, seed=SEED, cacheNodeIds=True, checkpointInterval=-1,
                                      impurity="gini", bootstrap=True, subsamplingRate=1.0,
                                      numTrees=params["num_trees"], maxDepth=params["max_depth"],
                                      maxBins=max_bins)
    if family == "gbt":
        return GBTClassifier(featuresCol="features", labelCol=LABEL, seed=SEED, lossType="logistic",
                             stepSize=0.1, maxIter=params["max_iter"], maxDepth=params["max_depth"],
                             maxBins=max_bins, checkpointInterval=10)
    raise ValueError(f"unknown model family {family!r}")


def evaluate(model, test: DataFrame) -> dict:
    """auc from the raw score, then accuracy, on-time precision and recall and weighted F1."""
    scored = model.transform(test).select(LABEL, "prediction", "rawPrediction").persist(StorageLevel.MEMORY_AND_DISK)
    metrics = M.classification_metrics(scored, LABEL, "prediction").first().asDict()
    metrics["auc"] = M.area_under_roc(scored, "rawPrediction", LABEL)
    scored.unpersist()
    return metrics


def grid_points(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """``model`` as it was after its first ``rounds`` trees: what a fit of that many iterations gives."""
    if rounds >= model.getNumTrees:
        return model
    context = SparkSession.active().sparkContext
    classes = context._jvm.org.apache.spark.ml
    trees = context._gateway.new_array(classes.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree._java_obj, weight
    return GBTClassificationModel(classes.classification.GBTClassificationModel(f"{model.uid}_{rounds}", trees, weights))


def first_levels(model: RandomForestClassificationModel, depth: int) -> RandomForestClassificationModel:
    """``model`` as it was when its trees were ``depth`` levels deep: what a fit of that depth gives.

    That holds while each of these levels fits the learner's memory (``maxMemoryInMB``), so that it is grown at once.
    """
    context = SparkSession.active().sparkContext
    classes = context._jvm.org.apache.spark.ml

    def cut(node, levels: int):
        if not node.subtreeDepth():
            return node
        found = node.prediction(), node.impurity(), node.impurityStats()
        if levels:
            left, right = cut(node.leftChild(), levels - 1), cut(node.rightChild(), levels - 1)
            # As in a fit, leaves that predict the same class are one.
            if left.subtreeDepth() or right.subtreeDepth() or left.prediction() != right.prediction():
                return classes.tree.InternalNode(*found[:2], node.gain(), left, right, node.split(), found[2])
        return classes.tree.LeafNode(*found)

    if all(tree.depth <= depth for tree in model.trees):
        return model
    trees = context._gateway.new_array(classes.classification.DecisionTreeClassificationModel, model.getNumTrees)
    for i, tree in enumerate(model.trees):
        trees[i] = classes.classification.DecisionTreeClassificationModel(
            tree.uid, cut(tree._java_obj.rootNode(), depth), model.numFeatures, model.numClasses)
    return RandomForestClassificationModel(classes.classification.RandomForestClassificationModel(
        f"{model.uid}_{depth}", trees, model.numFeatures, model.numClasses))


def fit_settings(prepared: Prepared, settings: list[tuple[str, dict]], parallelism: int = 4) -> list[dict]:
    """Fit each (family, parameters) on the balanced rows and score the holdout.

    Boosting adds one tree after the other, and forests one level after the
    other, so boosting settings that differ only in ``max_iter`` and forest
    settings that differ only in ``max_depth`` are stages of one run.  Fits run concurrently from a thread
    pool; each fit is a sequence of Spark jobs, so small stages of different
    fits share the task slots.  Large tables fill the slots by themselves and
    are fitted one setting at a time, as each fit keeps its own copy of the rows.
    """
    checkpoint_dir(prepared.train.sparkSession)
    max_bins = max(32, prepared.max_categories)
    runs: dict = {}
    for i, (family, params) in enumerate(settings):
        shared = {"gbt": "max_depth", "random_forest": "num_trees"}.get(family)
        runs.setdefault((family, params[shared]) if shared else i, []).append(i)

    def run(stages: list[int]) -> list[tuple[int, dict]]:
        grown = "max_iter" if settings[stages[0]][0] == "gbt" else "max_depth"
        family, longest = max((settings[i] for i in stages), key=lambda setting: setting[1].get(grown, 0))
        model = estimator(family, longest, max_bins).fit(prepared.train)
        found = []
        for i in stages:
            params = settings[i][1]
            cut = {"gbt": first_rounds, "random_forest": first_levels}.get(family)
            stage = cut(model, params[grown]) if cut and params != longest else model
            found.append((i, {"family": family, **params, **evaluate(stage, prepared.test), "n_scored": prepared.n_scored}))
        return found

    at_once = 1 if prepared.n_train > SHARED_ROWS else max(1, min(parallelism, len(runs)))
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        results = dict(found for group in pool.map(run, runs.values()) for found in group)
    return [results[i] for i in range(len(settings))]


def feature_importance(records: DataFrame, num_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """The model inputs by their share in what a random forest's splits gain; ties by slot."""
    prepared = prepare(records)
    checkpoint_dir(records.sparkSession)
    forest = estimator("random_forest", {"num_trees": num_trees, "max_depth": max_depth}, max(32, prepared.max_categories))
    shares = forest.fit(prepared.train).featureImportances.toArray()
    order = sorted(range(len(shares)), key=lambda i: (-shares[i], i))
    rows = [(i, name, float(shares[i]), order.index(i) + 1) for i, name in enumerate(FT.VECTOR_INPUTS)]
    return records.sparkSession.createDataFrame(rows, "slot int, feature string, importance double, rank int")


def fit_grid(prepared: Prepared, family: str, grid: dict | None = None, parallelism: int = 4) -> list[dict]:
    """Fit every setting of one family's grid; score on the holdout."""
    points = grid_points(grid or GRIDS[family])
    return fit_settings(prepared, [(family, p) for p in points], parallelism)


#: Training rows that one task reads at most, about.
PART_ROWS = 500_000
#: Training rows up to which several fits run at once.
SHARED_ROWS = 4_000_000

RESULT_SCHEMA = StructType([
    StructField("family", StringType()), StructField("reg_param", DoubleType()),
    StructField("elastic_net_param", DoubleType()), StructField("num_trees", IntegerType()),
    StructField("max_iter", IntegerType()), StructField("max_depth", IntegerType()),
    StructField("auc", DoubleType()), StructField("accuracy", DoubleType()),
    StructField("precision", DoubleType()), StructField("recall", DoubleType()),
    StructField("f1", DoubleType()), StructField("n_scored", LongType())])

PARAM_COLUMNS = {"logistic": ["reg_param", "elastic_net_param"],
                 "random_forest": ["num_trees", "max_depth"],
                 "gbt": ["max_iter", "max_depth"]}
METRIC_COLUMNS = ["auc", "accuracy", "precision", "recall", "f1"]


def _cost(family: str, params: dict) -> float:
    """Rough relative cost of a fit, used only to start long fits first."""
    if family == "gbt":
        return params["max_iter"] * 2 ** params["max_depth"] / 8
    if family == "random_forest":
        return params["num_trees"] * 2 ** params["max_depth"] / 64
    return 10.0


def results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    """Grid results as a DataFrame with the family's rank by auc.

    Ranks order by auc, then by the parameters in the family's order.
    """
    rows = [tuple(r.get(f.name) for f in RESULT_SCHEMA.fields) for r in results]
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    order = [F.desc("auc"), "reg_param", "elastic_net_param", "num_trees", "max_iter", "max_depth"]
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("family").orderBy(*order)).cast("int"))


def compare_models(records: DataFrame, families=("logistic", "random_forest", "gbt"),
                   stats_from: str = "all", grids: dict | None = None, parallelism: int = 4) -> DataFrame:
    """Every setting of every family on one holdout, ranked by auc per family."""
    return compare_prepared(prepare(records, stats_from), families, grids, parallelism)


def compare_prepared(prepared: Prepared, families, grids: dict | None = None, parallelism: int = 4) -> DataFrame:
    """As ``compare_models``, on prepared vectors."""
    settings = [(family, p) for family in families
                for p in grid_points((grids or {}).get(family) or GRIDS[family])]
    # The slowest fits (deep forests, long boosting runs) start first.
    order = sorted(range(len(settings)), key=lambda i: -_cost(*settings[i]))
    fitted = fit_settings(prepared, [settings[i] for i in order], parallelism)
    results = [r for _, r in sorted(zip(order, fitted))]
    return results_frame(prepared.train.sparkSession, results)


def tune(records: DataFrame, family: str, grid: dict | None = None) -> DataFrame:
    """One family's grid: its parameters and the five holdout metrics."""
    df = compare_models(records, (family,), grids={family: grid} if grid else None)
    return df.select(*PARAM_COLUMNS[family], *METRIC_COLUMNS)


def rank_settings(results: DataFrame, family: str) -> DataFrame:
    """A family's grid results, best auc first: ``family, setting, auc, rank``."""
    params = PARAM_COLUMNS[family]
    setting = F.concat_ws(",", *[F.concat(F.lit(f"{p}="), F.col(p).cast("string")) for p in params])
    w = Window.orderBy(F.desc("auc"), *params)
    return results.select(F.lit(family).alias("family"), setting.alias("setting"), "auc",
                          F.row_number().over(w).cast("int").alias("rank"))


# --- calibration ------------------------------------------------------------------------

def calibration_report(records: DataFrame, family: str = "logistic", params: dict | None = None,
                       bins: int = 10) -> DataFrame:
    """Predicted against observed delay rate per probability band of the holdout.

    One setting is fitted as in the comparison (balanced training rows);
    holdout rows are grouped into ``bins`` equal-width bands of P(delayed):
    rows, mean predicted probability and observed delayed share per band.
    Balancing shifts predictions upward, which this report makes visible.
    """
    params = params or dict(SCORING_SETTING)
    prepared = prepare(records)
    model = estimator(family, params, max(32, prepared.max_categories)).fit(prepared.train)
    prob = vector_to_array("probability")[1]
    scored = model.transform(prepared.test).select(prob.alias("p"), F.col(LABEL).alias("y"))
    band = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    report = (scored.groupBy(band.alias("band"))
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_prob"),
                   F.avg("y").cast("double").alias("observed_rate"))
              .select(F.lit(family).alias("family"), "band",
                      (F.col("band") / bins).cast("double").alias("band_low"),
                      "rows", "mean_prob", "observed_rate"))
    return stable(report)


# --- the baseline model --------------------------------------------------------------

BASELINE_NUMERIC = ["crs_dep_time", "distance", "month", "day_of_week", "hist_origin_delay",
                    "hist_route_delay", "holiday_flag", "weather_forecast"]


def baseline_scores(records: DataFrame, seed: int = SEED, report=None) -> DataFrame:
    """The baseline job: 20 % sample, baseline features, 70/30 split, one-hot
    encoded categories fitted on training rows, unregularised logistic
    regression (20 iterations, no balancing), scored test rows.

    ``report`` (e.g. ``print``) receives the sample and split sizes and a
    20-row preview of the scored rows.
    """
    sample = SM.dev_sample(records, 0.2, seed)
    feats = FT.build_baseline_features(sample, keep_key=True)
    split = stable(SM.hash_split(feats, (0.7, 0.3), seed, key=["row_key"]))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    cats = ["airline", "origin", "dest"]
    train, test = FT.encodable(train, cats), FT.encodable(test, cats)
    stages = [StringIndexer(inputCols=[f"{c}_cat" for c in cats], outputCols=[f"{c}_idx" for c in cats],
                            stringOrderType="frequencyDesc", handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_ohe" for c in cats],
                            dropLast=True),
              VectorAssembler(inputCols=[f"{c}_ohe" for c in cats] + BASELINE_NUMERIC, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=20, regParam=0.0)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("prob_raw", vector_to_array("probability")[1])
    scored = scored.withColumn("prediction", F.when(F.col("prob_raw") > 0.5, 1.0).otherwise(0.0))
    if report is not None:
        report(f"sample rows: {split.count()}")
        report(f"split sizes: {dict((r['split'], r['count']) for r in split.groupBy('split').count().collect())}")
        report(delay_probabilities(scored).limit(20).toPandas().to_string())
    return scored


def delay_probabilities(scored: DataFrame) -> DataFrame:
    """Carrier, airports, P(delayed) rounded half up to 2 places, predicted and true class."""
    return scored.select("airline", "origin", "dest", F.round("prob_raw", 2).alias("prob_delay"),
                         "prediction", LABEL)


def baseline_model_report(records: DataFrame, report=None) -> DataFrame:
    """Confusion cells of the baseline model's test rows with the test auc (4 places)."""
    scored = baseline_scores(records, report=report)
    auc = round(M.area_under_roc(scored, "rawPrediction", LABEL), 4)
    return M.confusion_matrix(scored.select(LABEL, "prediction")).withColumn("auc", F.lit(auc))


# --- scoring published legs ------------------------------------------------------------

SCORING_SETTING = {"reg_param": 0.01, "elastic_net_param": 0.0}


def _schedule_vectors_input(schedule: DataFrame, stats: S.DelayStatistics) -> DataFrame:
    """Published legs with the feature columns of the full table.

    Future legs have no weather yet, so they are scored as clear.
    """
    from contrail.functions import calendar as C
    from contrail.functions.timeofday import hour_cos, hour_of, hour_sin, time_bin
    df = FT.schedule_rows(schedule)
    df = df.withColumns({"month": F.month("fl_date"), "day_of_week": F.weekday("fl_date"),
                         "holiday_flag": C.is_federal_holiday("fl_date"),
                         "is_clear": F.lit(1), "is_showers": F.lit(0), "is_storm": F.lit(0),
                         "is_snow": F.lit(0), "hour": hour_of("crs_dep_time")})
    df = df.withColumns({"hour_sin": hour_sin("hour"), "hour_cos": hour_cos("hour"),
                         "time_bin": time_bin("hour")})
    df = stats.attach_history(df)
    df = stats.cap(df)
    df = stats.attach_congestion(df)
    casts = {c: F.col(c).cast("float") for c in FT.FLOAT_FEATURES if c in df.columns}
    return df.withColumns(casts)


def fit_scoring_model(records: DataFrame, setting: dict | None = None):
    """Logistic regression fitted on all past flights (balanced), with unseen
    categories kept as their own index so that every published leg scores."""
    setting = setting or SCORING_SETTING
    rows = FT.flight_rows(records, keep_key=True)
    stats = S.DelayStatistics(rows)
    feats = stable(FT.full_features(rows, stats, ["row_key"]))
    balanced = stable(SM.balance_classes(feats, LABEL, SEED, key=["row_key"]))
    pipeline = Pipeline(stages=[FT.category_indexer(handle_invalid="keep"), FT.vector_assembler(),
                                estimator("logistic", setting, 32)])
    return pipeline.fit(balanced), stats, setting


def score_schedule(schedule: DataFrame, records: DataFrame, setting: dict | None = None):
    """(scores, model, statistics): P(delayed) of every published leg."""
    model, stats, setting = fit_scoring_model(records, setting)
    name = "logistic(" + ",".join(f"{k}={v}" for k, v in setting.items()) + ")"
    scored = model.transform(_schedule_vectors_input(schedule, stats))
    prob = vector_to_array("probability")[1]
    out = scored.select("schedule_id", prob.alias("prob_delay"),
                        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
                        F.lit(name).alias("model"))
    return out, model, stats


def write_schedule_scores(schedule: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Fit, then save the model, its lookup tables and the scores under ``out_dir``; returns the stored scores."""
    scores, model, stats = score_schedule(schedule, records)
    model.save(f"{out_dir}/model")
    for name in ("origin_history", "route_history", "origin_congestion", "dest_congestion"):
        T.store(getattr(stats, name), f"{out_dir}/{name}")
    return T.store(scores, f"{out_dir}/scores")


# --- entry points --------------------------------------------------------------------

def run_compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_models(T.flight_records(spark, base_dir))


def run_compare_models_train_only_history(spark, base_dir):
    return compare_models(T.flight_records(spark, base_dir), stats_from="train")


def run_tune_logistic(spark, base_dir):
    return tune(T.flight_records(spark, base_dir), "logistic")


def run_tune_random_forest(spark, base_dir):
    return tune(T.flight_records(spark, base_dir), "random_forest")


def run_tune_gbt(spark, base_dir):
    return tune(T.flight_records(spark, base_dir), "gbt")


def run_feature_importance(spark, base_dir):
    return feature_importance(T.flight_records(spark, base_dir))


def run_rank_model_settings(spark, base_dir):
    return rank_settings(run_tune_logistic(spark, base_dir), "logistic")


def run_baseline_model(spark, base_dir):
    return baseline_model_report(T.flight_records(spark, base_dir), report=print)


def run_delay_probabilities(spark, base_dir):
    return delay_probabilities(baseline_scores(T.flight_records(spark, base_dir)))


def run_baseline_confusion_matrix(spark, base_dir):
    scored = baseline_scores(T.flight_records(spark, base_dir))
    return M.confusion_matrix(scored.select(LABEL, "prediction"))


def run_score_scheduled_flights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the model, the lookup tables and the scores under ``out_dir``; returns the scores."""
    out_dir = out_dir or T.output_dir(spark, "score_scheduled_flights")
    return write_schedule_scores(T.flight_schedule(spark, base_dir), T.flight_records(spark, base_dir), out_dir)


def run_model_calibration_report(spark, base_dir):
    return calibration_report(T.flight_records(spark, base_dir))
