"""Session helpers: a tuned SparkSession and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every contrail job relies on.  Adaptive execution re-plans joins
#: against the measured size of the statistics tables and splits skewed
#: partitions (one hub airport can hold a large share of all flights).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(app_name: str = "contrail", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with contrail's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is taken from the session; when the SparkContext has none yet
    but the setting exists, it is registered so that ``DataFrame.checkpoint``
    and iterative learners can use it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors share: the session's checkpoint folder.

    Where none is set, one under the warehouse is taken, which is shared too.
    """
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return checkpoint_dir(spark)


def stable(df: DataFrame) -> DataFrame:
    """``df`` computed once, stored as Parquet in the shared folder and read back.

    Later steps depend on the files alone, not on executors that may be lost,
    and the planner sees the table's real size, so that small tables are
    broadcast whatever they were computed from.  The files go when the session's
    process ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
