"""Tables kept as numbered snapshot folders.

A job that replaces a whole table writes the new contents into the next
``vNNNNNNNN`` folder; the folder counts only once Spark's commit has written
its ``_SUCCESS`` marker.  A job lost midway therefore leaves the previous
snapshot current, and readers never see half a table.  Folders are listed
through Hadoop's FileSystem API, so the same code works on local disks, HDFS
and object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def snapshot_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots under ``table_dir``, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _NAME.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def snapshot_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/v{number:08d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest complete snapshot, or None when the table has none yet."""
    numbers = snapshot_numbers(spark, table_dir)
    return spark.read.parquet(snapshot_path(table_dir, numbers[-1])) if numbers else None


def write_next(df: DataFrame, table_dir: str, number: int | None = None) -> str:
    """Write ``df`` as snapshot ``number`` (default: one past the latest)."""
    spark = df.sparkSession
    if number is None:
        numbers = snapshot_numbers(spark, table_dir)
        number = numbers[-1] + 1 if numbers else 1
    path = snapshot_path(table_dir, number)
    df.write.mode("overwrite").parquet(path)
    return path


# --- snapshots written per partition ---------------------------------------------
#
# A table whose changes touch few partitions (the months a delivery covers)
# writes only those partitions into the next version folder,
# ``vNNNNNNNN/<col>=<value>/``.  The table is, for every partition value, the
# partition in the newest complete version that holds it.


def partition_versions(spark: SparkSession, table_dir: str, col: str) -> dict[str, int]:
    """Latest complete version number of every partition value."""
    fs, _, jvm = _fs(spark, table_dir)
    latest: dict[str, int] = {}
    prefix = f"{col}="
    for number in snapshot_numbers(spark, table_dir):
        folder = jvm.org.apache.hadoop.fs.Path(snapshot_path(table_dir, number))
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                latest[name[len(prefix):]] = number
    return latest


def read_partitions(spark: SparkSession, table_dir: str, col: str,
                    values: list[str] | None = None) -> DataFrame | None:
    """The current rows of the given partition values (all when None)."""
    latest = partition_versions(spark, table_dir, col)
    chosen = latest if values is None else {v: latest[v] for v in values if v in latest}
    if not chosen:
        return None
    paths = [f"{snapshot_path(table_dir, n)}/{col}={v}" for v, n in sorted(chosen.items())]
    return spark.read.parquet(*paths)


def write_partitions(df: DataFrame, table_dir: str, col: str, number: int | None = None) -> str:
    """Write ``df`` (holding ``col``) as version ``number``, partitioned by ``col``."""
    spark = df.sparkSession
    if number is None:
        numbers = snapshot_numbers(spark, table_dir)
        number = numbers[-1] + 1 if numbers else 1
    path = snapshot_path(table_dir, number)
    df.write.mode("overwrite").partitionBy(col).parquet(path)
    return path
