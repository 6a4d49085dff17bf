"""Typed flight tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.snapshots import path_exists

#: Tables the library works with.
FLIGHT_RECORDS = "flight_records"
FLIGHT_CSV_LINES = "flight_csv_lines"
FLIGHT_SCHEDULE = "flight_schedule"
CARRIERS = "carriers"

#: The key that identifies one flight leg; a leg may be delivered several times.
LEG_KEY = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time"]


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``name.parquet`` or ``name``), in any store that Spark reads."""
    folder = f"{base_dir.rstrip('/')}/{name}"
    return f"{folder}.parquet" if path_exists(spark, f"{folder}.parquet") else folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(spark, base_dir, name))


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables that one run of ``job`` keeps, under the session's warehouse."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{job}/{started}-{uuid.uuid4().hex[:8]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the stored rows; fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Read zone-less timestamps as session-time timestamps.

    Parquet files written without a time zone load as ``timestamp_ntz``; the
    library's tables use ``timestamp`` so that load and publication times
    compare and join alike whatever wrote the files.
    """
    types = dict(df.dtypes)
    fix = {c: F.col(c).cast("timestamp") for c in cols if types.get(c) == "timestamp_ntz"}
    return df.withColumns(fix) if fix else df


def flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_timestamps(read_table(spark, base_dir, FLIGHT_RECORDS), ["loaded_at"])


def flight_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FLIGHT_CSV_LINES)


def flight_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_timestamps(read_table(spark, base_dir, FLIGHT_SCHEDULE), ["published_at"])


def carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CARRIERS)
