"""Streaming jobs over landing folders of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.delays import delay_or_zero, usable_delay
from contrail.operators import stats as S
from contrail.plans import maintenance as MT
from contrail.sources import csv_lines as CL
from contrail.sources import snapshots

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True, output_mode: str = "append",
         state_partitions: int | None = None):
    """Start the query with ``foreachBatch``; with ``once`` process what has
    arrived and stop (``availableNow``), else keep running.

    ``state_partitions`` sets how many partitions a stateful query keeps its
    state in.  It is read when the query first starts and then kept in the
    checkpoint, so restarts use the same layout.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if once:
        query.awaitTermination()
    return query


def _source(spark: SparkSession, landing: str, schema, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing))


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """All batch folders of an append table, without the batch id column
    (an empty frame before the first batch)."""
    if not snapshots.path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).drop("batch_id")


# --- raw CSV lines -> typed flights and quarantine -----------------------------------

def ingest_csv_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      max_files: int = 1, once: bool = True):
    """Parse line files as they land; append flights and rejects per batch.

    A delivered file arrives whole in one batch, so its header is found in
    the same batch as its lines.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = CL.compact(CL.classify(batch)).persist()
        CL.typed_rows(classified).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/flights", batch_id))
        CL.rejects(classified).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        classified.unpersist()

    return _run(_source(spark, landing, LINES_SCHEMA, max_files), handle, checkpoint, once)


def ingested_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("line_id bigint, file_name string, fl_date date, airline string, origin string, "
              "dest string, crs_dep_time double, dep_delay double, distance double, weather_value double")
    return _read_batches(spark, f"{out_dir}/flights", schema).select(*CL.TYPED_COLUMNS)


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "line_id bigint, file_name string, line_no int, line string, reason string"
    return _read_batches(spark, f"{out_dir}/quarantine", schema)


# --- running route statistics ------------------------------------------------------------

def route_stats_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                       max_files: int = 1, once: bool = True, state_partitions: int | None = None):
    """Keep per-route flights and mean delay current as records arrive.

    The running sums live in the streaming state store (one entry per
    route); after each batch the whole current table is written as a new
    snapshot.
    """
    rows = _source(spark, landing, schema, max_files).filter(usable_delay("dep_delay"))
    agg = (rows.groupBy("origin", "dest")
           .agg(F.count(F.lit(1)).alias("flights"), F.sum(delay_or_zero("dep_delay")).alias("sum_d")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("origin", "dest", "flights",
                             (F.col("sum_d") / F.col("flights")).alias("hist_route_delay"))
        snapshots.write_next(table, out_dir, batch_id + 1)

    return _run(agg, handle, checkpoint, once, output_mode="complete", state_partitions=state_partitions)


def current_route_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = snapshots.read_latest(spark, out_dir)
    if latest is None:
        return spark.createDataFrame([], "origin string, dest string, flights bigint, hist_route_delay double")
    return latest


# --- daily origin delay with a 60-day closing rule -------------------------------------

CLOSE_AFTER_DAYS = 60


def daily_origin_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                        max_files: int = 1, once: bool = True, close_after_days: int = CLOSE_AFTER_DAYS):
    """Daily delay per origin; a day closes ``close_after_days`` after it.

    A record counts only when loaded before midnight starting the day
    ``fl_date + close_after_days``; later records are counted as too late
    and ignored.  Each batch appends its partial sums per (origin, day),
    partitioned by flight month so later reads prune by month, its too-late
    count and its latest load time; the days that closed since the previous
    batch (their deadline passed the latest load time seen) are then emitted
    once to ``closed``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(usable_delay("dep_delay"))
                .select("origin", "fl_date", "loaded_at", delay_or_zero("dep_delay").alias("d"),
                        F.date_add("fl_date", close_after_days).cast("timestamp_ntz").alias("deadline"))
                .persist())
        on_time = rows.filter(F.col("loaded_at").cast("timestamp_ntz") < F.col("deadline"))
        (on_time.groupBy("origin", "fl_date")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("sum_d"),
              F.count_if(F.col("d") >= 15).alias("late_flights"))
         .withColumn("fl_month", F.date_format(F.trunc("fl_date", "month"), "yyyy-MM"))
         .write.mode("overwrite").partitionBy("fl_month")
         .parquet(_batch_path(f"{out_dir}/partials", batch_id)))
        (rows.agg(F.count_if(F.col("loaded_at").cast("timestamp_ntz") >= F.col("deadline")).alias("too_late"),
                  F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("max_loaded"))
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/progress", batch_id)))
        rows.unpersist()
        progress = spark.read.parquet(f"{out_dir}/progress")
        bounds = progress.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("max_loaded"))).alias("before"),
            F.max("max_loaded").alias("now")).first()
        if bounds["now"] is None:
            return
        # Days whose deadline fell in (before, now] close with this batch;
        # only the flight months holding such days are read.
        deadline = F.date_add("fl_date", close_after_days).cast("timestamp_ntz")
        last_day = F.date_sub(F.lit(bounds["now"]).cast("date"), close_after_days)
        months = F.col("fl_month") <= F.date_format(last_day, "yyyy-MM")
        closing = deadline <= F.lit(bounds["now"])
        if bounds["before"] is not None:
            first_day = F.date_sub(F.lit(bounds["before"]).cast("date"), close_after_days)
            months = months & (F.col("fl_month") >= F.date_format(first_day, "yyyy-MM"))
            closing = closing & (deadline > F.lit(bounds["before"]))
        partials = (spark.read.parquet(f"{out_dir}/partials")
                    .filter((F.col("batch_id") <= batch_id) & months & closing))
        partials.transform(_sum_partials).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/closed", batch_id))

    return _run(_source(spark, landing, schema, max_files), handle, checkpoint, once)


def _sum_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("origin", "fl_date")
            .agg(F.sum("n").alias("flights"), (F.sum("sum_d") / F.sum("n")).alias("avg_delay"),
                 F.sum("late_flights").alias("delayed")))


def daily_origin_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every (origin, day) with counted rows so far, closed or still open."""
    schema = "origin string, fl_date date, n bigint, sum_d double, late_flights bigint"
    return _sum_partials(_read_batches(spark, f"{out_dir}/partials", schema))


def too_late_rows(spark: SparkSession, out_dir: str) -> int:
    progress = _read_batches(spark, f"{out_dir}/progress", "too_late bigint, max_loaded timestamp_ntz")
    return int(progress.agg(F.coalesce(F.sum("too_late"), F.lit(0))).first()[0])


# --- keyed leg table -----------------------------------------------------------------------

def upsert_legs_stream(spark: SparkSession, landing: str, schema, table_dir: str, checkpoint: str,
                       max_files: int = 1, once: bool = True):
    """Merge each batch of deliveries into the leg table (a new snapshot per
    batch, numbered by the batch, so a replayed batch rewrites its own)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        MT.merge_into_leg_table(spark, batch, table_dir, batch_id + 1)

    return _run(_source(spark, landing, schema, max_files), handle, checkpoint, once)
