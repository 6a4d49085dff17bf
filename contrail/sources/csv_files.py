"""Reading raw on-time CSV files from storage into numbered lines.

The parser in ``contrail.sources.csv_lines`` works on a table of lines
(``line_id, file_name, line_no, line``), because header detection needs each
file's first line.  This reader builds that table from text files with Spark's
text source: every split of a file knows where it starts in the file
(``_metadata.file_block_start``) and keeps its lines in order, so line numbers
come from the position within the split plus the line counts of the earlier
splits of the same file.  Only per-split and per-file counts are combined
across the cluster; no file is ever read whole by one task.

Spark's text reader ends lines at ``\\n``, ``\\r\\n`` or ``\\r``, so a trailing
carriage return is not part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import stable


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the CSV files under ``path``: ``line_id, file_name, line_no, line``.

    ``line_no`` is 1-based within its file; ``line_id`` increases in file
    name order, then line order.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("seq")))
    # A split is read by one task, in file order, and its rows get consecutive
    # ids; so a line's position in its split is its id minus the split's
    # first id.  The offsets have one row per split and file, and are stored so
    # that their own size decides how they are joined to the lines.
    blocks = raw.groupBy("file_path", "file_name", "block_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    in_file = Window.orderBy("file_name", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stable(blocks.withColumn("block_offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    files = (offsets.groupBy("file_path", "file_name").agg(F.sum("n").alias("lines"))
             .withColumn("file_offset", F.coalesce(F.sum("lines").over(in_file), F.lit(0))))
    places = stable(offsets.join(files.select("file_path", "file_offset"), "file_path")
                    .select("file_path", "block_start", "first_seq", "block_offset", "file_offset"))
    numbered = raw.join(places, ["file_path", "block_start"]).withColumn("pos", F.col("seq") - F.col("first_seq") + 1)
    line_no = (F.col("block_offset") + F.col("pos")).cast("int")
    return numbered.select((F.col("file_offset") + F.col("block_offset") + F.col("pos")).cast("bigint").alias("line_id"),
                           "file_name", line_no.alias("line_no"), "line")


def read_flights_csv(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Typed flight rows and quarantined rejects of the CSV files under ``path``."""
    from contrail.sources.csv_lines import ingest
    return ingest(read_csv_lines(spark, path))
