"""Departure delay conventions shared by every report and feature.

A blank delay counts as 0 minutes (on time) and stays in the denominators.
A NaN delay is unusable and its row is left out.  A flight is delayed when it
departed 15 or more minutes late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELAY_THRESHOLD = 15.0


def usable_delay(col: str | Column = "dep_delay") -> Column:
    """Filter predicate: keeps null delays, drops NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c)


def delay_or_zero(col: str | Column = "dep_delay") -> Column:
    """The delay in minutes, 0.0 when blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0.0))


def is_delayed(delay: str | Column, threshold: float = DELAY_THRESHOLD) -> Column:
    """Boolean: the (already zero-filled) delay reaches the threshold."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return d >= F.lit(threshold)


def label_delayed(df: DataFrame, delay_col: str = "dep_delay", out: str = "delayed",
                  threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Append ``out``: 1 when late by ``threshold`` or more, 0 when earlier or
    blank (a cancelled leg counts as on time), null when the delay is NaN."""
    d = F.col(delay_col)
    label = (F.when(F.isnan(d), F.lit(None).cast("int"))
             .when(d >= F.lit(threshold), F.lit(1))
             .otherwise(F.lit(0)))
    return df.withColumn(out, label)


def with_delay_minutes(df: DataFrame, delay_col: str = "dep_delay", out: str = "d") -> DataFrame:
    """Drop NaN delays and add ``out`` = delay with blanks read as 0."""
    return df.filter(usable_delay(delay_col)).withColumn(out, delay_or_zero(delay_col))


def delay_summary_aggs(d: str = "d", threshold: float = DELAY_THRESHOLD) -> list[Column]:
    """flights, avg_delay and delayed_share over zero-filled delays."""
    return [
        F.count(F.lit(1)).alias("flights"),
        F.avg(d).alias("avg_delay"),
        (F.count_if(F.col(d) >= F.lit(threshold)) / F.count(F.lit(1))).alias("delayed_share"),
    ]
