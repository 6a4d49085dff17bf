"""Departure time features from scheduled times written as HHMM numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pi as the feature definition writes it, cut to 8 decimals.
PI_8 = 3.14159265
#: Hours at which the four time-of-day bins start after night (0): morning,
#: afternoon and evening.
TIME_BIN_CUTS = (6, 12, 18)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(hhmm: str | Column) -> Column:
    """HHMM div 100 with a blank time read as 0; 2400 gives hour 24."""
    t = F.coalesce(_col(hhmm).cast("double"), F.lit(0.0))
    return (t / 100).try_cast("int")


def _cyclic(hour: str | Column, period: int, fn, spark_fn) -> Column:
    """fn(hour * 2 * PI_8 / period).

    The JVM's sine and cosine may differ from the correctly rounded value in
    the last bit.  Whole hours from 0 to ``period`` take their values from a
    small table computed here with the C math library, so results are the
    same on every engine; any other value is computed by Spark.
    """
    h = _col(hour)
    table = F.array(*[F.lit(fn(k * 2 * PI_8 / period)) for k in range(period + 1)])
    exact = F.element_at(table, h.cast("int") + 1)
    whole = (h >= 0) & (h <= period) & (h == F.floor(h))
    return F.when(whole, exact).otherwise(spark_fn(h * 2 * PI_8 / period))


def hour_sin(hour: str | Column, period: int = 24) -> Column:
    return _cyclic(hour, period, math.sin, F.sin)


def hour_cos(hour: str | Column, period: int = 24) -> Column:
    return _cyclic(hour, period, math.cos, F.cos)


def time_bin(hour: str | Column, cuts=TIME_BIN_CUTS) -> Column:
    """0 below the first cut, 1 below the second, 2 below the third, else 3."""
    h = _col(hour)
    a, b, c = cuts
    return (F.when(h < a, 0).when(h < b, 1).when(h < c, 2).otherwise(3)).cast("int")
