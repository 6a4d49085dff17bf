"""Weather bands from weather-caused delay minutes.

Blank or zero minutes are clear; 0-15 showers; 15-40 storm; 40 and above
snow.  Negative or NaN values fall in no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Band edges in minutes: showers below the first, storm below the second.
WEATHER_CUTS = (15.0, 40.0)
WEATHER_FLAGS = ["is_clear", "is_showers", "is_storm", "is_snow"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weather_flag_columns(value: str | Column, cuts=WEATHER_CUTS) -> dict[str, Column]:
    """Four boolean columns; NaN is guarded because Spark orders it above all numbers."""
    w = _col(value)
    finite = ~F.isnan(w)
    low, high = cuts
    flags = {
        "is_clear": w.isNull() | (w == 0),
        "is_showers": finite & (w > 0) & (w < low),
        "is_storm": finite & (w >= low) & (w < high),
        "is_snow": finite & (w >= high),
    }
    # A blank value is clear and in no other band.
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def weather_band(value: str | Column, cuts=WEATHER_CUTS) -> Column:
    """'clear', 'showers', 'storm', 'snow', or 'none' for negative or NaN."""
    flags = weather_flag_columns(value, cuts)
    return (F.when(flags["is_clear"], "clear").when(flags["is_showers"], "showers")
            .when(flags["is_storm"], "storm").when(flags["is_snow"], "snow")
            .otherwise("none"))
