"""Feature tables for the delay models.

The order of work is fixed by the product: history means are taken over the
raw airports, then airports outside the 30 busiest become 'other', and the
congestion counts are taken over those capped airports.  All lookup tables
come from ``contrail.operators.stats.DelayStatistics``, which aggregates the
flight rows once per route; the tables are attached with broadcast joins
(caps and congestion, at most 31 rows each) or adaptive joins (history).
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import calendar as C
from contrail.functions.delays import delay_or_zero, usable_delay
from contrail.functions.timeofday import hour_cos, hour_of, hour_sin, time_bin
from contrail.functions.weather import WEATHER_FLAGS, weather_flag_columns
from contrail.operators import stats as S
from contrail.session import stable
from contrail.sources import csv_lines as CL
from contrail.sources import tables as T

#: Columns of the full feature table, in order.
FULL_COLUMNS = ["fl_date", "airline", "origin", "dest", "crs_dep_time", "distance", "month",
                "day_of_week", "hist_origin_delay", "hist_route_delay", "holiday_flag",
                "is_clear", "is_showers", "is_storm", "is_snow", "delayed", "hour",
                "hour_sin", "hour_cos", "time_bin", "origin_congestion", "dest_congestion"]
#: Columns of the baseline feature table, in order.
BASELINE_COLUMNS = ["fl_date", "airline", "origin", "dest", "crs_dep_time", "distance", "month",
                    "day_of_week", "hist_origin_delay", "hist_route_delay", "holiday_flag",
                    "weather_forecast", "delayed"]
#: Category columns the models index, and the 19 model inputs in order.
CATEGORY_COLUMNS = ["airline", "origin", "dest", "time_bin"]
VECTOR_INPUTS = ["airline_idx", "origin_idx", "dest_idx", "time_bin_idx", "crs_dep_time",
                 "distance", "month", "day_of_week", "hist_origin_delay", "hist_route_delay",
                 "holiday_flag", "is_clear", "is_showers", "is_storm", "is_snow", "hour_sin",
                 "hour_cos", "origin_congestion", "dest_congestion"]
FLOAT_FEATURES = ["crs_dep_time", "distance", "month", "day_of_week", "hist_origin_delay",
                  "hist_route_delay", "holiday_flag", "is_clear", "is_showers", "is_storm",
                  "is_snow", "delayed", "origin_congestion", "dest_congestion", "weather_forecast"]


def flight_rows(records: DataFrame, keep_key: bool = False) -> DataFrame:
    """Usable flight records in feature form.

    NaN delays are left out; ``d`` is the delay with blanks as 0; airline is
    the carrier code; null categories read as ''; null time and distance read
    as 0.  ``row_key`` (optional) hashes the identity of the source record -
    its leg and load time, or every column when those are absent - so a split
    keyed on it moves neither when derived values nor when delays change.
    """
    cols = {
        "fl_date": F.col("fl_date"),
        "airline": F.coalesce(F.col("airline_code"), F.lit("")),
        "origin": F.coalesce(F.col("origin"), F.lit("")),
        "dest": F.coalesce(F.col("dest"), F.lit("")),
        "d": delay_or_zero("dep_delay"),
        "crs_dep_time": F.coalesce(F.col("crs_dep_time").cast("double"), F.lit(0.0)),
        "distance": F.coalesce(F.col("distance"), F.lit(0.0)),
        "weather_value": F.col("delay_due_weather"),
    }
    if keep_key:
        identity = T.LEG_KEY + ["loaded_at"]
        key_cols = identity if set(identity) <= set(records.columns) else records.columns
        cols["row_key"] = F.xxhash64(*[F.col(c) for c in key_cols])
    return records.filter(usable_delay("dep_delay")).select(*[v.alias(k) for k, v in cols.items()])


def _calendar(df: DataFrame, holidays: str = "federal") -> DataFrame:
    flag = C.is_federal_holiday("fl_date") if holidays == "federal" else C.is_fixed_holiday("fl_date")
    return df.withColumns({
        "month": F.coalesce(F.month("fl_date"), F.lit(0)),
        "day_of_week": F.coalesce(F.weekday("fl_date"), F.lit(0)),
        "holiday_flag": flag,
        "delayed": F.when(F.col("d") >= 15, 1).otherwise(0),
    })


def full_features(rows: DataFrame, stats: S.DelayStatistics, extra: list[str] | None = None) -> DataFrame:
    """The full feature table of ``rows`` given learned statistics."""
    df = _calendar(rows, "federal")
    df = df.withColumns({k: v.cast("int") for k, v in weather_flag_columns("weather_value").items()})
    df = stats.attach_history(df)
    df = stats.cap(df)
    df = df.withColumn("hour", hour_of("crs_dep_time"))
    df = df.withColumns({"hour_sin": hour_sin("hour"), "hour_cos": hour_cos("hour"),
                         "time_bin": time_bin("hour")})
    df = stats.attach_congestion(df)
    out = [F.col(c).cast("float").alias(c) if c in FLOAT_FEATURES else F.col(c) for c in FULL_COLUMNS]
    return df.select(*out, *(extra or []))


def baseline_features(rows: DataFrame, stats: S.DelayStatistics, extra: list[str] | None = None) -> DataFrame:
    """The baseline feature table: fixed-date holidays and a constant weather placeholder."""
    df = _calendar(rows, "fixed").withColumn("weather_forecast", F.lit(0.0))
    df = stats.attach_history(df)
    df = stats.cap(df)
    out = [F.col(c).cast("float").alias(c) if c in FLOAT_FEATURES else F.col(c) for c in BASELINE_COLUMNS]
    return df.select(*out, *(extra or []))


def build_flight_features(records: DataFrame, keep_key: bool = False) -> DataFrame:
    """Full per-flight features, statistics over all usable records."""
    rows = flight_rows(records, keep_key)
    return full_features(rows, S.DelayStatistics(rows), ["row_key"] if keep_key else None)


def build_baseline_features(records: DataFrame, keep_key: bool = False) -> DataFrame:
    rows = flight_rows(records, keep_key)
    return baseline_features(rows, S.DelayStatistics(rows), ["row_key"] if keep_key else None)


def write_flight_features(records: DataFrame, path: str, preset: str = "full") -> DataFrame:
    """Write the full (or ``preset='baseline'``) feature table as a new Parquet table.

    The stored rows are returned.  They carry ``row_key``, by which later jobs
    split them repeatably, so that one table serves them all.
    """
    build = build_flight_features if preset == "full" else build_baseline_features
    return T.store(build(records, keep_key=True), path)


def stored_features(spark: SparkSession, base_dir: str, features_path: str | None = None) -> DataFrame:
    """The full feature table at ``features_path``; without a path it is built from the records and kept for this session."""
    if features_path:
        return spark.read.parquet(features_path)
    return stable(build_flight_features(T.flight_records(spark, base_dir), keep_key=True))


def _rows_sql(extra: str = "") -> str:
    return f"""
  SELECT fl_date, COALESCE(airline_code, '') AS airline, COALESCE(origin, '') AS origin,
         COALESCE(dest, '') AS dest, COALESCE(dep_delay, 0.0) AS d,
         COALESCE(CAST(crs_dep_time AS DOUBLE), 0.0) AS crs, COALESCE(distance, 0.0) AS dist,
         delay_due_weather AS w {extra}
  FROM flight_records WHERE dep_delay IS NULL OR NOT isnan(dep_delay)"""


_STATS_SQL = """
oh AS (SELECT origin, AVG(d) AS ho FROM r GROUP BY 1),
rh AS (SELECT origin, dest, AVG(d) AS hr FROM r GROUP BY 1, 2),
ot AS (SELECT origin FROM (SELECT origin, COUNT(*) AS n FROM r GROUP BY 1) ORDER BY n DESC, origin LIMIT 30),
dt AS (SELECT dest FROM (SELECT dest, COUNT(*) AS n FROM r GROUP BY 1) ORDER BY n DESC, dest LIMIT 30),
f AS (SELECT r.*, COALESCE(oh.ho, 0.0) AS ho, COALESCE(rh.hr, 0.0) AS hr,
             CASE WHEN ot.origin IS NOT NULL THEN r.origin ELSE 'other' END AS co,
             CASE WHEN dt.dest IS NOT NULL THEN r.dest ELSE 'other' END AS cd
      FROM r LEFT JOIN oh ON r.origin = oh.origin
             LEFT JOIN rh ON r.origin = rh.origin AND r.dest = rh.dest
             LEFT JOIN ot ON r.origin = ot.origin
             LEFT JOIN dt ON r.dest = dt.dest),
oc AS (SELECT co, COUNT(*) AS n FROM f GROUP BY 1),
dc AS (SELECT cd, COUNT(*) AS n FROM f GROUP BY 1)"""

#: Full feature table in plain SQL.
BUILD_FLIGHT_FEATURES_SQL = f"""
WITH r AS ({_rows_sql()}), {_STATS_SQL},
g AS (SELECT f.*, CAST(trunc(crs / 100) AS INTEGER) AS hour, oc.n AS ocn, dc.n AS dcn
      FROM f JOIN oc ON f.co = oc.co JOIN dc ON f.cd = dc.cd)
SELECT fl_date, airline, co AS origin, cd AS dest, CAST(crs AS FLOAT) AS crs_dep_time,
       CAST(dist AS FLOAT) AS distance, CAST(month(fl_date) AS FLOAT) AS month,
       CAST(isodow(fl_date) - 1 AS FLOAT) AS day_of_week, CAST(ho AS FLOAT) AS hist_origin_delay,
       CAST(hr AS FLOAT) AS hist_route_delay,
       CAST(CASE WHEN ({C.federal_holiday_name_sql('fl_date')}) IS NOT NULL THEN 1 ELSE 0 END AS FLOAT) AS holiday_flag,
       CAST(CASE WHEN w IS NULL OR w = 0 THEN 1 ELSE 0 END AS FLOAT) AS is_clear,
       CAST(CASE WHEN NOT isnan(w) AND w > 0 AND w < 15 THEN 1 ELSE 0 END AS FLOAT) AS is_showers,
       CAST(CASE WHEN NOT isnan(w) AND w >= 15 AND w < 40 THEN 1 ELSE 0 END AS FLOAT) AS is_storm,
       CAST(CASE WHEN NOT isnan(w) AND w >= 40 THEN 1 ELSE 0 END AS FLOAT) AS is_snow,
       CAST(CASE WHEN d >= 15 THEN 1 ELSE 0 END AS FLOAT) AS delayed,
       hour, sin(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_sin,
       cos(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_cos,
       CAST(CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_bin,
       CAST(ocn AS FLOAT) AS origin_congestion, CAST(dcn AS FLOAT) AS dest_congestion
FROM g
"""

#: Baseline feature table in plain SQL.
BUILD_BASELINE_FEATURES_SQL = f"""
WITH r AS ({_rows_sql()}), {_STATS_SQL}
SELECT fl_date, airline, co AS origin, cd AS dest, CAST(crs AS FLOAT) AS crs_dep_time,
       CAST(dist AS FLOAT) AS distance, CAST(month(fl_date) AS FLOAT) AS month,
       CAST(isodow(fl_date) - 1 AS FLOAT) AS day_of_week, CAST(ho AS FLOAT) AS hist_origin_delay,
       CAST(hr AS FLOAT) AS hist_route_delay,
       CAST(CASE WHEN (month(fl_date), day(fl_date)) IN ((1, 1), (7, 4), (12, 25)) THEN 1 ELSE 0 END AS FLOAT)
         AS holiday_flag,
       CAST(0.0 AS FLOAT) AS weather_forecast,
       CAST(CASE WHEN d >= 15 THEN 1 ELSE 0 END AS FLOAT) AS delayed
FROM f
"""


# --- single-purpose feature views ---------------------------------------------

def calendar_features(records: DataFrame) -> DataFrame:
    """Month, weekday, day of month and both holiday flags per distinct flight date."""
    dates = records.select("fl_date").distinct()
    return dates.select(
        "fl_date", F.month("fl_date").alias("month"), F.weekday("fl_date").alias("day_of_week"),
        F.dayofmonth("fl_date").alias("day_of_month"),
        C.is_fixed_holiday("fl_date").cast("int").alias("fixed_holiday"),
        C.is_federal_holiday("fl_date").cast("int").alias("federal_holiday"))


CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT fl_date, CAST(month(fl_date) AS INTEGER) AS month,
       CAST(isodow(fl_date) - 1 AS INTEGER) AS day_of_week, CAST(day(fl_date) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN (month(fl_date), day(fl_date)) IN ((1, 1), (7, 4), (12, 25)) THEN 1 ELSE 0 END AS INTEGER)
         AS fixed_holiday,
       CAST(CASE WHEN ({C.federal_holiday_name_sql('fl_date')}) IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
         AS federal_holiday
FROM flight_records
"""


def federal_holiday_flags(records: DataFrame) -> DataFrame:
    """Every federal holiday in the calendar years the flights cover.

    The years are the distinct years of the flights; each expands to its days
    and the same holiday rule as the features picks the holidays.
    """
    years = records.select(F.year("fl_date").alias("year")).filter(F.col("year").isNotNull()).distinct()
    days = years.select("year", F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)),
                                                     F.make_date("year", F.lit(12), F.lit(31)))).alias("day"))
    named = days.select(F.col("day").alias("holiday_date"), F.col("year").cast("int").alias("year"),
                        C.holiday_name("day").alias("name"))
    return named.filter(F.col("name").isNotNull())


FEDERAL_HOLIDAY_FLAGS_SQL = f"""
WITH y AS (SELECT DISTINCT year(fl_date) AS year FROM flight_records WHERE fl_date IS NOT NULL),
d AS (SELECT year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day FROM y),
n AS (SELECT day AS holiday_date, CAST(year AS INTEGER) AS year, {C.federal_holiday_name_sql('day')} AS name FROM d)
SELECT * FROM n WHERE name IS NOT NULL
"""


def weather_band_flags(records: DataFrame) -> DataFrame:
    """Per flight: the weather-caused delay and its four band flags as 1.0/0.0."""
    flags = weather_flag_columns("delay_due_weather")
    return records.select("fl_date", "origin", "dest", F.col("delay_due_weather").alias("weather_value"),
                          *[flags[k].cast("double").alias(k) for k in WEATHER_FLAGS])


WEATHER_BAND_FLAGS_SQL = """
SELECT fl_date, origin, dest, delay_due_weather AS weather_value,
  CASE WHEN delay_due_weather IS NULL OR delay_due_weather = 0 THEN 1.0 ELSE 0.0 END AS is_clear,
  CASE WHEN NOT isnan(delay_due_weather) AND delay_due_weather > 0 AND delay_due_weather < 15 THEN 1.0 ELSE 0.0 END AS is_showers,
  CASE WHEN NOT isnan(delay_due_weather) AND delay_due_weather >= 15 AND delay_due_weather < 40 THEN 1.0 ELSE 0.0 END AS is_storm,
  CASE WHEN NOT isnan(delay_due_weather) AND delay_due_weather >= 40 THEN 1.0 ELSE 0.0 END AS is_snow
FROM flight_records
"""


def departure_time_features(records: DataFrame) -> DataFrame:
    """Hour, cyclic hour and time-of-day bin per distinct scheduled departure time."""
    times = records.select("crs_dep_time").distinct()
    hour = hour_of("crs_dep_time")
    return times.select("crs_dep_time", hour.alias("hour"), hour_sin(hour).alias("hour_sin"),
                        hour_cos(hour).alias("hour_cos"), time_bin(hour).alias("time_bin"))


DEPARTURE_TIME_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT crs_dep_time FROM flight_records),
h AS (SELECT crs_dep_time, CAST(trunc(COALESCE(crs_dep_time, 0) / 100) AS INTEGER) AS hour FROM t)
SELECT crs_dep_time, hour, sin(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_sin,
       cos(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_cos,
       CAST(CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_bin
FROM h
"""


def delay_labels(records: DataFrame) -> DataFrame:
    """Every record with its delayed label (null for a NaN delay)."""
    from contrail.functions.delays import label_delayed
    return label_delayed(records.select("fl_date", "airline_code", "fl_number", "origin", "dest",
                                        "dep_delay"))


DELAY_LABELS_SQL = """
SELECT fl_date, airline_code, fl_number, origin, dest, dep_delay,
       CAST(CASE WHEN isnan(dep_delay) THEN NULL WHEN dep_delay >= 15 THEN 1 ELSE 0 END AS INTEGER) AS delayed
FROM flight_records
"""


# --- history learned from one set of rows, applied to another --------------------

def train_only_history_features(records: DataFrame, cutoff: str | date = "2023-01-01") -> DataFrame:
    """History means from flights before ``cutoff`` only, attached to all flights.

    Test flights (on or after the cutoff) never feed a mean, so changing a
    test delay changes nothing but that row's own label.
    """
    rows = records.filter(usable_delay("dep_delay")).select(
        "fl_date", "origin", "dest", delay_or_zero("dep_delay").alias("d"))
    rows = rows.withColumn("split", F.when(F.col("fl_date") < F.lit(str(cutoff)).cast("date"),
                                           "train").otherwise("test"))
    stats = S.DelayStatistics(rows.filter(F.col("split") == "train"))
    out = stats.attach_history(rows)
    return out.select("fl_date", "origin", "dest", "split", "hist_origin_delay", "hist_route_delay",
                      F.when(F.col("d") >= 15, 1).otherwise(0).cast("int").alias("delayed"))


TRAIN_ONLY_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT fl_date, origin, dest, COALESCE(dep_delay, 0.0) AS d,
                  CASE WHEN fl_date < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split
           FROM flight_records WHERE dep_delay IS NULL OR NOT isnan(dep_delay)),
oh AS (SELECT origin, AVG(d) AS h FROM r WHERE split = 'train' GROUP BY 1),
rh AS (SELECT origin, dest, AVG(d) AS h FROM r WHERE split = 'train' GROUP BY 1, 2)
SELECT r.fl_date, r.origin, r.dest, r.split, COALESCE(oh.h, 0.0) AS hist_origin_delay,
       COALESCE(rh.h, 0.0) AS hist_route_delay, CAST(CASE WHEN d >= 15 THEN 1 ELSE 0 END AS INTEGER) AS delayed
FROM r LEFT JOIN oh ON r.origin = oh.origin LEFT JOIN rh ON r.origin = rh.origin AND r.dest = rh.dest
"""


def schedule_rows(schedule: DataFrame) -> DataFrame:
    """Published legs in feature form (no outcome, so ``d`` is absent)."""
    return schedule.select(
        "schedule_id", "fl_date",
        F.coalesce(F.col("airline_code"), F.lit("")).alias("airline"),
        F.coalesce(F.col("origin"), F.lit("")).alias("origin"),
        F.coalesce(F.col("dest"), F.lit("")).alias("dest"),
        F.coalesce(F.col("crs_dep_time").cast("double"), F.lit(0.0)).alias("crs_dep_time"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"))


def schedule_features(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """Features of published future legs from statistics of past flights."""
    stats = S.DelayStatistics(flight_rows(records))
    df = schedule_rows(schedule)
    df = df.withColumns({
        "month": F.month("fl_date"), "day_of_week": F.weekday("fl_date"),
        "holiday_flag": C.is_federal_holiday("fl_date").cast("int"),
        "hour": hour_of("crs_dep_time"),
    })
    df = df.withColumns({"hour_sin": hour_sin("hour"), "hour_cos": hour_cos("hour"),
                         "time_bin": time_bin("hour")})
    df = stats.attach_history(df)
    df = stats.cap(df, "origin_capped", "dest_capped")
    df = stats.attach_congestion(df, "origin_capped", "dest_capped")
    return df.select("schedule_id", "month", "day_of_week", "holiday_flag", "hour", "hour_sin",
                     "hour_cos", "time_bin", "distance", "hist_origin_delay", "hist_route_delay",
                     "origin_capped", "dest_capped", "origin_congestion", "dest_congestion")


SCHEDULE_FEATURES_SQL = f"""
WITH r AS ({_rows_sql()}), {_STATS_SQL},
s AS (SELECT schedule_id, fl_date, origin, dest, COALESCE(CAST(crs_dep_time AS DOUBLE), 0.0) AS crs,
             COALESCE(distance, 0.0) AS distance FROM flight_schedule),
h AS (SELECT s.*, CAST(trunc(crs / 100) AS INTEGER) AS hour FROM s),
x AS (SELECT h.*, COALESCE(oh.ho, 0.0) AS hist_origin_delay, COALESCE(rh.hr, 0.0) AS hist_route_delay,
             CASE WHEN ot.origin IS NOT NULL THEN h.origin ELSE 'other' END AS origin_capped,
             CASE WHEN dt.dest IS NOT NULL THEN h.dest ELSE 'other' END AS dest_capped
      FROM h LEFT JOIN oh ON h.origin = oh.origin LEFT JOIN rh ON h.origin = rh.origin AND h.dest = rh.dest
             LEFT JOIN ot ON h.origin = ot.origin LEFT JOIN dt ON h.dest = dt.dest)
SELECT schedule_id, CAST(month(fl_date) AS INTEGER) AS month, CAST(isodow(fl_date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN ({C.federal_holiday_name_sql('fl_date')}) IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS holiday_flag,
       hour, sin(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_sin, cos(hour * 2 * 3.14159265::DOUBLE / 24) AS hour_cos,
       CAST(CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_bin,
       distance, hist_origin_delay, hist_route_delay, origin_capped, dest_capped,
       COALESCE(oc.n, 0) AS origin_congestion, COALESCE(dc.n, 0) AS dest_congestion
FROM x LEFT JOIN oc ON x.origin_capped = oc.co LEFT JOIN dc ON x.dest_capped = dc.cd
"""


def schedule_unknown_categories(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """How many published legs carry a carrier, airport or route never flown before.

    Known values are reduced to distinct sets first, so each check is a join
    against one row per known value.
    """
    kinds = {"airline": ["airline_code"], "origin": ["origin"], "dest": ["dest"],
             "route": ["origin", "dest"]}
    # One aggregation of the records gives every known combination, kept
    # once; the four known sets are read from it instead of from the records.
    combos = stable(records.groupBy("airline_code", "origin", "dest").agg(F.count(F.lit(1)).alias("__n")))
    parts = []
    for kind, cols in kinds.items():
        known = combos.select(*cols).distinct().withColumn("__known", F.lit(True))
        cond = None
        for c in cols:
            e = schedule[c] == known[c]
            cond = e if cond is None else cond & e
        joined = schedule.select(*cols).join(known, cond, "left").select(
            *[schedule[c] for c in cols], F.col("__known"))
        unknown = F.col("__known").isNull()
        value = F.struct(*[F.col(c) for c in cols])
        parts.append(joined.agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("legs"),
            F.count_if(unknown).alias("unknown"),
            F.count_distinct(F.when(unknown, value)).alias("unknown_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCHEDULE_UNKNOWN_CATEGORIES_SQL = """
WITH a AS (SELECT 'airline' AS kind, COUNT(*) AS legs,
                  COUNT(*) FILTER (WHERE k.airline_code IS NULL) AS unknown,
                  COUNT(DISTINCT CASE WHEN k.airline_code IS NULL THEN s.airline_code END) AS unknown_values
           FROM flight_schedule s LEFT JOIN (SELECT DISTINCT airline_code FROM flight_records) k
             ON s.airline_code = k.airline_code),
o AS (SELECT 'origin', COUNT(*), COUNT(*) FILTER (WHERE k.origin IS NULL),
             COUNT(DISTINCT CASE WHEN k.origin IS NULL THEN s.origin END)
      FROM flight_schedule s LEFT JOIN (SELECT DISTINCT origin FROM flight_records) k ON s.origin = k.origin),
d AS (SELECT 'dest', COUNT(*), COUNT(*) FILTER (WHERE k.dest IS NULL),
             COUNT(DISTINCT CASE WHEN k.dest IS NULL THEN s.dest END)
      FROM flight_schedule s LEFT JOIN (SELECT DISTINCT dest FROM flight_records) k ON s.dest = k.dest),
r AS (SELECT 'route', COUNT(*), COUNT(*) FILTER (WHERE k.origin IS NULL),
             COUNT(DISTINCT CASE WHEN k.origin IS NULL THEN (s.origin, s.dest) END)
      FROM flight_schedule s LEFT JOIN (SELECT DISTINCT origin, dest FROM flight_records) k
        ON s.origin = k.origin AND s.dest = k.dest)
SELECT * FROM a UNION ALL SELECT * FROM o UNION ALL SELECT * FROM d UNION ALL SELECT * FROM r
"""


# --- category encoding ----------------------------------------------------------

def category_index(features: DataFrame, columns=tuple(CATEGORY_COLUMNS)) -> DataFrame:
    """Index of each category value: 0 for the most frequent, ties by text.

    One row per column and value.  The window runs per column over its
    distinct values only (airports are capped, carriers are few).
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    counts = (features.select(pairs.alias("p")).select("p.column", "p.value")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("index"), "rows")


CATEGORY_INDEX_SQL = f"""
WITH r AS ({_rows_sql()}), {_STATS_SQL},
v AS (SELECT 'airline' AS "column", airline AS value FROM f
      UNION ALL SELECT 'origin', co FROM f UNION ALL SELECT 'dest', cd FROM f
      UNION ALL SELECT 'time_bin', CAST(CASE WHEN trunc(crs / 100) < 6 THEN 0 WHEN trunc(crs / 100) < 12 THEN 1
                                        WHEN trunc(crs / 100) < 18 THEN 2 ELSE 3 END AS VARCHAR) FROM f),
c AS (SELECT "column", value, COUNT(*) AS rows FROM v GROUP BY 1, 2)
SELECT "column", value, CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS INTEGER) AS index, rows
FROM c
"""


#: Stand-in for the empty category inside encoders, whose attribute names
#: must not be empty.  NUL sorts directly after the empty string, so the
#: frequency-then-text order of the categories is unchanged.
EMPTY_CATEGORY = "\u0000"


def encodable(df: DataFrame, columns) -> DataFrame:
    """Add ``<col>_cat`` copies of category columns with '' replaced for encoders."""
    return df.withColumns({f"{c}_cat": F.when(F.col(c) == "", F.lit(EMPTY_CATEGORY)).otherwise(F.col(c))
                           for c in columns})


def category_indexer(columns=tuple(CATEGORY_COLUMNS), handle_invalid: str = "skip") -> StringIndexer:
    """A multi-column StringIndexer: descending frequency, ties alphabetical."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}_idx" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def vector_assembler(inputs=tuple(VECTOR_INPUTS), out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=out)


def assemble_feature_vector(features: DataFrame) -> DataFrame:
    """The 19-slot model input of each feature row, as an array of doubles.

    Categories are indexed with the encoding fitted on the same rows, which are
    read twice: pass a stored table.
    """
    model = Pipeline(stages=[category_indexer(), vector_assembler()]).fit(features)
    return model.transform(features).select(vector_to_array("features").alias("features"), "delayed")


def one_hot_schedule_categories(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """One-hot encode carrier, origin and destination of published legs.

    The encoding is fitted on the feature rows of past flights; a value never
    seen there keeps the extra last index, which the dropped last slot turns
    into an all-zero vector.
    """
    cols = ["airline", "origin", "dest"]
    rows = flight_rows(records)
    stats = S.DelayStatistics(rows)
    feats = encodable(full_features(rows, stats), cols)
    indexer = StringIndexer(inputCols=[f"{c}_cat" for c in cols], outputCols=[f"{c}_idx" for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                            dropLast=True)
    model = Pipeline(stages=[indexer, encoder]).fit(feats)
    legs = encodable(stats.cap(schedule_rows(schedule)), cols)
    encoded = model.transform(legs)
    parts = []
    for c in cols:
        arr = vector_to_array(F.col(f"{c}_vec"))
        slot = F.array_position(arr, 1.0)
        parts.append(encoded.select(
            "schedule_id", F.lit(c).alias("column"), F.size(arr).cast("int").alias("size"),
            F.when(slot > 0, slot - 1).cast("int").alias("active_slot")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- monitoring -------------------------------------------------------------------

#: Numeric model inputs whose monthly means the drift report follows.
DRIFT_COLUMNS = ["crs_dep_time", "distance", "hist_origin_delay", "hist_route_delay", "holiday_flag",
                 "is_clear", "is_showers", "is_storm", "is_snow", "hour_sin", "hour_cos",
                 "origin_congestion", "dest_congestion", "delayed"]


def feature_drift_by_month(features: DataFrame) -> DataFrame:
    """Monthly mean of each numeric model input, to see when inputs shift.

    One partial aggregation over the feature rows, one row per flight month.
    """
    aggs = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in DRIFT_COLUMNS]
    return (features.groupBy(F.trunc("fl_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"), *aggs))


def _drift_sql() -> str:
    means = ",\n       ".join(f"AVG(CAST({c} AS DOUBLE)) AS mean_{c}" for c in DRIFT_COLUMNS)
    return f"""
WITH feats AS ({BUILD_FLIGHT_FEATURES_SQL})
SELECT CAST(date_trunc('month', fl_date) AS DATE) AS month_start, COUNT(*) AS rows,
       {means}
FROM feats GROUP BY 1
"""


#: The drift report in plain SQL (means agree up to summation order).
FEATURE_DRIFT_BY_MONTH_SQL = _drift_sql()


# --- entry points -----------------------------------------------------------------

def run_build_flight_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feature table as ``features`` under ``out_dir``, for the training jobs to read, and return it."""
    path = f"{out_dir or T.output_dir(spark, 'build_flight_features')}/features"
    return write_flight_features(T.flight_records(spark, base_dir), path).select(*FULL_COLUMNS)


def run_build_baseline_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the baseline feature table as ``features`` under ``out_dir`` and return it."""
    path = f"{out_dir or T.output_dir(spark, 'build_baseline_features')}/features"
    return write_flight_features(T.flight_records(spark, base_dir), path, "baseline").select(*BASELINE_COLUMNS)


def run_calendar_features(spark, base_dir):
    return calendar_features(T.flight_records(spark, base_dir))


def run_federal_holiday_flags(spark, base_dir):
    return federal_holiday_flags(T.flight_records(spark, base_dir))


def run_weather_band_flags(spark, base_dir):
    return weather_band_flags(T.flight_records(spark, base_dir))


def run_departure_time_features(spark, base_dir):
    return departure_time_features(T.flight_records(spark, base_dir))


def run_delay_labels(spark, base_dir):
    return delay_labels(T.flight_records(spark, base_dir))


def run_train_only_history_features(spark, base_dir):
    return train_only_history_features(T.flight_records(spark, base_dir))


def run_schedule_features(spark, base_dir):
    return schedule_features(T.flight_schedule(spark, base_dir), T.flight_records(spark, base_dir))


def run_schedule_unknown_categories(spark, base_dir):
    return schedule_unknown_categories(T.flight_schedule(spark, base_dir), T.flight_records(spark, base_dir))


def run_category_index(spark, base_dir, features_path=None):
    return category_index(stored_features(spark, base_dir, features_path))


def run_assemble_feature_vector(spark, base_dir, features_path=None):
    return assemble_feature_vector(stored_features(spark, base_dir, features_path))


def run_one_hot_schedule_categories(spark, base_dir):
    return one_hot_schedule_categories(T.flight_schedule(spark, base_dir), T.flight_records(spark, base_dir))


# --- features straight from raw CSV lines ----------------------------------------

CSV_FEATURE_COLUMNS = ["line_id", "airline", "origin", "dest", "month", "day_of_week",
                       "hist_origin_delay", "hist_route_delay", "holiday_flag", "is_clear",
                       "is_showers", "is_storm", "is_snow", "hour", "time_bin",
                       "origin_congestion", "dest_congestion", "delayed"]


def csv_features(lines: DataFrame) -> DataFrame:
    """The full feature table computed from raw CSV lines, one row per accepted line."""
    return parsed_line_features(stable(CL.compact(CL.classify(lines))))


def parsed_line_features(classified: DataFrame) -> DataFrame:
    """The full feature table of a stored parse, which is read several times.

    History means also count rejected lines of 13 fields or more with a usable
    delay, which yield no feature row; caps and congestion count accepted
    rows only.  The weather band comes from the weather field, blank = clear.
    """
    typed = CL.typed_rows(classified)
    rows = typed.select("line_id", "fl_date", "airline", "origin", "dest",
                        F.col("dep_delay").alias("d"), "crs_dep_time", "distance", "weather_value")
    history = CL.history_rows(classified, flag="accepted")
    stats = S.DelayStatistics(history, top_n=S.TOP_N, cap_flag="accepted")
    return full_features(rows, stats, ["line_id"])


def csv_flight_features(lines: DataFrame) -> DataFrame:
    """The columns of ``csv_features`` that describe a flight by its CSV line."""
    return csv_features(lines).select(*CSV_FEATURE_COLUMNS)


def write_csv_features(lines: DataFrame, features_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the feature table and the rejected lines with their reason, from one parse; returns both as stored."""
    classified = stable(CL.compact(CL.classify(lines)))
    quarantine = T.store(CL.rejects(classified), quarantine_path)
    return T.store(parsed_line_features(classified).select(*CSV_FEATURE_COLUMNS), features_path), quarantine


def _csv_features_sql() -> str:
    _finite_sql, _zero_sql = CL._finite_sql, CL._zero_sql
    return f"""
WITH {CL.CLASSIFIED_LINES_SQL},
a AS (SELECT line_id, parsed_date AS fl_date, f[4] AS airline, f[7] AS origin, f[9] AS dest,
             {_zero_sql('f[11]')} AS crs, {_zero_sql('f[13]')} AS d, {_finite_sql('f[29]')} AS w
      FROM o WHERE outcome = 'accepted'),
hrows AS (SELECT f[7] AS origin, f[9] AS dest, {_zero_sql('f[13]')} AS d FROM o
          WHERE outcome IN ('accepted', 'short_row', 'bad_time', 'bad_distance')),
oh AS (SELECT origin, AVG(d) AS ho FROM hrows GROUP BY 1),
rh AS (SELECT origin, dest, AVG(d) AS hr FROM hrows GROUP BY 1, 2),
ot AS (SELECT origin FROM (SELECT origin, COUNT(*) AS n FROM a GROUP BY 1) ORDER BY n DESC, origin LIMIT 30),
dt AS (SELECT dest FROM (SELECT dest, COUNT(*) AS n FROM a GROUP BY 1) ORDER BY n DESC, dest LIMIT 30),
g AS (SELECT a.*, COALESCE(oh.ho, 0.0) AS ho, COALESCE(rh.hr, 0.0) AS hr,
             CASE WHEN ot.origin IS NOT NULL THEN a.origin ELSE 'other' END AS co,
             CASE WHEN dt.dest IS NOT NULL THEN a.dest ELSE 'other' END AS cd,
             CAST(trunc(crs / 100) AS INTEGER) AS hour
      FROM a LEFT JOIN oh ON a.origin = oh.origin LEFT JOIN rh ON a.origin = rh.origin AND a.dest = rh.dest
             LEFT JOIN ot ON a.origin = ot.origin LEFT JOIN dt ON a.dest = dt.dest),
oc AS (SELECT co, COUNT(*) AS n FROM g GROUP BY 1),
dc AS (SELECT cd, COUNT(*) AS n FROM g GROUP BY 1)
SELECT line_id, airline, g.co AS origin, g.cd AS dest,
       CAST(COALESCE(month(fl_date), 0) AS FLOAT) AS month,
       CAST(COALESCE(isodow(fl_date) - 1, 0) AS FLOAT) AS day_of_week,
       CAST(ho AS FLOAT) AS hist_origin_delay, CAST(hr AS FLOAT) AS hist_route_delay,
       CAST(CASE WHEN ({C.federal_holiday_name_sql('fl_date')}) IS NOT NULL THEN 1 ELSE 0 END AS FLOAT) AS holiday_flag,
       CAST(CASE WHEN w IS NULL OR w = 0 THEN 1 ELSE 0 END AS FLOAT) AS is_clear,
       CAST(CASE WHEN w > 0 AND w < 15 THEN 1 ELSE 0 END AS FLOAT) AS is_showers,
       CAST(CASE WHEN w >= 15 AND w < 40 THEN 1 ELSE 0 END AS FLOAT) AS is_storm,
       CAST(CASE WHEN w >= 40 THEN 1 ELSE 0 END AS FLOAT) AS is_snow,
       hour, CAST(CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_bin,
       CAST(oc.n AS FLOAT) AS origin_congestion, CAST(dc.n AS FLOAT) AS dest_congestion,
       CAST(CASE WHEN d >= 15 THEN 1 ELSE 0 END AS FLOAT) AS delayed
FROM g JOIN oc ON g.co = oc.co JOIN dc ON g.cd = dc.cd
"""


#: The CSV feature table in plain SQL.
CSV_FLIGHT_FEATURES_SQL = _csv_features_sql()


def run_csv_flight_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store ``features`` and ``quarantine`` under ``out_dir``; returns the features."""
    out_dir = out_dir or T.output_dir(spark, "csv_flight_features")
    return write_csv_features(T.flight_csv_lines(spark, base_dir), f"{out_dir}/features", f"{out_dir}/quarantine")[0]


def run_feature_drift_by_month(spark, base_dir):
    return feature_drift_by_month(build_flight_features(T.flight_records(spark, base_dir)))
