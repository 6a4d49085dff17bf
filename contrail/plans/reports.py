"""Delay reports over the flight records.

Each report follows the product's delay conventions (see
``contrail.functions.delays``): blank delays count as 0 minutes, NaN delays
are left out, and a flight is delayed at 15 minutes or more.  Reports are
single partial aggregations, so skewed keys are combined map-side before the
shuffle; rankings run only over the aggregated rows.

``run_<report>(spark, base_dir)`` reads the tables under ``base_dir`` and
returns the report; the ``*_SQL`` constants state the same result in plain SQL
over tables named like the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import federal_holiday_name_sql, is_federal_holiday
from contrail.functions.delays import delay_summary_aggs, with_delay_minutes
from contrail.functions.timeofday import hour_of, time_bin
from contrail.functions.weather import weather_band
from contrail.operators import stats as S
from contrail.sources import tables as T

# Shared SQL fragment: the usable rows with the zero-filled delay d.
USABLE_ROWS_SQL = """
  SELECT *, COALESCE(dep_delay, 0.0) AS d
  FROM flight_records WHERE dep_delay IS NULL OR NOT isnan(dep_delay)
"""


def _rows(records: DataFrame) -> DataFrame:
    return with_delay_minutes(records)


# --- top routes and origins -------------------------------------------------

def most_delayed_routes(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` directed routes with the highest mean delay, with flights."""
    totals = S.route_totals(_rows(records))
    return (S.route_history(totals, "avg_delay")
            .orderBy(F.desc("avg_delay"), "origin", "dest").limit(n)
            .select("origin", "dest", "flights", "avg_delay"))


MOST_DELAYED_ROUTES_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, dest, COUNT(*) AS flights, AVG(d) AS avg_delay
FROM r GROUP BY origin, dest
ORDER BY avg_delay DESC, origin, dest LIMIT 20
"""


def most_delayed_origins(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` origin airports with the highest mean delay, with flights."""
    totals = S.route_totals(_rows(records))
    return (S.origin_history(totals, "avg_delay")
            .orderBy(F.desc("avg_delay"), "origin").limit(n)
            .select("origin", "flights", "avg_delay"))


MOST_DELAYED_ORIGINS_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, COUNT(*) AS flights, AVG(d) AS avg_delay
FROM r GROUP BY origin ORDER BY avg_delay DESC, origin LIMIT 20
"""


def origin_delay_history(records: DataFrame) -> DataFrame:
    """Lookup table of the origin history feature: ``origin, flights, hist_origin_delay``."""
    return S.origin_history(S.route_totals(_rows(records)))


ORIGIN_DELAY_HISTORY_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, COUNT(*) AS flights, AVG(d) AS hist_origin_delay FROM r GROUP BY origin
"""


def route_delay_history(records: DataFrame) -> DataFrame:
    """Lookup table of the route history feature: ``origin, dest, flights, hist_route_delay``."""
    return S.route_history(S.route_totals(_rows(records)))


ROUTE_DELAY_HISTORY_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, dest, COUNT(*) AS flights, AVG(d) AS hist_route_delay
FROM r GROUP BY origin, dest
"""


# --- airlines ----------------------------------------------------------------

def delay_by_airline(records: DataFrame) -> DataFrame:
    """Every carrier code ranked by mean delay, worst first.

    Null codes form one group, ranked after equal means by code with nulls
    last.  The rank window runs over one row per carrier code.
    """
    agg = (_rows(records).groupBy("airline_code")
           .agg(F.count(F.lit(1)).alias("flights"), F.avg("d").alias("avg_delay")))
    w = Window.orderBy(F.desc("avg_delay"), F.asc_nulls_last("airline_code"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


DELAY_BY_AIRLINE_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
a AS (SELECT airline_code, COUNT(*) AS flights, AVG(d) AS avg_delay FROM r GROUP BY airline_code)
SELECT airline_code, flights, avg_delay,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_delay DESC, airline_code ASC NULLS LAST) AS INTEGER) AS rank
FROM a
"""


def airline_delay_scorecard(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier code: name, flights, mean delay, delayed and cancelled shares.

    The carrier table is a small dimension (one row per carrier), joined to
    the already aggregated rows.
    """
    agg = (_rows(records).groupBy("airline_code")
           .agg(F.count(F.lit(1)).alias("flights"), F.avg("d").alias("avg_delay"),
                (F.count_if(F.col("d") >= 15) / F.count(F.lit(1))).alias("delayed_share"),
                (F.count_if(F.col("cancelled") == 1.0) / F.count(F.lit(1))).alias("cancelled_share")))
    # No hint: the planner measures the carrier table and broadcasts it when small.
    names = carriers.select(F.col("airline_code").alias("__code"), "airline")
    return (agg.join(names, agg["airline_code"] == F.col("__code"), "left")
            .select("airline_code", "airline", "flights", "avg_delay",
                    "delayed_share", "cancelled_share"))


AIRLINE_DELAY_SCORECARD_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
a AS (SELECT airline_code, COUNT(*) AS flights, AVG(d) AS avg_delay,
             COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share,
             COUNT(*) FILTER (WHERE cancelled = 1.0) / COUNT(*) AS cancelled_share
      FROM r GROUP BY airline_code)
SELECT a.airline_code, c.airline, flights, avg_delay, delayed_share, cancelled_share
FROM a LEFT JOIN carriers c ON a.airline_code = c.airline_code
"""


def delay_by_airline_month(records: DataFrame) -> DataFrame:
    """Monthly trend per carrier code: flights, mean delay, delayed share, cancellations."""
    r = _rows(records).withColumn("month_start", F.trunc("fl_date", "month"))
    return (r.groupBy("airline_code", "month_start")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("d").alias("avg_delay"),
                 (F.count_if(F.col("d") >= 15) / F.count(F.lit(1))).alias("delayed_share"),
                 F.count_if(F.col("cancelled") == 1.0).alias("cancelled")))


DELAY_BY_AIRLINE_MONTH_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT airline_code, CAST(date_trunc('month', fl_date) AS DATE) AS month_start,
       COUNT(*) AS flights, AVG(d) AS avg_delay,
       COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share,
       COUNT(*) FILTER (WHERE cancelled = 1.0) AS cancelled
FROM r GROUP BY ALL
"""


def delay_rate_by_time_bin(records: DataFrame) -> DataFrame:
    """Delayed share per carrier code and time-of-day bin."""
    r = _rows(records).withColumn("time_bin", time_bin(hour_of("crs_dep_time")))
    return (r.groupBy("airline_code", "time_bin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("d") >= 15).alias("delayed"))
            .withColumn("delayed_share", F.col("delayed") / F.col("flights")))


DELAY_RATE_BY_TIME_BIN_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
h AS (SELECT *, CAST(trunc(COALESCE(crs_dep_time, 0) / 100) AS INTEGER) AS hour FROM r)
SELECT airline_code,
       CAST(CASE WHEN hour < 6 THEN 0 WHEN hour < 12 THEN 1 WHEN hour < 18 THEN 2 ELSE 3 END AS INTEGER) AS time_bin,
       COUNT(*) AS flights, COUNT(*) FILTER (WHERE d >= 15) AS delayed,
       COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM h GROUP BY ALL
"""


# --- calendar, time and distance ----------------------------------------------

def _summary_by(records: DataFrame, key: str, expr) -> DataFrame:
    return _rows(records).groupBy(expr.alias(key)).agg(*delay_summary_aggs())


def delay_by_hour(records: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed share per scheduled departure hour."""
    return _summary_by(records, "hour", hour_of("crs_dep_time"))


DELAY_BY_HOUR_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CAST(trunc(COALESCE(crs_dep_time, 0) / 100) AS INTEGER) AS hour, COUNT(*) AS flights,
       AVG(d) AS avg_delay, COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


def delay_by_month(records: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed share per calendar month, years pooled."""
    return _summary_by(records, "month", F.month("fl_date"))


DELAY_BY_MONTH_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CAST(month(fl_date) AS INTEGER) AS month, COUNT(*) AS flights,
       AVG(d) AS avg_delay, COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


def delay_by_weekday(records: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed share per weekday, Monday 0."""
    return _summary_by(records, "day_of_week", F.weekday("fl_date"))


DELAY_BY_WEEKDAY_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CAST(isodow(fl_date) - 1 AS INTEGER) AS day_of_week, COUNT(*) AS flights,
       AVG(d) AS avg_delay, COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


def delay_by_distance_band(records: DataFrame, width: int = 500) -> DataFrame:
    """Flights, mean delay and delayed share per distance band of ``width`` miles."""
    band = (F.floor(F.coalesce(F.col("distance"), F.lit(0.0)) / width) * width).cast("bigint")
    return _summary_by(records, "band_start", band)


DELAY_BY_DISTANCE_BAND_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CAST(floor(COALESCE(distance, 0) / 500) * 500 AS BIGINT) AS band_start, COUNT(*) AS flights,
       AVG(d) AS avg_delay, COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


def route_delay_trend_monthly(records: DataFrame) -> DataFrame:
    """Flights and mean delay per directed route and calendar month."""
    r = _rows(records).withColumn("month_start", F.trunc("fl_date", "month"))
    return (r.groupBy("origin", "dest", "month_start")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("d").alias("avg_delay")))


ROUTE_DELAY_TREND_MONTHLY_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, dest, CAST(date_trunc('month', fl_date) AS DATE) AS month_start,
       COUNT(*) AS flights, AVG(d) AS avg_delay
FROM r GROUP BY ALL
"""


def holiday_delay_comparison(records: DataFrame) -> DataFrame:
    """Delays on federal holidays (flag 1) against other days (flag 0).

    ``days`` counts distinct dates per flag; dates are grouped first so the
    distinct count works on one row per date rather than per flight.
    """
    per_day = (_rows(records)
               .groupBy("fl_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("sum_d"),
                    F.count_if(F.col("d") >= 15).alias("late"))
               .withColumn("holiday_flag", is_federal_holiday("fl_date").cast("int")))
    return (per_day.groupBy("holiday_flag")
            .agg(F.sum("n").alias("flights"), F.count(F.lit(1)).alias("days"),
                 (F.sum("sum_d") / F.sum("n")).alias("avg_delay"),
                 (F.sum("late") / F.sum("n")).alias("delayed_share")))


HOLIDAY_DELAY_COMPARISON_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CAST(CASE WHEN ({federal_holiday_name_sql('fl_date')}) IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
         AS holiday_flag,
       COUNT(*) AS flights, COUNT(DISTINCT fl_date) AS days, AVG(d) AS avg_delay,
       COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY 1
"""


def weather_band_delay_rates(records: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed share per weather band."""
    return _summary_by(records, "band", weather_band("delay_due_weather"))


WEATHER_BAND_DELAY_RATES_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT CASE WHEN delay_due_weather IS NULL OR delay_due_weather = 0 THEN 'clear'
            WHEN isnan(delay_due_weather) THEN 'none'
            WHEN delay_due_weather > 0 AND delay_due_weather < 15 THEN 'showers'
            WHEN delay_due_weather >= 15 AND delay_due_weather < 40 THEN 'storm'
            WHEN delay_due_weather >= 40 THEN 'snow' ELSE 'none' END AS band,
       COUNT(*) AS flights, AVG(d) AS avg_delay,
       COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


# --- airports ------------------------------------------------------------------

def airport_flight_counts(records: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code, every row counted.

    The records are aggregated once per route; departures and arrivals are
    sums over that route table (its exchange is shared by both sides), then
    joined as one row per code.
    """
    routes = records.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    dep = routes.groupBy(F.col("origin").alias("airport")).agg(F.sum("n").alias("departures"))
    arr = routes.groupBy(F.col("dest").alias("airport")).agg(F.sum("n").alias("arrivals"))
    return (dep.join(arr, "airport", "full_outer")
            .select("airport",
                    F.coalesce("departures", F.lit(0).cast("bigint")).alias("departures"),
                    F.coalesce("arrivals", F.lit(0).cast("bigint")).alias("arrivals")))


AIRPORT_FLIGHT_COUNTS_SQL = """
WITH dep AS (SELECT origin AS airport, COUNT(*) AS departures FROM flight_records GROUP BY 1),
arr AS (SELECT dest AS airport, COUNT(*) AS arrivals FROM flight_records GROUP BY 1)
SELECT COALESCE(dep.airport, arr.airport) AS airport,
       COALESCE(departures, 0) AS departures, COALESCE(arrivals, 0) AS arrivals
FROM dep FULL OUTER JOIN arr ON dep.airport = arr.airport
"""


def top_airports(records: DataFrame, n: int = S.TOP_N) -> DataFrame:
    """The ``n`` busiest origins and destinations with their ranks."""
    stats = S.DelayStatistics(_rows(records), top_n=n)
    o = stats.top_origins.select(F.lit("origin").alias("role"), "airport", "rank", "flights")
    d = stats.top_dests.select(F.lit("dest").alias("role"), "airport", "rank", "flights")
    return o.unionByName(d)


TOP_AIRPORTS_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
c AS (SELECT 'origin' AS role, origin AS airport, COUNT(*) AS flights FROM r GROUP BY 2
      UNION ALL SELECT 'dest', dest, COUNT(*) FROM r GROUP BY 2),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY role ORDER BY flights DESC, airport) AS INTEGER) AS rank FROM c)
SELECT role, airport, rank, flights FROM k WHERE rank <= 30
"""


def capped_airport_congestion(records: DataFrame, n: int = S.TOP_N) -> DataFrame:
    """Rows per capped airport and role; airports outside the top ``n`` are 'other'."""
    stats = S.DelayStatistics(_rows(records), top_n=n)
    o = stats.origin_congestion.select(F.lit("origin").alias("role"), "airport", "congestion")
    d = stats.dest_congestion.select(F.lit("dest").alias("role"), "airport", "congestion")
    return o.unionByName(d)


CAPPED_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
c AS (SELECT 'origin' AS role, origin AS airport, COUNT(*) AS flights FROM r GROUP BY 2
      UNION ALL SELECT 'dest', dest, COUNT(*) FROM r GROUP BY 2),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY role ORDER BY flights DESC, airport) AS rank FROM c)
"""

CAPPED_AIRPORT_CONGESTION_SQL = CAPPED_SQL + """
SELECT role, CASE WHEN rank <= 30 THEN airport ELSE 'other' END AS airport,
       SUM(flights)::BIGINT AS congestion
FROM k GROUP BY ALL
"""


def hub_congestion_vs_delay(records: DataFrame, n: int = S.TOP_N) -> DataFrame:
    """Mean delay and delayed share per capped origin, with its traffic count."""
    rows = _rows(records)
    stats = S.DelayStatistics(rows, top_n=n)
    capped = S.cap_column(rows, "origin", stats.top_origins)
    return (capped.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("congestion"), F.avg("d").alias("avg_delay"),
                 (F.count_if(F.col("d") >= 15) / F.count(F.lit(1))).alias("delayed_share")))


HUB_CONGESTION_VS_DELAY_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
c AS (SELECT origin, COUNT(*) AS flights FROM r GROUP BY 1),
k AS (SELECT origin FROM c ORDER BY flights DESC, origin LIMIT 30)
SELECT CASE WHEN k.origin IS NOT NULL THEN r.origin ELSE 'other' END AS origin,
       COUNT(*) AS congestion, AVG(d) AS avg_delay,
       COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r LEFT JOIN k ON r.origin = k.origin GROUP BY 1
"""


def class_balance(records: DataFrame) -> DataFrame:
    """Rows per delay class, the minority class and the majority/minority ratio."""
    counts = (_rows(records).agg(F.count_if(F.col("d") < 15).alias("on_time"),
                                 F.count_if(F.col("d") >= 15).alias("delayed")))
    return counts.select(
        "on_time", "delayed",
        F.when(F.col("delayed") < F.col("on_time"), 1).otherwise(0).cast("int").alias("minority_class"),
        F.when((F.col("on_time") > 0) & (F.col("delayed") > 0),
               F.greatest("on_time", "delayed") / F.least("on_time", "delayed")).alias("ratio"))


CLASS_BALANCE_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL}),
c AS (SELECT COUNT(*) FILTER (WHERE d < 15) AS on_time, COUNT(*) FILTER (WHERE d >= 15) AS delayed FROM r)
SELECT on_time, delayed, CAST(CASE WHEN delayed < on_time THEN 1 ELSE 0 END AS INTEGER) AS minority_class,
       CASE WHEN on_time > 0 AND delayed > 0 THEN greatest(on_time, delayed) / least(on_time, delayed) END AS ratio
FROM c
"""


def write_history_tables(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the origin and route history lookup tables for later scoring, and return both as stored."""
    return (T.store(origin_delay_history(records), f"{out_dir}/origin_delay_history"),
            T.store(route_delay_history(records), f"{out_dir}/route_delay_history"))


# --- causes and cancellations -----------------------------------------------------

#: Delay cause columns of the on-time records, in the order the files list them.
CAUSE_COLUMNS = ["delay_due_carrier", "delay_due_weather", "delay_due_nas",
                 "delay_due_security", "delay_due_late_aircraft"]


def delay_cause_breakdown(records: DataFrame) -> DataFrame:
    """Per carrier code: late arrivals and the share of their cause minutes by cause.

    Cause minutes are reported only for arrivals 15 or more minutes late; a
    carrier whose late arrivals report no minutes gets null shares.
    """
    late = records.filter((F.col("arr_delay") >= 15) & ~F.isnan("arr_delay"))
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in CAUSE_COLUMNS]
    agg = late.groupBy("airline_code").agg(F.count(F.lit(1)).alias("late_arrivals"), *sums)
    total = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    shares = [F.when(total > 0, F.col(c) / total).alias(c.replace("delay_due_", "") + "_share")
              for c in CAUSE_COLUMNS]
    return agg.select("airline_code", "late_arrivals", total.alias("cause_minutes"), *shares)


DELAY_CAUSE_BREAKDOWN_SQL = """
WITH a AS (SELECT airline_code, COUNT(*) AS late_arrivals,
                  SUM(COALESCE(delay_due_carrier, 0)) AS c, SUM(COALESCE(delay_due_weather, 0)) AS w,
                  SUM(COALESCE(delay_due_nas, 0)) AS n, SUM(COALESCE(delay_due_security, 0)) AS s,
                  SUM(COALESCE(delay_due_late_aircraft, 0)) AS l
           FROM flight_records WHERE arr_delay >= 15 AND NOT isnan(arr_delay) GROUP BY 1)
SELECT airline_code, late_arrivals, c + w + n + s + l AS cause_minutes,
       CASE WHEN c + w + n + s + l > 0 THEN c / (c + w + n + s + l) END AS carrier_share,
       CASE WHEN c + w + n + s + l > 0 THEN w / (c + w + n + s + l) END AS weather_share,
       CASE WHEN c + w + n + s + l > 0 THEN n / (c + w + n + s + l) END AS nas_share,
       CASE WHEN c + w + n + s + l > 0 THEN s / (c + w + n + s + l) END AS security_share,
       CASE WHEN c + w + n + s + l > 0 THEN l / (c + w + n + s + l) END AS late_aircraft_share
FROM a
"""


def cancellations_by_cause(records: DataFrame) -> DataFrame:
    """Cancelled legs per carrier code, month and cancellation code, with the
    share of the carrier's legs that month."""
    r = records.withColumn("month_start", F.trunc("fl_date", "month"))
    legs = r.groupBy("airline_code", "month_start").agg(F.count(F.lit(1)).alias("legs"))
    cancelled = (r.filter(F.col("cancelled") == 1.0)
                 .groupBy("airline_code", "month_start", "cancellation_code")
                 .agg(F.count(F.lit(1)).alias("cancelled")))
    keys = (cancelled["airline_code"].eqNullSafe(legs["airline_code"])
            & (cancelled["month_start"] == legs["month_start"]))
    return cancelled.join(legs, keys).select(
        cancelled["airline_code"], cancelled["month_start"], "cancellation_code", "cancelled",
        (F.col("cancelled") / F.col("legs")).alias("cancelled_share"))


CANCELLATIONS_BY_CAUSE_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', fl_date) AS DATE) AS month_start FROM flight_records),
l AS (SELECT airline_code, month_start, COUNT(*) AS legs FROM r GROUP BY 1, 2),
c AS (SELECT airline_code, month_start, cancellation_code, COUNT(*) AS cancelled
      FROM r WHERE cancelled = 1.0 GROUP BY 1, 2, 3)
SELECT c.airline_code, c.month_start, c.cancellation_code, c.cancelled, c.cancelled / l.legs AS cancelled_share
FROM c JOIN l ON c.airline_code IS NOT DISTINCT FROM l.airline_code AND c.month_start = l.month_start
"""


def delay_by_route_hour(records: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed share per directed route and scheduled
    departure hour, to see which hours drive a route's average."""
    r = _rows(records).withColumn("hour", hour_of("crs_dep_time"))
    return r.groupBy("origin", "dest", "hour").agg(*delay_summary_aggs())


DELAY_BY_ROUTE_HOUR_SQL = f"""
WITH r AS ({USABLE_ROWS_SQL})
SELECT origin, dest, CAST(trunc(COALESCE(crs_dep_time, 0) / 100) AS INTEGER) AS hour, COUNT(*) AS flights,
       AVG(d) AS avg_delay, COUNT(*) FILTER (WHERE d >= 15) / COUNT(*) AS delayed_share
FROM r GROUP BY ALL
"""


def carrier_service_violations(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Records flown by a listed carrier outside its service window (before
    ``first_service`` or after ``last_service``), per carrier and month.

    The carrier table is a small dimension; the planner broadcasts it after
    checking its size.
    """
    window = carriers.select(F.col("airline_code").alias("__code"), "first_service", "last_service")
    joined = records.join(window, records["airline_code"] == F.col("__code"), "inner")
    outside = (F.col("fl_date") < F.col("first_service")) | (
        F.col("last_service").isNotNull() & (F.col("fl_date") > F.col("last_service")))
    return (joined.filter(outside)
            .groupBy("airline_code", F.trunc("fl_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("fl_date").alias("first_date"),
                 F.max("fl_date").alias("last_date")))


CARRIER_SERVICE_VIOLATIONS_SQL = """
SELECT r.airline_code, CAST(date_trunc('month', r.fl_date) AS DATE) AS month_start, COUNT(*) AS records,
       MIN(r.fl_date) AS first_date, MAX(r.fl_date) AS last_date
FROM flight_records r JOIN carriers c ON r.airline_code = c.airline_code
WHERE r.fl_date < c.first_service OR (c.last_service IS NOT NULL AND r.fl_date > c.last_service)
GROUP BY 1, 2
"""


# --- entry points: (spark, base_dir) -> DataFrame --------------------------------

def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.flight_records(spark, base_dir)


def run_most_delayed_routes(spark, base_dir):
    return most_delayed_routes(_records(spark, base_dir))


def run_most_delayed_origins(spark, base_dir):
    return most_delayed_origins(_records(spark, base_dir))


def run_origin_delay_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lookup table under ``out_dir`` and return it."""
    out_dir = out_dir or T.output_dir(spark, "origin_delay_history")
    return T.store(origin_delay_history(_records(spark, base_dir)), f"{out_dir}/origin_delay_history")


def run_route_delay_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lookup table under ``out_dir`` and return it."""
    out_dir = out_dir or T.output_dir(spark, "route_delay_history")
    return T.store(route_delay_history(_records(spark, base_dir)), f"{out_dir}/route_delay_history")


def run_delay_by_airline(spark, base_dir):
    return delay_by_airline(_records(spark, base_dir))


def run_airline_delay_scorecard(spark, base_dir):
    return airline_delay_scorecard(_records(spark, base_dir), T.carriers(spark, base_dir))


def run_delay_by_airline_month(spark, base_dir):
    return delay_by_airline_month(_records(spark, base_dir))


def run_delay_rate_by_time_bin(spark, base_dir):
    return delay_rate_by_time_bin(_records(spark, base_dir))


def run_delay_by_hour(spark, base_dir):
    return delay_by_hour(_records(spark, base_dir))


def run_delay_by_month(spark, base_dir):
    return delay_by_month(_records(spark, base_dir))


def run_delay_by_weekday(spark, base_dir):
    return delay_by_weekday(_records(spark, base_dir))


def run_delay_by_distance_band(spark, base_dir):
    return delay_by_distance_band(_records(spark, base_dir))


def run_route_delay_trend_monthly(spark, base_dir):
    return route_delay_trend_monthly(_records(spark, base_dir))


def run_holiday_delay_comparison(spark, base_dir):
    return holiday_delay_comparison(_records(spark, base_dir))


def run_weather_band_delay_rates(spark, base_dir):
    return weather_band_delay_rates(_records(spark, base_dir))


def run_airport_flight_counts(spark, base_dir):
    return airport_flight_counts(_records(spark, base_dir))


def run_top_airports(spark, base_dir):
    return top_airports(_records(spark, base_dir))


def run_capped_airport_congestion(spark, base_dir):
    return capped_airport_congestion(_records(spark, base_dir))


def run_hub_congestion_vs_delay(spark, base_dir):
    return hub_congestion_vs_delay(_records(spark, base_dir))


def run_class_balance(spark, base_dir):
    return class_balance(_records(spark, base_dir))


def run_delay_cause_breakdown(spark, base_dir):
    return delay_cause_breakdown(_records(spark, base_dir))


def run_cancellations_by_cause(spark, base_dir):
    return cancellations_by_cause(_records(spark, base_dir))


def run_delay_by_route_hour(spark, base_dir):
    return delay_by_route_hour(_records(spark, base_dir))


def run_carrier_service_violations(spark, base_dir):
    return carrier_service_violations(_records(spark, base_dir), T.carriers(spark, base_dir))
