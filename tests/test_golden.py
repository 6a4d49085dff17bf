"""Hand-worked cases.  All flights below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from contrail.operators import stats as S
from contrail.plans import features as FT

HEADER = ",".join(f"C{i}" for i in range(29))


def _line(date, airline, origin, dest, crs, delay, distance, weather, n_fields=29):
    values = [""] * n_fields
    for i, v in [(0, date), (3, airline), (6, origin), (8, dest), (10, crs), (12, delay),
                 (26, distance), (28, weather)]:
        if i < n_fields:
            values[i] = v
    return ",".join(values)


GOLDEN = [
    _line("2021-01-18", "AA", "JFK", "LAX", "559", "15", "2475", ""),
    _line("2021-07-04", "AA", "JFK", "LAX", "600", "14", "2475", "0"),
    _line("2021-07-05", "B6", "JFK", "BOS", "1159", "", "187", "14.9"),
    _line("2021-11-25", "B6", "BOS", "JFK", "1200", "-5", "187", "15"),
    _line("2021-05-31", "DL", "BOS", "JFK", "1800", "60", "", "40"),
    _line("2021-02-30", "DL", "LAX", "JFK", "2400", "20", "2475", "-1"),
    _line("2019-6-19", "DL", "LAX", "JFK", "", "0", "2475", "abc"),
    # A short row: counts in the history means but gives no feature row.
    _line("2021-03-01", "AA", "JFK", "LAX", "900", "31", "", "", n_fields=20),
    # Rejected for its distance: counts in the history means too.
    _line("2021-03-02", "AA", "JFK", "LAX", "900", "999", "abc", ""),
]

# month, day_of_week, federal holiday, hour, time_bin, band, origin mean, route mean, delayed
EXPECTED = [
    (1, 0, 1, 5, 0, "clear", 211.8, 264.75, 1),
    (7, 6, 1, 6, 1, "clear", 211.8, 264.75, 0),
    (7, 0, 0, 11, 1, "showers", 211.8, 0.0, 0),
    (11, 3, 1, 12, 2, "storm", 27.5, 27.5, 0),
    (5, 0, 1, 18, 3, "snow", 27.5, 27.5, 1),
    (0, 0, 0, 24, 3, "none", 10.0, 10.0, 1),
    (6, 2, 1, 0, 0, "clear", 10.0, 10.0, 0),
]


@pytest.fixture(scope="module")
def golden_lines(spark):
    texts = [HEADER] + GOLDEN
    rows = [(i + 1, "golden.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_golden_rows_from_csv(spark, golden_lines):
    got = {r["line_id"]: r for r in FT.csv_flight_features(golden_lines).collect()}
    assert sorted(got) == list(range(2, 9))
    bands = ["is_clear", "is_showers", "is_storm", "is_snow"]
    for line_id, (month, dow, hol, hour, tbin, band, ho, hr, late) in zip(range(2, 9), EXPECTED):
        r = got[line_id]
        assert (r["month"], r["day_of_week"], r["holiday_flag"]) == (month, dow, hol), line_id
        assert (r["hour"], r["time_bin"], r["delayed"]) == (hour, tbin, late), line_id
        assert r["hist_origin_delay"] == pytest.approx(ho) and r["hist_route_delay"] == pytest.approx(hr)
        flags = [b for b in bands if r[b] == 1.0]
        assert flags == ([] if band == "none" else [f"is_{band}"]), line_id


def test_federal_holidays_of_2021(spark):
    records = spark.createDataFrame([(dt.date(2021, 3, 3),)], "fl_date date")
    got = sorted(r["holiday_date"] for r in FT.federal_holiday_flags(records).collect())
    want = [dt.date(2021, m, d) for m, d in [(1, 1), (1, 18), (2, 15), (5, 31), (6, 19), (7, 4),
                                              (9, 6), (10, 11), (11, 11), (11, 25), (12, 25)]]
    assert got == want


def test_every_year_has_eleven_holidays(spark):
    records = spark.createDataFrame([(dt.date(y, 6, 1),) for y in range(1990, 2041)], "fl_date date")
    counts = FT.federal_holiday_flags(records).groupBy("year").count()
    assert {r["count"] for r in counts.collect()} == {11}


def test_encoding_orders_by_frequency_and_zeroes_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = Pipeline(stages=[StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep"),
                             OneHotEncoder(inputCol="i", outputCol="o", dropLast=True)]).fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",)], "v string")
    out = {r["v"]: (r["i"], r["o"]) for r in
           model.transform(test).select("v", "i", vector_to_array("o").alias("o")).collect()}
    assert {k: v[0] for k, v in out.items()} == {"c": 0.0, "a": 1.0, "b": 2.0, "zz": 3.0}
    assert out["zz"][1] == [0.0, 0.0, 0.0] and out["a"][1] == [0.0, 1.0, 0.0]


def test_baseline_holiday_is_fixed_dates_only(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 18),), (dt.date(2021, 7, 4),), (None,)], "d date")
    got = [r[0] for r in df.select(FT.C.is_fixed_holiday("d")).collect()]
    assert got == [0, 1, 0]
