import os

import pytest

from contrail.plans import features as FT
from tests.oracle import assert_same

CASES = {
    "build_flight_features": (FT.run_build_flight_features, FT.BUILD_FLIGHT_FEATURES_SQL),
    "build_baseline_features": (FT.run_build_baseline_features, FT.BUILD_BASELINE_FEATURES_SQL),
    "calendar_features": (FT.run_calendar_features, FT.CALENDAR_FEATURES_SQL),
    "federal_holiday_flags": (FT.run_federal_holiday_flags, FT.FEDERAL_HOLIDAY_FLAGS_SQL),
    "weather_band_flags": (FT.run_weather_band_flags, FT.WEATHER_BAND_FLAGS_SQL),
    "departure_time_features": (FT.run_departure_time_features, FT.DEPARTURE_TIME_FEATURES_SQL),
    "delay_labels": (FT.run_delay_labels, FT.DELAY_LABELS_SQL),
    "train_only_history_features": (FT.run_train_only_history_features, FT.TRAIN_ONLY_HISTORY_FEATURES_SQL),
    "schedule_features": (FT.run_schedule_features, FT.SCHEDULE_FEATURES_SQL),
    "schedule_unknown_categories": (FT.run_schedule_unknown_categories, FT.SCHEDULE_UNKNOWN_CATEGORIES_SQL),
    "category_index": (FT.run_category_index, FT.CATEGORY_INDEX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feature_matches_sql(spark, data_dir, name, folder):
    run, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    assert assert_same(run(spark, base), sql, base, tol=1e-6) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_features_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert assert_same(FT.run_csv_flight_features(spark, base), FT.CSV_FLIGHT_FEATURES_SQL, base, tol=1e-6) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_drift_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert assert_same(FT.run_feature_drift_by_month(spark, base), FT.FEATURE_DRIFT_BY_MONTH_SQL, base,
                       tol=1e-9) == 60


def test_joins_keep_the_row_count(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    records = FT.T.flight_records(spark, base)
    usable = records.filter(~FT.F.isnan("dep_delay")).count()
    assert FT.run_build_flight_features(spark, base).count() == usable
    assert FT.run_build_baseline_features(spark, base).count() == usable
    assert FT.run_schedule_features(spark, base).count() == FT.T.flight_schedule(spark, base).count()
