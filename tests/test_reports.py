import os

import pytest

from contrail.plans import reports as R
from tests.oracle import assert_same

CASES = {
    "most_delayed_routes": (R.run_most_delayed_routes, R.MOST_DELAYED_ROUTES_SQL),
    "most_delayed_origins": (R.run_most_delayed_origins, R.MOST_DELAYED_ORIGINS_SQL),
    "origin_delay_history": (R.run_origin_delay_history, R.ORIGIN_DELAY_HISTORY_SQL),
    "route_delay_history": (R.run_route_delay_history, R.ROUTE_DELAY_HISTORY_SQL),
    "delay_by_airline": (R.run_delay_by_airline, R.DELAY_BY_AIRLINE_SQL),
    "airline_delay_scorecard": (R.run_airline_delay_scorecard, R.AIRLINE_DELAY_SCORECARD_SQL),
    "delay_by_airline_month": (R.run_delay_by_airline_month, R.DELAY_BY_AIRLINE_MONTH_SQL),
    "delay_rate_by_time_bin": (R.run_delay_rate_by_time_bin, R.DELAY_RATE_BY_TIME_BIN_SQL),
    "delay_by_hour": (R.run_delay_by_hour, R.DELAY_BY_HOUR_SQL),
    "delay_by_month": (R.run_delay_by_month, R.DELAY_BY_MONTH_SQL),
    "delay_by_weekday": (R.run_delay_by_weekday, R.DELAY_BY_WEEKDAY_SQL),
    "delay_by_distance_band": (R.run_delay_by_distance_band, R.DELAY_BY_DISTANCE_BAND_SQL),
    "route_delay_trend_monthly": (R.run_route_delay_trend_monthly, R.ROUTE_DELAY_TREND_MONTHLY_SQL),
    "holiday_delay_comparison": (R.run_holiday_delay_comparison, R.HOLIDAY_DELAY_COMPARISON_SQL),
    "weather_band_delay_rates": (R.run_weather_band_delay_rates, R.WEATHER_BAND_DELAY_RATES_SQL),
    "airport_flight_counts": (R.run_airport_flight_counts, R.AIRPORT_FLIGHT_COUNTS_SQL),
    "top_airports": (R.run_top_airports, R.TOP_AIRPORTS_SQL),
    "capped_airport_congestion": (R.run_capped_airport_congestion, R.CAPPED_AIRPORT_CONGESTION_SQL),
    "hub_congestion_vs_delay": (R.run_hub_congestion_vs_delay, R.HUB_CONGESTION_VS_DELAY_SQL),
    "class_balance": (R.run_class_balance, R.CLASS_BALANCE_SQL),
    "delay_cause_breakdown": (R.run_delay_cause_breakdown, R.DELAY_CAUSE_BREAKDOWN_SQL),
    "cancellations_by_cause": (R.run_cancellations_by_cause, R.CANCELLATIONS_BY_CAUSE_SQL),
    "delay_by_route_hour": (R.run_delay_by_route_hour, R.DELAY_BY_ROUTE_HOUR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, name, folder):
    run, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    n = assert_same(run(spark, base), sql, base)
    assert n > 0


def test_carrier_service_violations_match_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assert_same(R.run_carrier_service_violations(spark, base), R.CARRIER_SERVICE_VIOLATIONS_SQL, base)
