import math
import os

import pytest

from contrail.operators import sketches as K
from contrail.plans import summaries as SU
from contrail.sources import tables as T
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_route_counts_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert assert_same(SU.run_approx_distinct_routes_per_origin(spark, base),
                       SU.APPROX_DISTINCT_ROUTES_PER_ORIGIN_SQL, base) > 0
    assert assert_same(SU.run_approx_top_routes_by_flights(spark, base),
                       SU.APPROX_TOP_ROUTES_BY_FLIGHTS_SQL, base) == 20


def _sorted_delays(base, key_sql):
    rows = duck(base).execute(f"""
        SELECT {key_sql} AS k, list(dep_delay ORDER BY dep_delay) AS v FROM flight_records
        WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay) GROUP BY 1""").fetchall()
    return {k: v for k, v in rows}


def _rank_ok(values, got, q):
    """got is a value of the group whose rank is within 1% of the group of the
    exact rank q * n, or is the nearest-rank value ceil(q * n) itself (for
    small groups no rank lies within 1% of a fractional q * n)."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n or r == max(1, math.ceil(q * n))
                               for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    truth = _sorted_delays(base, "airline_code")
    for r in SU.run_approx_delay_quantiles_by_airline(spark, base).collect():
        vals = truth[r["airline_code"]]
        assert r["flights"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[name], q), (r["airline_code"], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_medians_within_rank_error(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    truth = _sorted_delays(base, "origin || chr(1) || dest")
    rows = SU.run_approx_median_delay_by_route(spark, base).collect()
    assert len(rows) == len(truth)
    for r in rows:
        vals = truth[r["origin"] + chr(1) + r["dest"]]
        assert r["flights"] == len(vals)
        assert _rank_ok(vals, r["median_delay"], 0.5)


def test_sketch_distinct_is_close(spark, data_dir):
    records = T.flight_records(spark, os.path.join(data_dir, "sf0.01"))
    exact = {r["origin"]: r["destinations"] for r in K.distinct_destinations(records).collect()}
    for r in K.distinct_destinations(records, "sketch").collect():
        assert abs(r["destinations"] - exact[r["origin"]]) <= max(1, 0.1 * exact[r["origin"]])
