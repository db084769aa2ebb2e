"""Compare sketch-based approximations with exact counts and ranks."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from roadstead.operators.traffic import find_heavy_hitter_vessels
from roadstead.queries import dwell, inputs, reports, risk, vessels
from tests.comparison import assert_rows, fetch_rows


@pytest.fixture(params=["medium_dataset", "awkward_dataset", "empty_dataset"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_within_rank_error(estimates, quantiles, values, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert min(values) - 1e-12 <= estimate <= max(values) + 1e-12
        assert (
            sum(value < estimate for value in values)
            <= (quantile + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - rank_error) * len(values) - 1
        )


def test_approx_risk_quantiles_are_within_rank_error(spark, folder):
    from_clause = f"FROM ({inputs.FEED_ROWS_SQL}) WHERE time NOTNULL AND total_system_risk NOTNULL"
    period_expr = "unnest([strftime(time, '%Y-%m-%d'), 'all'])"
    risks_by_period = group_by_key(
        fetch_rows(folder, f"SELECT {period_expr}, total_system_risk {from_clause}")
    )
    actual = reports.approx_risk_quantiles(spark, folder).orderBy("pct").collect()
    estimates = group_by_key((row.period, row) for row in actual)
    assert estimates.keys() == risks_by_period.keys()
    for period, rows in estimates.items():
        assert [(row.pct, row.n) for row in rows] == [
            (p, len(risks_by_period[period])) for p in (33, 66, 90)
        ]
        assert_within_rank_error(
            [row.threshold for row in rows],
            (0.33, 0.66, 0.9),
            risks_by_period[period],
            0.001,
        )


def test_approx_risk_labels_match_estimated_thresholds(spark, folder):
    actual = risk.approx_risk_labels(spark, folder).collect()
    expected_sql = (
        f"SELECT port_id, time, total_system_risk FROM ({risk.LABELLED_ARCHIVE_SQL})"
    )
    assert_rows([row[:3] for row in actual], fetch_rows(folder, expected_sql))
    total_risks = [
        row.total_system_risk for row in actual if row.total_system_risk is not None
    ]
    if total_risks:
        (thresholds,) = {
            (row.elevated_cut, row.critical_cut, row.high_cut) for row in actual
        }
        assert_within_rank_error(thresholds, (0.33, 0.66, 0.9), total_risks, 0.001)
    for _, _, total_risk, *thresholds, flag, status in actual:
        elevated, critical, high = (
            total_risk is not None and total_risk > threshold
            for threshold in thresholds
        )
        assert (flag, status) == (
            high,
            ["STABLE", "ELEVATED", "CRITICAL"][elevated + critical],
        )


def test_approx_dwell_percentiles_are_within_rank_error(spark, folder):
    from_clause = f"FROM ({dwell.PING_DWELL_SQL}) WHERE is_stationary = 1 AND dwell_time IS NOT NULL"
    dwell_by_port = group_by_key(
        fetch_rows(folder, f"SELECT port_id, dwell_time {from_clause}")
    )
    actual = dwell.approx_dwell_percentiles(spark, folder).collect()
    expected_stats = [
        (port, len(values), max(values)) for port, values in dwell_by_port.items()
    ]
    assert_rows([(row.port_id, row.n, row.max_dwell) for row in actual], expected_stats)
    for row in actual:
        assert_within_rank_error(
            (row.p50, row.p90, row.p99),
            (0.5, 0.9, 0.99),
            dwell_by_port[row.port_id],
            0.005,
        )


def test_approx_distinct_vessel_counts_are_within_tolerance(spark, folder):
    pings_sql = (
        f"SELECT port_id, time::DATE, vessel_id FROM ({inputs.IN_PORT_PINGS_SQL})"
    )
    ids_by_port_day = group_by_key(
        ((port, day), vessel) for port, day, vessel in fetch_rows(folder, pings_sql)
    )
    actual = vessels.approx_distinct_vessels(spark, folder).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(ids)) for key, ids in ids_by_port_day.items()],
    )
    for port, day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7), strict=True):
            ids = {
                vessel
                for n in range(window_days)
                for vessel in ids_by_port_day[port, day - timedelta(days=n)]
            }
            assert estimate >= 1
            assert abs(estimate - len(ids)) <= max(2, 0.05 * len(ids))


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder):
    exact_counts = Counter(
        mmsi for (mmsi,) in fetch_rows(folder, "SELECT mmsi FROM ais_pings")
    )
    del exact_counts[None]
    total = exact_counts.total()
    actual = vessels.approx_heavy_vessels(spark, folder).collect()
    reported_ids = {row.vessel_id for row in actual}
    assert {
        vessel for vessel, pings in exact_counts.items() if pings >= 0.01 * total
    } <= reported_ids
    for vessel, estimate, total_pings in actual:
        assert total_pings == total
        assert exact_counts[vessel] >= 0.008 * total
        assert abs(estimate - exact_counts[vessel]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    mmsi_expr = "if(id % 100 = 0, 'heavy', if(id % 130 = 1, 'light', string(id)))"
    (heavy_hitter,) = find_heavy_hitter_vessels(
        spark.range(400_000).selectExpr(f"{mmsi_expr} AS mmsi")
    ).collect()
    assert heavy_hitter.vessel_id == "heavy"
    assert heavy_hitter.estimated_pings == pytest.approx(4000, abs=400)
