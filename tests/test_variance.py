"""Tests for the variance operators against a hand-calculated variance bridge."""

from datetime import datetime

import pytest

from tallybridge.operators import feed, variance
from tests.tables import make_df, report, values

WEEKLY_REPORT_ROWS = [
    report("U1", 1, 100, 90, 2.1),
    report("U1", 5, 100, 110, 2.2),
    report("U1", 6, 100, 100, 1.9),
    report("U2", 5, 0, 10, 2, region="West"),
    report("U2", 6, 50, 40, 2.5, region="West"),
    report("U3", 5, 80, 0, 2, active_flag=False),
    report("U3", 6, 80, 0, 2, active_flag=False),
]
ROSTER_ROWS = [
    {"unit_id": unit, "network_id": 1, "onboard_week": week}
    for unit, week in [("U1", 0), ("U2", 4), ("U3", 0)]
]


@pytest.fixture(scope="module")
def weekly(spark):
    return make_df(spark, "unit_weekly", WEEKLY_REPORT_ROWS)


@pytest.fixture(scope="module")
def roster(spark):
    return make_df(spark, "unit_roster", ROSTER_ROWS)


def test_plan_vs_actual_computes_weekly_cost_variance(weekly):
    columns = ("week_num", "plan_cost", "actual_cost", "cost_variance", "variance_pct")
    assert values(variance.plan_vs_actual(weekly, by=()), *columns) == [
        (1, 200, 189, -11, -5.5),
        (5, 360, 262, -98, -27.22),
        (6, 460, 290, -170, -36.96),
    ]


def test_bridge_decomposes_variance_into_effects(weekly):
    assert values(
        variance.variance_bridge(weekly),
        "week_num",
        *variance.EFFECT_COLUMNS,
        "residual"
    ) == [
        (1, -20, 10, -1, 0),
        (5, -120, 20, 2, 0),
        (6, -180, 15, -5, 0),
    ]


def test_cost_adjustment_changes_only_residual(spark):
    adjusted_df = make_df(
        spark, "unit_weekly", [report("U1", 1, 100, 90, 2.1, actual_cost=196)]
    )
    result = values(
        variance.variance_bridge(adjusted_df), *variance.EFFECT_COLUMNS, "residual"
    )
    assert result == [(-20, 10, -1, 7)]


@pytest.mark.parametrize("by", [variance.NETWORK_KEY, ()])
def test_worst_units_are_ranked_over_trailing_four_weeks(weekly, by):
    worst_df = variance.worst_units(
        variance.aggregate_recent_unit_variances(weekly, by=by), by=by
    )
    assert values(worst_df.drop(*by)) == [
        (1, "U1", "East", 32, 10, 0.05),
        (2, "U2", "West", 20, 0, 0.25),
        (3, "U3", "East", -320, -160, 0),
    ]


def test_trailing_window_ends_at_latest_week_per_network(spark):
    weekly_df = make_df(
        spark, "unit_weekly", [*WEEKLY_REPORT_ROWS, report("U9", 1, network_id=2)]
    )
    result = values(
        variance.filter_trailing_weeks(weekly_df, weeks=1), "network_id", "week_num"
    )
    assert set(result) == {(1, 6), (2, 1)}


def test_churn_impact(weekly):
    assert values(variance.churn_impact(weekly, by=())) == [("U3", "East", 5, 6, 320)]


def test_rate_trend_is_unweighted_and_includes_inactive_units(weekly):
    trend = values(variance.rate_trend(weekly), "region", "week_num", "avg_actual_rate")
    assert [rate for *_, rate in trend] == [2.1, 2.1, 1.95, 2, 2.5]


def test_ramp_performance_starts_at_week_one_and_is_null_for_zero_plan(weekly, roster):
    ramp_df = variance.ramp_performance(weekly, roster)
    assert values(ramp_df, "unit_id", "weeks_since_onboard", "pct_of_plan") == [
        ("U2", 1, None),
        ("U2", 2, 80),
    ]


def test_waterfall_accepts_reports_or_weekly_totals(weekly):
    for source_df in (weekly, variance.aggregate_bridge_totals(weekly, ["week_num"])):
        assert values(
            variance.bridge_waterfall(source_df, by=()).drop("variance_pct")
        ) == [
            (1, "plan", 1020, 1020),
            (2, "volume", -320, 700),
            (3, "rate", 45, 745),
            (4, "interaction", -4, 741),
            (5, "residual", 0, 741),
            (6, "actual", 741, 741),
        ]


def test_summary_identifies_driver_and_offset_and_breaks_ties_in_bridge_order(spark):
    reports = [
        report("U1", 1, 100, 90, 2.2),
        report("U1", 2),
        report("U1", 3, 100, 101, 3),
    ]
    summary_df = variance.variance_summary(
        make_df(spark, "unit_weekly", reports), by=()
    )
    assert values(summary_df) == [
        (1, -2, True, "volume", -20, "rate", 20),
        (2, 0, True, None, 0, None, None),
        (3, 103, False, "rate", 100, None, None),
    ]


def test_rate_concentration_share_is_relative_to_all_overpaid_units(weekly):
    top_unit_df = variance.rate_concentration(
        variance.aggregate_recent_unit_variances(weekly), k=1
    )
    assert values(top_unit_df, "unit_id", "rate_effect", "share_pct") == [
        ("U2", 25, pytest.approx(100 * 25 / 35))
    ]


def test_deduplication_keeps_latest_report_and_breaks_ties_by_highest_id(spark):
    versions = [
        (9, datetime(2025, 2, 1)),
        (3, datetime(2025, 3, 1)),
        (4, datetime(2025, 3, 1)),
    ]
    reports = [
        report("U1", 1, report_id=key, reported_at=ts, actual_cost=key)
        for key, ts in versions
    ]
    weekly_df = make_df(spark, "unit_weekly", reports * 2)
    assert values(feed.latest_reports(weekly_df), "report_id") == [(4,)]
    assert values(feed.restatement_impact(weekly_df)) == [(1, 1, 1, 1, 9, 4, -5, 5)]


def test_feed_audit_counts_each_type_of_data_quality_issue(spark, roster):
    duplicate_report = report("U1", 1)
    reports = [
        duplicate_report,
        duplicate_report,
        report("U1", 2, week_start=None),
        report("U1", 2, active_flag=False),
        report("U1", 5, actual_cost=200.11, week_start=None),
        report("U1", 6, actual_cost=200.12),
    ]
    audit = (
        feed.audit_feed(make_df(spark, "unit_weekly", reports), roster).first().asDict()
    )
    assert audit == {
        "network_id": 1,
        "unit_id": "U1",
        "in_roster": True,
        "weeks_reported": 4,
        "repeats": 1,
        "corrections": 1,
        "missing_weeks": 2,
        "bad_dates": 1,
        "cost_mismatches": 1,
        "reactivated_weeks": 2,
    }
