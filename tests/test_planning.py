"""Tests for the weekly plan: precision against exact fractions, and edge cases."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tallybridge.operators import planning, variance
from tallybridge.operators.planning import PlanAssumptions
from tests.comparison import round_half_away_from_zero
from tests.tables import make_df, values


def build_weekly_plan(spark, *units, **assumptions):
    defaults = {"network_id": 1, "onboard_week": 0, "daily_capacity": 100}
    records = [defaults | {"unit_id": f"U{n}"} | unit for n, unit in enumerate(units)]
    roster_df = make_df(spark, "unit_roster", records)
    return planning.weekly_plan(roster_df, PlanAssumptions(**assumptions))


def test_metrics_match_exact_values_rounded_once(spark):
    capacities = [1, 2, 10, 500, 1500, 62_500, 125_000, 2**31 - 1]
    outlook = [
        {"week_num": week, "demand_shock": 0.25, "rate_shock": 0.001}
        for week in range(27)
    ]
    units = [
        {"unit_id": str(n), "daily_capacity": n, "outlook": outlook} for n in capacities
    ]
    rows = build_weekly_plan(spark, *units).collect()
    assert len(rows) == 26 * len(capacities)
    for row in rows:
        weekly_capacity = int(row.unit_id) * Fraction("6.5")
        plan_volume = (
            weekly_capacity * Fraction("0.55") * Fraction("1.028") ** row.week_num
        )
        actual_volume = min(
            plan_volume * Fraction("1.25"), weekly_capacity * Fraction("1.15")
        )
        rate = Fraction("2.85") * (
            Fraction("1.001") + Fraction("0.0009") * (row.week_num - 1)
        )
        assert row.plan_volume == round_half_away_from_zero(plan_volume, 1)
        assert row.plan_cost == round_half_away_from_zero(
            plan_volume * Fraction("2.85"), 2
        )
        assert row.actual_volume == round_half_away_from_zero(actual_volume, 1)
        assert row.actual_rate == round_half_away_from_zero(rate, 4)
        assert row.actual_cost == round_half_away_from_zero(actual_volume * rate, 2)


def test_date_spine_respects_start_date_horizon_and_onboard_week(spark):
    units = [{"onboard_week": week} for week in (1, 3, 9, None)] + [
        {"daily_capacity": None}
    ]
    plan_df = build_weekly_plan(spark, *units, start=date(2026, 7, 6), weeks=3)
    assert values(plan_df, "unit_id", "week_num", "week_start") == [
        ("U0", 2, date(2026, 7, 13)),
        ("U0", 3, date(2026, 7, 20)),
    ]


def test_churn_ignores_early_and_withdrawn_signals_and_is_permanent(spark):
    signals = [(7, True), (12, True), (9, True), (9, None), (15, False)]
    outlook = [{"week_num": week, "churn_signal": signal} for week, signal in signals]
    rows = build_weekly_plan(spark, {"onboard_week": 2, "outlook": outlook}).collect()
    assert all(row.active_flag == (row.week_num < 12) for row in rows)
    churned_rows = [row for row in rows if not row.active_flag]
    assert {(row.actual_volume, row.actual_rate) for row in churned_rows} == {
        (0, Decimal("2.85"))
    }
    assert all(row.plan_volume > 0 for row in churned_rows)


def test_actual_volume_is_clamped_between_zero_and_capacity_limit(spark):
    outlook = [{"week_num": 1, "demand_shock": -3}, {"week_num": 2, "demand_shock": 3}]
    plan_df = build_weekly_plan(spark, {"outlook": outlook}, weeks=2)
    assert values(plan_df, "actual_volume") == [(0,), (747.5,)]


def test_outlook_bridge_matches_rounded_plan_bridge(spark):
    unit = {"unit_id": "U1", "onboard_week": 0, "daily_capacity": 90}
    roster_df = make_df(spark, "unit_roster", [unit])
    rounded_bridge_df = variance.variance_bridge(planning.weekly_plan(roster_df), by=())
    columns = ("week_num", *variance.EFFECT_COLUMNS)
    expected = [
        pytest.approx(row, abs=0.3) for row in values(rounded_bridge_df, *columns)
    ]
    assert values(planning.outlook_bridge(roster_df, by=()), *columns) == expected
