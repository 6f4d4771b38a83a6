"""Tests for capital budgeting on a 50 MW reference project with known results, plus edge cases."""

from decimal import Decimal

import pytest

from tallybridge.operators import capital
from tallybridge.plans.capital.jobs import project_underwriting
from tests.tables import make_df, values, write_tables

# Base-case assumptions for the reference project.
BASE_PROJECT = {
    "portfolio_id": 1,
    "size_mw": 50,
    "cost_per_mw": 13,
    "yield_on_cost": 0.119,
    "loan_to_cost": 0.55,
    "debt_rate": 0.055,
    "discount_rate": 0.085,
    "exit_cap_rate": 0.065,
    "build_months": 22,
    "hold_years": 6,
    "ramp": [0.4, 0.85],
}


def make_project_variants(*overrides):
    return [
        BASE_PROJECT | {"project_id": i} | override
        for i, override in enumerate(overrides or [{}])
    ]


def projects(spark, *overrides):
    return make_df(spark, "projects", make_project_variants(*overrides))


def test_investment_screen_base_case(spark):
    (actual,) = values(capital.investment_screen(projects(spark)))
    assert actual == pytest.approx(
        (0, 650, 357.5, 378.9946, 0.184805, 1.5736, True), abs=5e-5
    )


def test_cash_flows_and_dscr_schedule(spark):
    cash_flows = values(
        capital.project_cash_flows(projects(spark)), "year_num", "cash_flow"
    )
    expected = [-650, 30.94, 65.7475, 77.35, 77.35, 77.35, 1267.35]
    assert [flow for _, flow in cash_flows] == pytest.approx(expected)
    dscr_rows = values(
        capital.dscr_schedule(projects(spark)), "year_num", "dscr", "min_dscr"
    )
    assert [dscr for _, dscr, _ in dscr_rows] == [1.57, 3.34, 3.93, 3.93, 3.93, None]
    assert {min_dscr for *_, min_dscr in dscr_rows} == {1.57}


def test_irr_sensitivity_tables(spark):
    rows = values(
        capital.irr_sensitivity(projects(spark)), "driver", "shift_bps", "irr"
    )
    by_exit_cap = [21.1, 19.7, 18.5, 17.4, 16.3]
    by_yield = [14.3, 16.5, 18.5, 20.4, 22.2]
    assert [round(100 * irr, 1) for *_, irr in rows] == by_exit_cap + by_yield


def test_investment_screen_fails_at_exact_threshold(spark):
    flat_income = {
        "ramp": [],
        "yield_on_cost": 0.075,
        "exit_cap_rate": 0.075,
        "loan_to_cost": 0.5,
    }
    projects_df = projects(
        spark,
        flat_income | {"discount_rate": 0.075, "debt_rate": 0.05},
        flat_income | {"discount_rate": 0.07, "debt_rate": 0.1},
        flat_income | {"discount_rate": 0.07, "debt_rate": 0.0999},
        flat_income | {"discount_rate": 0.07, "loan_to_cost": 0},
    )
    results = values(capital.investment_screen(projects_df), "project_id", "passes")
    assert [passes for _, passes in results] == [False, False, True, True]


def test_capex_phasing_peaks_mid_build_and_sums_to_total_capex(spark):
    months = sorted(capital.capex_phasing(projects(spark)).collect())
    assert (
        sum(month.spend for month in months)
        == months[-1].cumulative_spend
        == Decimal(650)
    )
    assert max(months, key=lambda month: month.spend).month_num == 11


def test_debt_capacity_breaks_ties_by_limit_order(spark):
    tied = {"ramp": [], "yield_on_cost": 0.1}
    projects_df = projects(
        spark, tied, tied | {"loan_to_cost": 0.5501}, {"ramp": [0.1]}
    )
    limits = values(capital.debt_capacity(projects_df), "project_id", "binding_limit")
    assert limits == [(0, "cost"), (1, "leverage"), (2, "cover")]


def test_lease_up_delay_lowers_irr_and_adds_low_dscr_years(spark):
    _, _, irrs, low_dscr_years = zip(
        *values(capital.lease_up_delay_stress(projects(spark)))
    )
    assert irrs[0] > irrs[1] > irrs[2] and low_dscr_years == (0, 1, 2)


def test_pooled_irr_equals_project_irr_when_only_size_differs(spark):
    portfolio_df = capital.portfolio_returns(
        projects(spark, {}, {"size_mw": 10}, {"portfolio_id": None})
    )
    actual = values(portfolio_df, "project_count", "total_capex", "pooled_irr")
    assert actual == [(2, 780, pytest.approx(0.184805, abs=5e-7))]


def test_irr_equals_discount_rate_at_break_even(spark):
    headroom = capital.investment_headroom(projects(spark)).first()
    stressed_df = projects(
        spark,
        {"yield_on_cost": round(headroom.break_even_yield, 4)},
        {"exit_cap_rate": round(headroom.break_even_exit_cap, 4)},
    )
    irrs = [row.irr for row in capital.investment_screen(stressed_df).collect()]
    assert irrs == pytest.approx([0.085, 0.085], abs=2e-4)


def test_underwriting_overwrites_outputs_and_quarantines_invalid_projects(
    spark, tmp_path, output_dir, store
):
    first_batch = make_project_variants({}, {}, {})
    second_batch = make_project_variants({}, {"size_mw": None, "hold_years": 0})
    project_underwriting(
        spark, write_tables(tmp_path / "a", projects=first_batch), output_dir
    )
    project_underwriting(
        spark, write_tables(tmp_path / "b", projects=second_batch), output_dir
    )
    assert {name: store.read(name).count() for name in store.table_names()} == {
        "verdicts": 1,
        "quarantine": 1,
        "capex_schedule": 22,
        "unscheduled": 0,
        "cash_flows": 7,
        "debt_cover": 6,
        "yield_on_cost_sensitivity": 5,
        "exit_cap_rate_sensitivity": 5,
    }
    reason = store.read("quarantine").first().reason
    assert reason == "size_mw is missing; hold_years is not positive"


def test_zero_portfolio_cash_flow_is_not_a_sign_change(spark):
    shared = {"cost_per_mw": 1, "exit_cap_rate": 0.05, "hold_years": 3}
    with_loss_year = shared | {"size_mw": 3, "yield_on_cost": 0.1, "ramp": [1, -1, 1]}
    profitable = shared | {"size_mw": 1, "yield_on_cost": 0.3, "ramp": [1, 1, 1]}
    portfolio = capital.portfolio_returns(
        projects(spark, with_loss_year, profitable)
    ).first()
    assert portfolio[1:] == (2, 4, pytest.approx(3.3), pytest.approx(0.51764, abs=1e-5))


def test_project_with_null_or_zero_build_months_is_unscheduled(
    spark, tmp_path, output_dir, store
):
    records = make_project_variants(
        {}, {"build_months": None}, {"build_months": 0}, {"size_mw": 0}
    )
    project_underwriting(spark, write_tables(tmp_path, projects=records), output_dir)
    assert values(store.read("unscheduled"), "project_id", "reason") == [
        (1, "build_months is missing"),
        (2, "build_months is not positive"),
    ]
