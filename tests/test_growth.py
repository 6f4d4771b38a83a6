"""Tests for the growth operators, using five years of one company's data with known results."""

import pytest

from tallybridge.operators import growth, segments
from tallybridge.plans.growth.scenarios import SCENARIOS, Scenario, build_scenario_table
from tests.tables import make_df, values

YEARS = range(2020, 2025)
# Subscribers and monthly average revenue per user (ARPU), by segment.
SEGMENTS = {
    "Home": ([73.94, 75.22, 74.30, 80.13, 94.36], [14.16, 14.78, 15.84, 16.29, 17.29]),
    "Europe": (
        [51.78, 59.73, 73.53, 88.81, 99.68],
        [10.69, 10.63, 11.24, 10.95, 10.62],
    ),
    "Latin America": (
        [37.54, 40.28, 39.94, 42.50, 49.37],
        [7.26, 7.22, 8.16, 8.28, 7.21],
    ),
    "Pacific": ([25.49, 32.69, 38.02, 42.43, 54.45], [9.28, 9.55, 9.67, 7.64, 8.08]),
}
REVENUE = [25.0, 29.7, 31.6, 33.7, 39.0]
OPERATING_INCOME = [4.59, 6.19, 5.63, 6.95, 10.42]


def segment(name, year, **metrics):
    return {"company_id": 1, "segment": name, "fiscal_year": year, **metrics}


def make_annual_row(year, company_id=1, **metrics):
    return {"company_id": company_id, "fiscal_year": year, **metrics}


def collect_by_year(df, column):
    return [value for _, value in values(df, "fiscal_year", column)]


@pytest.fixture(scope="module")
def segment_years(spark):
    rows = [
        segment(name, year, subscribers=subscribers, arpu=arpu)
        for name, series in SEGMENTS.items()
        for year, subscribers, arpu in zip(YEARS, *series, strict=True)
    ]
    return make_df(spark, "segment_years", rows + rows[:7])


@pytest.fixture(scope="module")
def financials(spark):
    rows = [
        make_annual_row(year, revenue=revenue, operating_income=income)
        for year, revenue, income in zip(YEARS, REVENUE, OPERATING_INCOME, strict=True)
    ]
    return make_df(spark, "financials", rows + rows[:2])


def test_subscriber_table(segment_years):
    assert values(
        segments.subscriber_table(segment_years), "segment", "fy2024", "cagr_pct"
    ) == [
        ("Europe", 99.68, 17.8),
        ("Home", 94.36, 6.3),
        ("Latin America", 49.37, 7.1),
        ("Pacific", 54.45, 20.9),
        ("Total", 297.9, 12.1),
    ]


def test_growth_series(financials, segment_years):
    series_df = growth.growth_series(financials, segment_years)
    assert collect_by_year(series_df, "subscribers") == [
        188.8,
        207.9,
        225.8,
        253.9,
        297.9,
    ]
    assert collect_by_year(series_df, "net_adds") == [None, 19.1, 17.9, 28.1, 44.0]
    assert collect_by_year(series_df, "revenue_growth_pct") == [
        None,
        18.8,
        6.4,
        6.6,
        15.7,
    ]
    assert collect_by_year(series_df, "margin_pct") == [18.4, 20.8, 17.8, 20.6, 26.7]
    assert collect_by_year(series_df, "revenue_per_subscriber") == [
        132,
        143,
        140,
        133,
        131,
    ]
    high_margin_rows = values(
        series_df.filter("high_margin"),
        "fiscal_year",
        "margin_change_bps",
        "blended_arpu",
    )
    assert high_margin_rows == [(2024, 610, 10.91)]


def test_segment_mix(segment_years):
    mix_rows = values(segments.segment_mix(segment_years).filter("fiscal_year = 2024"))
    assert [(round(share, 2), is_largest) for *_, share, is_largest in mix_rows] == [
        (33.47, True),
        (31.68, False),
        (16.57, False),
        (18.28, False),
    ]


def test_arpu_gap_multiple_and_change(segment_years):
    assert collect_by_year(segments.arpu_gap(segment_years), "arpu_gap") == [
        5.08,
        5.65,
        6.15,
        7.33,
        8.65,
    ]
    multiples_df = segments.arpu_multiple(segment_years).filter("fiscal_year = 2024")
    assert values(multiples_df, "multiple") == [(1.6,), (2.1,), (2.4,)]
    changes = values(segments.arpu_table(segment_years), "segment", "arpu_change")
    assert [change for _, change in changes] == [-0.07, 3.13, -0.05, -1.2]


def test_headline_kpis_exclude_metrics_without_data(financials, segment_years):
    kpis_df = growth.headline_kpis(financials, segment_years)
    assert values(kpis_df, "metric", "latest_value", "yoy_pct", "cagr_pct") == [
        ("operating_income", 10.42, 49.9, 22.7),
        ("revenue", 39, 15.7, 11.8),
        ("subscribers", 297.9, 17.3, 12.1),
    ]


def test_segment_growth_is_null_when_prior_year_is_missing(spark):
    rows = [
        segment("Home", year, subscribers=year - 2010) for year in (2020, 2021, 2023)
    ]
    result_df = segments.segment_growth(make_df(spark, "segment_years", rows))
    assert values(result_df, "fiscal_year", "subscriber_growth_pct") == [
        (2021, 10),
        (2023, None),
    ]


def test_mix_shift_can_lower_blended_arpu_while_every_segment_arpu_rises(spark):
    rows = [
        segment("Home", 2023, subscribers=50, arpu=20),
        segment("Away", 2023, subscribers=50, arpu=4),
        segment("Home", 2024, subscribers=50, arpu=21),
        segment("Away", 2024, subscribers=150, arpu=5),
    ]
    bridge_df = segments.arpu_mix_bridge(make_df(spark, "segment_years", rows))
    assert values(bridge_df) == [(1, 2024, 2, 12, 9, 1, -4, 0)]


def test_operating_income_can_fall_while_revenue_grows(spark):
    rows = [
        make_annual_row(
            2023, revenue=100, operating_income=20, content_cost=50, marketing_cost=10
        ),
        make_annual_row(
            2024, revenue=110, operating_income=16, content_cost=62, marketing_cost=9
        ),
    ]
    bridge_df = growth.operating_income_bridge(make_df(spark, "financials", rows))
    assert values(bridge_df) == [(1, 2024, 20, 16, 2, -7, 2, -1)]


def test_peer_comparison_excludes_self_matches(spark, segment_years):
    revenues = {1: 50, 2: 90, 3: 90, 4: None, 5: 10}
    company_rows = [
        {"company_id": company_id, "sector": "Video"} for company_id in revenues
    ]
    financial_rows = [
        make_annual_row(2024, company_id, revenue=revenue)
        for company_id, revenue in revenues.items()
    ]
    peers_df = growth.peer_comparison(
        make_df(spark, "companies", company_rows),
        make_df(spark, "financials", financial_rows),
        segment_years,
        year=2024,
    ).filter("metric = 'revenue'")
    assert values(peers_df, "company_id", "peer_1_id", "peer_2_id", "peer_3_id") == [
        (1, 2, 3, 5),
        (2, 3, 1, 5),
        (3, 2, 1, 5),
        (4, 2, 3, 1),
        (5, 2, 3, 1),
    ]


def test_backtest_flags_closest_scenario_per_year(spark, financials):
    scenarios_df = build_scenario_table(spark, SCENARIOS, "growth", "margin_shift")
    closest_df = growth.scenario_backtest(financials, scenarios_df).filter("is_closest")
    assert collect_by_year(closest_df, "scenario") == ["bull", "base", "base", "bull"]


def test_unit_economics_forecast_starts_from_latest_valid_year(spark):
    economics_df = spark.createDataFrame(
        [
            (1, 2022, 9.0, 9.0, 9.0),
            (1, 2023, 100.0, 20.0, 4.0),
            (1, 2024, None, 30.0, 5.0),
        ],
        "company_id long, fiscal_year int, ltv double, cac double, payback_months double",
    )
    stress_scenario = Scenario("squeeze", growth=0, churn_growth=0.25, cac_growth=1)
    scenarios_df = build_scenario_table(
        spark, [stress_scenario], "churn_growth", "cac_growth"
    )
    forecast_df = growth.unit_economics_forecast(economics_df, scenarios_df, horizon=2)
    assert values(forecast_df.drop("company_id", "scenario")) == [
        (2024, 2023, 80, 40, 2, 8),
        (2025, 2023, 64, 80, 0.8, 16),
    ]
