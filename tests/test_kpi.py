"""Test the KPI tracker on one company's fiscal year with known results, and on key edge cases."""

import pytest

from tallybridge.operators import filings, kpi
from tallybridge.operators.keys import find_key_violations
from tallybridge.plans.tracker.jobs import kpi_tracker_load
from tallybridge.sources.store import Store
from tests.tables import make_df, values, write_tables

# Quarterly guidance, actuals and statuses for one year, by metric.
QUARTERLY_KPIS = {
    "Revenue": (
        [3600, 3800, 4000, 4100],
        [3642, 3810, 3988, 4241],
        "In-Line In-Line In-Line Beat",
    ),
    "Gross_Margin": (
        [26.4, 28.1, 30.2, 31.0],
        [27.6, 29.2, 31.1, 32.2],
        "Above Above Above Above",
    ),
    "Op_Income": (
        [180, 250, 405, 481],
        [168, 266, 454, 477],
        "Below Above Above Below",
    ),
    "MAU": ([618, 631, 639, 665], [615, 626, 640, 675], "Below Below Above Above"),
    "Subscribers": (
        [239, 245, 251, 260],
        [239, 246, 252, 263],
        "In-Line Above Above Above",
    ),
}
KPI_STORE = [
    {
        "metric": metric,
        "guidance": guidance,
        "actual": actual,
        "status": statuses.split(),
    }
    for metric, (guidance, actual, statuses) in QUARTERLY_KPIS.items()
]
COMPANY_ROW = {"company_id": 1, "fiscal_year": 2024, "kpi_store": KPI_STORE}
CALENDAR_ROWS = [
    {"quarter_id": 4 * (year - 2024) + n, "fiscal_year": year, "quarter_label": f"Q{n}"}
    for year in (2024, 2025)
    for n in (1, 2, 3, 4)
]


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("tracker")
    data_dir = write_tables(
        base_dir / "input", companies=[COMPANY_ROW], fiscal_quarters=CALENDAR_ROWS
    )
    kpi_tracker_load(spark, data_dir, str(base_dir / "output"))
    return Store(spark, base_dir / "output")


@pytest.fixture(scope="module")
def results(tracker):
    table_names = ("guidance", "actuals", "fiscal_quarters", "variance_log")
    return kpi.build_kpi_results(*map(tracker.read, table_names))


def revenue(spark, table_name, id_column, quarterly_values):
    key_fields = {"company_id": 1, "metric": "Revenue"}
    rows = [
        key_fields | {id_column: row_id, "quarter_id": quarter, "kpi_value": value}
        for row_id, (quarter, value) in enumerate(quarterly_values)
    ]
    return make_df(spark, table_name, rows)


def test_revenue_variance_preserves_reported_status_even_if_inconsistent(results):
    assert values(
        kpi.kpi_variance(results), "quarter_label", "variance", "var_pct", "status"
    ) == [
        ("Q1", 42, 1.17, "In-Line"),
        ("Q2", 10, 0.26, "In-Line"),
        ("Q3", -12, -0.3, "In-Line"),
        ("Q4", 141, 3.44, "Beat"),
    ]


def test_margin_beats_income_variance_and_scorecard(results):
    beats = values(kpi.margin_beats(results), "quarter_id", "beat_points", "beat_bps")
    assert beats == [(1, 1.2, 120), (2, 1.1, 110), (3, 0.9, 90), (4, 1.2, 120)]
    income_variances = values(kpi.annotated_variance(results), "quarter_id", "variance")
    assert income_variances == [(1, -12), (2, 16), (3, 49), (4, -4)]
    assert kpi.kpi_scorecard(results).count() == 20


def test_hit_rate(tracker):
    hit_rates_df = kpi.hit_rate(tracker.read("variance_log"))
    assert values(hit_rates_df, "place", "metric", "hit_rate_pct") == [
        (1, "Gross_Margin", 100),
        (2, "Revenue", 100),
        (3, "Subscribers", 100),
        (4, "MAU", 50),
        (5, "Op_Income", 50),
    ]


def test_kpi_summary(spark):
    metrics_df = filings.flatten_metrics(make_df(spark, "companies", [COMPANY_ROW]))
    summary_df = filings.kpi_summary(filings.kpi_favourability(metrics_df, "unit"))
    assert values(summary_df.drop("company_id", "unit", "quarter_count")) == [
        ("Gross_Margin", 4, 1.1, "Q1", "Q3"),
        ("MAU", 2, 0.8, "Q4", "Q2"),
        ("Op_Income", 2, 12.3, "Q3", "Q1"),
        ("Revenue", 3, 45.3, "Q4", "Q3"),
        ("Subscribers", 4, 1.3, "Q4", "Q1"),
    ]


def test_favourability_uses_metric_polarity_and_rounded_variance(spark):
    quarterly_values = {"guidance": [5, 5, 5], "actual": [4, 5.004, 5.005]}
    cost_metric = {"metric": "Cost", "higher_is_better": False, **quarterly_values}
    metrics_df = filings.flatten_metrics(
        make_df(spark, "companies", [COMPANY_ROW | {"kpi_store": [cost_metric]}])
    )
    result_rows = values(
        filings.kpi_favourability(metrics_df), "quarter_label", "favourable"
    )
    assert result_rows == [("Q1", True), ("Q2", True), ("Q3", False)]


def test_alerts_use_exclusive_threshold_and_consecutive_quarters(spark):
    guidance_df = revenue(
        spark, "guidance", "guid_id", [(1, 1), (1, 100), (2, 100), (4, 0)]
    )
    actuals_df = revenue(
        spark, "actuals", "actual_id", [(1, 105), (2, 94.9999), (4, 500)]
    )
    alerts_df = kpi.variance_alerts(
        guidance_df, actuals_df, make_df(spark, "fiscal_quarters", CALENDAR_ROWS)
    )
    assert values(
        alerts_df, "quarter_id", "budget_alert", "prior_actual", "prior_alert"
    ) == [
        (1, False, None, False),
        (2, True, 105, True),
        (4, False, None, False),
    ]


def test_streak_spans_years_and_resets_on_gap_or_miss(spark):
    actuals_by_quarter = {1: 10, 3: 11, 4: 10, 5: 12, 6: 9, 7: 10}
    guidance_df = revenue(
        spark, "guidance", "guid_id", [(quarter, 10) for quarter in actuals_by_quarter]
    )
    actuals_df = revenue(spark, "actuals", "actual_id", actuals_by_quarter.items())
    result_df = kpi.kpi_year_to_date(
        guidance_df, actuals_df, make_df(spark, "fiscal_quarters", CALENDAR_ROWS)
    )
    assert values(result_df, "quarter_id", "ytd_variance", "streak") == [
        (1, 0, 1),
        (3, 1, 1),
        (4, 1, 2),
        (5, 2, 3),
        (6, 1, 0),
        (7, 1, 1),
    ]


def test_key_violations_return_one_row_per_violated_constraint(spark):
    rows = [(1, 1, "a"), (2, 9, "a"), (3, 9, "a"), (4, None, "a"), (5, None, "a")]
    df = spark.createDataFrame(rows, "row int, id long, name string")
    violations_df = find_key_violations(df, ["id", "name"], {"owner": spark.range(2)})
    assert values(violations_df, "row", "violation", "key_rows") == [
        (2, "duplicate_key", 2),
        (2, "unknown_owner", None),
        (3, "duplicate_key", 2),
        (3, "unknown_owner", None),
        (4, "null_key", None),
        (5, "null_key", None),
    ]
