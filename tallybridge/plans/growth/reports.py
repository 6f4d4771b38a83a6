"""Reports on annual financials and geographic segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybridge.functions.arithmetic import Number
from tallybridge.operators import commentary, growth, segments
from tallybridge.operators.segments import HOME_SEGMENT, REPORT_YEARS
from tallybridge.plans.growth.scenarios import SCENARIOS, Scenario, build_scenario_table
from tallybridge.sources.frames import to_report
from tallybridge.sources.tables import read_table


def subscriber_table(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return subscribers by segment and year, with a total row and compound annual growth (CAGR).

    ``is_total`` distinguishes the total row from a segment with the same name. Totals are rounded
    to one decimal place, and their CAGR is computed from the rounded values.
    """
    return to_report(segments.subscriber_table(_read_segments(spark, data_dir), years))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's share of company subscribers by year, and flag the largest segment.

    All segments tied for the most subscribers are flagged. A null subscriber count gives a null
    share.
    """
    return to_report(segments.segment_mix(_read_segments(spark, data_dir)))


def segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year growth and net subscriber additions for each segment.

    A segment's first year is excluded because it has no prior year. A year that follows a gap is
    kept, with null metrics.
    """
    return to_report(segments.segment_growth(_read_segments(spark, data_dir)))


def arpu_table(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return monthly revenue per user (ARPU) by segment and year, with the first-to-last change.

    Shows where a company has pricing power. The change is null if the first or last year is
    missing.
    """
    return to_report(segments.arpu_table(_read_segments(spark, data_dir), years))


def arpu_gap(
    spark: SparkSession, data_dir: str, anchor: str = HOME_SEGMENT
) -> DataFrame:
    """Compute the home segment's ARPU premium over each company's other segments, by year.

    The other segments are weighted equally regardless of size, so the gap reflects price rather
    than mix.
    """
    return to_report(segments.arpu_gap(_read_segments(spark, data_dir), anchor))


def arpu_multiple(
    spark: SparkSession, data_dir: str, anchor: str = HOME_SEGMENT
) -> DataFrame:
    """Compute the ratio of the home segment's ARPU to each other segment's.

    Shows how many subscribers in another segment generate the revenue of one home subscriber.
    Companies without the ``anchor`` segment are kept, with null metrics.
    """
    return to_report(segments.arpu_multiple(_read_segments(spark, data_dir), anchor))


def arpu_mix_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-on-year change in blended ARPU into price and segment mix effects.

    A negative mix effect means that growth came from lower-priced segments. The three effects sum
    to the total change.
    """
    return to_report(segments.arpu_mix_bridge(_read_segments(spark, data_dir)))


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin by segment and year, with company totals.

    Totals include only segments with both revenue and cost, so a missing cost does not inflate the
    margin.
    """
    return to_report(segments.segment_profitability(_read_segments(spark, data_dir)))


def geographic_revenue_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in revenue share for each company's segments, ranked by CAGR.

    Compares each company's first and last year with revenue. A segment missing from either year
    has a share of 0 in that year and a null growth rate.
    """
    return to_report(
        segments.cagr_ranking(segments.share_shift(_read_segments(spark, data_dir)))
    )


def cost_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's content and marketing spend by year, in long format.

    Each year has two rows, each with a running total for use in a stacked bar chart.
    """
    return to_report(growth.cost_stack(_read_financials(spark, data_dir)))


def income_statement_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot each company's income statement to one row per line item and one column per year.

    Every company has the same six line items. A missing year or value is null, never 0.
    """
    return to_report(growth.income_statement(_read_financials(spark, data_dir), years))


def operating_income_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-on-year change in operating income into revenue growth and cost leverage.

    Explains years in which profit fell despite revenue growth. Each year requires the immediately
    preceding year, and the four effects sum to the total change.
    """
    return to_report(growth.operating_income_bridge(_read_financials(spark, data_dir)))


def segment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance_pct: Number = 0.5
) -> DataFrame:
    """Reconcile each year's reported revenue with the sum of its segment revenues.

    Per-subscriber metrics combine the two tables, so check this first. ``status`` is ``ties``,
    ``differs``, ``incomplete``, ``no_segments`` or ``not_reported``.
    """
    tables = _read_financials(spark, data_dir), _read_segments(spark, data_dir)
    return to_report(growth.segment_reconciliation(*tables, tolerance_pct))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's headline KPIs: latest value, prior year, year-on-year growth and CAGR.

    The KPIs are revenue, operating income, net income and subscribers. Each uses the years in which
    it is non-null, and growth from a negative base is null.
    """
    return to_report(
        growth.headline_kpis(
            _read_financials(spark, data_dir), _read_segments(spark, data_dir)
        )
    )


def peer_comparison(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Compare each company with the three largest other companies in its sector for one year.

    Peers are ranked by revenue. Returns five rows per company: subscribers, revenue, operating
    margin, monthly revenue per subscriber and content cost.
    """
    companies = read_table(spark, data_dir, "companies")
    return growth.peer_comparison(
        companies,
        _read_financials(spark, data_dir),
        _read_segments(spark, data_dir),
        year,
    )


def ltv_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscriber lifetime value (LTV) with acquisition cost (CAC) by company and year.

    LTV is monthly gross profit per subscriber divided by monthly churn. CAC is marketing spend per
    acquired subscriber. Growth is profitable when LTV/CAC is well above 1.
    """
    return growth.ltv_cac(
        _read_financials(spark, data_dir), _read_segments(spark, data_dir)
    )


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each company's active users who pay, and its year-on-year change.

    A falling rate means that free users are acquired faster than they convert. The rate is not
    capped at 100, so inconsistent counts remain visible.
    """
    financials = _read_financials(spark, data_dir)
    return to_report(
        growth.conversion_rate(financials, _read_segments(spark, data_dir))
    )


def unit_economics_forecast(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Scenario] = SCENARIOS,
    horizon: int = 3,
) -> DataFrame:
    """Forecast LTV and CAC for the next ``horizon`` years under each scenario.

    Shows whether a scenario's assumed growth would remain profitable. Each company's base year is
    its latest year with positive LTV and CAC.
    """
    scenarios_df = build_scenario_table(spark, scenarios, "churn_growth", "cac_growth")
    return growth.unit_economics_forecast(
        ltv_cac(spark, data_dir), scenarios_df, horizon
    )


def scenario_backtest(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compare each past year's results with the budget that each scenario would have produced.

    If a company is consistently closest to its bull or bear case, recalibrate its scenarios.
    """
    scenarios_df = build_scenario_table(spark, scenarios, "growth", "margin_shift")
    return to_report(
        growth.scenario_backtest(_read_financials(spark, data_dir), scenarios_df)
    )


def growth_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the turning points to cover in each company's commentary, one row per event.

    Events are a first profit, falling profit despite growth, a subscriber decline, record net adds
    and a new largest segment. Net adds include only segments with data in both years.
    """
    profit_events = commentary.profit_turning_points(_read_financials(spark, data_dir))
    subscriber_events = commentary.subscriber_turning_points(
        _read_segments(spark, data_dir)
    )
    return to_report(profit_events.unionByName(subscriber_events))


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_years")


def _read_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "financials")
