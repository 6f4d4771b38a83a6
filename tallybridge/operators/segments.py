"""Geographic segment metrics per company: subscribers, mix, growth, ARPU and profitability.

``segments`` has one row per company, segment and year. Duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybridge.functions.arithmetic import percent, rounded_percent, rounded_ratio
from tallybridge.operators import series
from tallybridge.operators.groups import (
    aggregate,
    join_group_summary,
    with_columns,
    rank_descending,
    with_group_totals,
)

COMPANY_YEAR_KEY = ("company_id", "fiscal_year")
SEGMENT_KEY = ("company_id", "segment")
REPORT_YEARS = (2020, 2021, 2022, 2023, 2024)
HOME_SEGMENT = "Home"

_SEGMENT_ROW_EXPRS = ("segment", "false AS is_total")
_TOTAL_ROW_EXPRS = ("'Total' AS segment", "true AS is_total")


def deduplicate_segment_years(segments: DataFrame, *measures: str) -> DataFrame:
    """Select company, year, segment and the given measures, dropping duplicate rows."""
    return segments.select(*COMPANY_YEAR_KEY, "segment", *measures).distinct()


def segment_totals(segments: DataFrame, places: int | None = None) -> DataFrame:
    """Sum ``subscribers`` per company and year, optionally rounding to match published figures."""
    total_expr = (
        "sum(subscribers)" if places is None else f"round(sum(subscribers), {places:d})"
    )
    return aggregate(
        deduplicate_segment_years(segments, "subscribers"),
        COMPANY_YEAR_KEY,
        subscribers=total_expr,
    )


def subscriber_table(
    segments: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot segment subscribers by year, adding a total row per company and a CAGR column."""
    pivoted_df = series.pivot_by_year(segments, SEGMENT_KEY, "subscribers", years)
    year_cols = [series.year_column_name(year) for year in years]
    totals_df = aggregate(
        pivoted_df, ["company_id"], **{c: f"round(sum({c}), 1)" for c in year_cols}
    )
    combined_df = pivoted_df.selectExpr(
        "company_id", *_SEGMENT_ROW_EXPRS, *year_cols
    ).unionByName(totals_df.selectExpr("company_id", *_TOTAL_ROW_EXPRS, *year_cols))
    return series.with_cagr(
        combined_df, year_cols[0], year_cols[-1], years[-1] - years[0]
    )


def segment_mix(segments: DataFrame) -> DataFrame:
    """Compute each segment's share of its company's subscribers per year and flag the largest."""
    with_totals_df = with_group_totals(
        deduplicate_segment_years(segments, "subscribers"),
        COMPANY_YEAR_KEY,
        _total="sum(subscribers)",
        _most="max(subscribers)",
    )
    return with_columns(
        with_totals_df,
        share_pct=percent("subscribers", "_total"),
        is_largest="(subscribers = _most) IS TRUE",
    ).drop("_total", "_most")


def segment_growth(segments: DataFrame) -> DataFrame:
    """Compute net subscriber additions and year-over-year growth, skipping a segment's first year."""
    measures = ("subscribers", "revenue")
    return (
        series.with_prior_values(
            deduplicate_segment_years(segments, *measures), SEGMENT_KEY, *measures
        )
        .filter("NOT is_first")
        .transform(series.net_adds, "subscribers")
        .transform(series.yoy_growth, "subscribers", "subscriber_growth_pct")
        .transform(series.yoy_growth, "revenue", "revenue_growth_pct")
        .select(
            *SEGMENT_KEY,
            "fiscal_year",
            "net_adds",
            "subscriber_growth_pct",
            "revenue_growth_pct",
        )
    )


def arpu_table(segments: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Pivot monthly revenue per user (ARPU) by year and add the change from first to last year."""
    pivoted_df = series.pivot_by_year(segments, SEGMENT_KEY, "arpu", years)
    first_col = series.year_column_name(years[0])
    last_col = series.year_column_name(years[-1])
    return series.with_endpoint_change(pivoted_df, first_col, last_col, "arpu_change")


def arpu_gap(segments: DataFrame, anchor: str = HOME_SEGMENT) -> DataFrame:
    """Compute the anchor segment's ARPU minus the unweighted mean of the company's other segments."""
    company_years_df = aggregate(
        _with_anchor_flag(segments, anchor),
        COMPANY_YEAR_KEY,
        anchor_arpu="max(arpu) FILTER (WHERE is_anchor)",
        other_segments="count(arpu) FILTER (WHERE NOT is_anchor)",
        _others="sum(arpu) FILTER (WHERE NOT is_anchor)",
    )
    gap = rounded_ratio("anchor_arpu * other_segments - _others", "other_segments", 2)
    return company_years_df.withColumn("arpu_gap", gap).drop("_others")


def arpu_multiple(segments: DataFrame, anchor: str = HOME_SEGMENT) -> DataFrame:
    """Compute the anchor segment's ARPU as a multiple of each other segment's ARPU."""
    flagged_df = _with_anchor_flag(segments, anchor)
    anchor_df = flagged_df.filter("is_anchor").selectExpr(
        *COMPANY_YEAR_KEY, "arpu AS anchor_arpu"
    )
    non_anchor_df = join_group_summary(
        flagged_df.filter("NOT is_anchor").drop("is_anchor"),
        anchor_df,
        COMPANY_YEAR_KEY,
    )
    return non_anchor_df.withColumn("multiple", rounded_ratio("anchor_arpu", "arpu", 1))


def segment_profitability(segments: DataFrame) -> DataFrame:
    """Return revenue, cost, profit and margin by segment and year, with company total rows.

    Totals exclude rows where revenue or direct cost is null.
    """
    measures = ("revenue", "direct_cost")
    deduplicated_df = deduplicate_segment_years(segments, *measures)
    non_null_filter = "FILTER (WHERE revenue IS NOT NULL AND direct_cost IS NOT NULL)"
    totals_df = aggregate(
        deduplicated_df,
        COMPANY_YEAR_KEY,
        **{name: f"sum({name}) {non_null_filter}" for name in measures},
    )
    combined_df = deduplicated_df.selectExpr(
        *COMPANY_YEAR_KEY, *_SEGMENT_ROW_EXPRS, *measures
    ).unionByName(totals_df.selectExpr(*COMPANY_YEAR_KEY, *_TOTAL_ROW_EXPRS, *measures))
    profit_expr = "revenue - direct_cost"
    return with_columns(
        combined_df, profit=profit_expr, margin_pct=percent(profit_expr, "revenue")
    )


def share_shift(segments: DataFrame) -> DataFrame:
    """Compute the change in each segment's revenue share from the company's first to last year."""
    revenue_df = segments.filter("revenue IS NOT NULL")
    company_endpoints_df = aggregate(
        aggregate(
            deduplicate_segment_years(revenue_df, "revenue"),
            COMPANY_YEAR_KEY,
            total="sum(revenue)",
        ),
        ["company_id"],
        first_year="min(fiscal_year)",
        last_year="max(fiscal_year)",
        first_total="min_by(total, fiscal_year)",
        last_total="max_by(total, fiscal_year)",
    )
    segment_endpoints_df = aggregate(
        revenue_df,
        SEGMENT_KEY,
        since="min(fiscal_year)",
        until="max(fiscal_year)",
        earliest="min_by(revenue, fiscal_year)",
        latest="max_by(revenue, fiscal_year)",
    )
    endpoints_df = with_columns(
        join_group_summary(
            segment_endpoints_df, company_endpoints_df, ["company_id"]
        ).filter("since = first_year OR until = last_year"),
        first_revenue="if(since = first_year, earliest, NULL)",
        last_revenue="if(until = last_year, latest, NULL)",
    )
    first_revenue_expr = "zeroifnull(first_revenue)"
    last_revenue_expr = "zeroifnull(last_revenue)"
    shift_numerator = (
        f"{last_revenue_expr} * first_total - {first_revenue_expr} * last_total"
    )
    return endpoints_df.select(
        *SEGMENT_KEY,
        "first_year",
        "last_year",
        "first_revenue",
        "last_revenue",
        percent(first_revenue_expr, "first_total").alias("first_share_pct"),
        percent(last_revenue_expr, "last_total").alias("last_share_pct"),
        rounded_percent(shift_numerator, "first_total * last_total", 4).alias(
            "shift_points"
        ),
    )


def cagr_ranking(share_shifts: DataFrame) -> DataFrame:
    """Rank the segments from ``share_shift`` by revenue CAGR within each company."""
    endpoint_cols = ("first_revenue", "last_revenue")
    cagr_df = series.with_cagr(
        share_shifts, *endpoint_cols, "last_year - first_year"
    ).drop(*endpoint_cols)
    return rank_descending(cagr_df, ["company_id"], "cagr_pct", "cagr_rank")


def arpu_mix_bridge(segments: DataFrame) -> DataFrame:
    """Decompose the yearly change in blended ARPU into price, mix and interaction effects.

    This exposes dilution: growth in low-ARPU segments can lower blended ARPU even when every price
    rises. Only segments with positive subscribers and a non-null ARPU in both years are compared.
    """
    valid_df = segments.filter("subscribers > 0 AND arpu IS NOT NULL")
    measures = ("subscribers", "arpu")
    with_prior_df = series.with_prior_values(
        deduplicate_segment_years(valid_df, *measures), SEGMENT_KEY, *measures
    )
    totals_df = aggregate(
        with_prior_df.filter("prior_arpu IS NOT NULL"),
        COMPANY_YEAR_KEY,
        segments="count(*)",
        old_base="sum(prior_subscribers)",
        new_base="sum(subscribers)",
        old_at_old_price="sum(prior_subscribers * prior_arpu)",
        new_at_old_price="sum(subscribers * prior_arpu)",
        old_repriced="sum(prior_subscribers * (arpu - prior_arpu))",
        new_repriced="sum(subscribers * (arpu - prior_arpu))",
    )
    common_denominator = "old_base * new_base"
    fractions = {
        "prior_arpu": ("old_at_old_price", "old_base"),
        "blended_arpu": ("new_at_old_price + new_repriced", "new_base"),
        "price_effect": ("old_repriced", "old_base"),
        "mix_effect": (
            "new_at_old_price * old_base - old_at_old_price * new_base",
            common_denominator,
        ),
        "interaction_effect": (
            "new_repriced * old_base - old_repriced * new_base",
            common_denominator,
        ),
    }
    ratio_cols = (
        rounded_ratio(*fraction, 6).alias(name) for name, fraction in fractions.items()
    )
    return totals_df.select(*COMPANY_YEAR_KEY, "segments", *ratio_cols)


def _with_anchor_flag(segments: DataFrame, anchor: str) -> DataFrame:
    return deduplicate_segment_years(segments, "arpu").withColumn(
        "is_anchor", col("segment") == anchor
    )
