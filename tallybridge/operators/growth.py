"""Company growth and unit economics metrics, computed from annual reports and segment data.

Duplicate rows are counted once. Monetary amounts are in millions and user counts are in thousands,
so per-user amounts are multiplied by ``scale`` (1,000 by default).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc_nulls_last, expr, lit, posexplode

from tallybridge.functions.arithmetic import (
    Number,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    to_decimal,
)
from tallybridge.functions.layout import explode_statement_lines
from tallybridge.operators import series
from tallybridge.operators.groups import (
    aggregate,
    join_group_summary,
    with_columns,
    cross_join_cases,
    top_k,
)
from tallybridge.operators.segments import (
    COMPANY_YEAR_KEY,
    REPORT_YEARS,
    deduplicate_segment_years,
    segment_totals,
)

COMPANY_KEY = ("company_id",)
PER_USER_SCALE = 1000
MONTHS_PER_YEAR = 12

INCOME_STATEMENT_LINES = (
    "revenue",
    "operating_income",
    "net_income",
    "operating_margin",
    "content_cost",
    "marketing_cost",
)


def deduplicate_annual_reports(financials: DataFrame) -> DataFrame:
    """Return one row per company and fiscal year."""
    return financials.dropDuplicates(list(COMPANY_YEAR_KEY))


def with_subscribers(
    financials: DataFrame, segments: DataFrame, places: int | None = None
) -> DataFrame:
    """Join each annual report to that year's total subscribers across all segments."""
    subscriber_totals = segment_totals(segments, places)
    return deduplicate_annual_reports(financials).join(
        subscriber_totals, list(COMPANY_YEAR_KEY), "left"
    )


def operating_margin(years: DataFrame, name: str = "margin_pct") -> DataFrame:
    """Add operating income as a percentage of revenue, rounded to 1 decimal place."""
    return years.withColumn(name, rounded_percent("operating_income", "revenue", 1))


def revenue_per_subscriber(years: DataFrame, scale: int = PER_USER_SCALE) -> DataFrame:
    """Add annual revenue divided by the same year's subscribers, rounded to a whole number."""
    annual_arpu = rounded_ratio(f"{scale:d} * revenue", "subscribers", 0)
    return years.withColumn("revenue_per_subscriber", annual_arpu)


def blended_arpu(years: DataFrame, scale: int = PER_USER_SCALE) -> DataFrame:
    """Add monthly revenue per subscriber across all segments, rounded to 2 decimal places."""
    monthly_arpu = rounded_ratio(
        f"{scale:d} * revenue", f"{MONTHS_PER_YEAR} * subscribers", 2
    )
    return years.withColumn("blended_arpu", monthly_arpu)


def growth_series(
    financials: DataFrame,
    segments: DataFrame,
    high_margin_pct: Number = 25,
    scale: int = PER_USER_SCALE,
) -> DataFrame:
    """Build the annual growth report. Changes are computed from the rounded values it displays."""
    reports = operating_margin(with_subscribers(financials, segments, places=1))
    return (
        series.with_prior_values(
            reports, COMPANY_KEY, "subscribers", "revenue", "margin_pct"
        )
        .transform(series.net_adds, "subscribers")
        .transform(series.yoy_growth, "revenue", "revenue_growth_pct")
        .transform(series.threshold_flag, "margin_pct", high_margin_pct, "high_margin")
        .transform(revenue_per_subscriber, scale)
        .transform(blended_arpu, scale)
        .selectExpr(
            *COMPANY_YEAR_KEY,
            "subscribers",
            "net_adds",
            "revenue",
            "revenue_growth_pct",
            "margin_pct",
            "100 * (margin_pct - prior_margin_pct) AS margin_change_bps",
            "high_margin",
            "revenue_per_subscriber",
            "blended_arpu",
        )
    )


def cost_stack(financials: DataFrame) -> DataFrame:
    """Return content and marketing costs as stacked layers. Nulls count as zero in the totals."""
    reports = with_columns(
        deduplicate_annual_reports(financials),
        total_spend="zeroifnull(content_cost) + zeroifnull(marketing_cost)",
    )
    layers = explode_statement_lines(
        ("layer", "cost_line", "amount", "stack_top"),
        ("content", "content_cost", "zeroifnull(content_cost)"),
        ("marketing", "marketing_cost", "total_spend"),
    )
    return reports.select(*COMPANY_YEAR_KEY, layers, "total_spend").drop("layer")


def income_statement(
    financials: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot the income statement summary to one row per line item and one column per year."""
    line_items = explode_statement_lines(
        ("line_num", "metric", "amount"),
        *((name, name) for name in INCOME_STATEMENT_LINES),
    )
    unpivoted = operating_margin(financials, "operating_margin").select(
        *COMPANY_YEAR_KEY, line_items
    )
    return series.pivot_by_year(
        unpivoted, [*COMPANY_KEY, "line_num", "metric"], "amount", years
    )


def operating_income_bridge(financials: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in operating income into revenue and cost effects.

    ``revenue_effect`` is the revenue change at the prior-year margin. Each cost effect is the cost
    at its prior-year share of revenue minus the actual cost. ``other_effect`` is the residual from
    all remaining costs, including content or marketing cost if it is null in either year.
    """
    line_items = ("revenue", "operating_income", "content_cost", "marketing_cost")
    reports = series.with_prior_values(
        deduplicate_annual_reports(financials), COMPANY_KEY, *line_items
    ).filter(
        "revenue IS NOT NULL AND prior_revenue > 0"
        " AND operating_income IS NOT NULL AND prior_operating_income IS NOT NULL"
    )
    effect_numerators = {
        "revenue_effect": "(revenue - prior_revenue) * prior_operating_income",
        "content_effect": "revenue * prior_content_cost - prior_revenue * content_cost",
        "marketing_effect": "revenue * prior_marketing_cost - prior_revenue * marketing_cost",
    }
    bridge = reports.select(
        *COMPANY_YEAR_KEY,
        "prior_operating_income",
        "operating_income",
        *(
            ratio(numerator, "prior_revenue").alias(name)
            for name, numerator in effect_numerators.items()
        ),
    )
    effects_sum_sql = " + ".join(f"zeroifnull({name})" for name in effect_numerators)
    return with_columns(
        bridge,
        other_effect=f"operating_income - prior_operating_income - ({effects_sum_sql})",
    )


def segment_reconciliation(
    financials: DataFrame, segments: DataFrame, tolerance_pct: Number = 0.5
) -> DataFrame:
    """Reconcile each year's total segment revenue against the revenue in the annual report."""
    segment_revenue = aggregate(
        deduplicate_segment_years(segments, "revenue"),
        COMPANY_YEAR_KEY,
        segment_revenue="sum(revenue)",
        unknown_segments="count_if(revenue IS NULL)",
    )
    status_sql = f"""
        CASE WHEN revenue IS NULL THEN 'not_reported'
             WHEN unknown_segments IS NULL THEN 'no_segments'
             WHEN unknown_segments > 0 THEN 'incomplete'
             WHEN 100 * abs(gap) > {to_decimal(tolerance_pct):f} * abs(revenue) THEN 'differs'
             ELSE 'ties' END
    """
    joined = with_columns(
        deduplicate_annual_reports(financials).join(
            segment_revenue, list(COMPANY_YEAR_KEY), "full"
        ),
        gap="segment_revenue - revenue",
    )
    return with_columns(
        joined, gap_pct=percent("gap", "abs(revenue)"), status=status_sql
    ).select(
        *COMPANY_YEAR_KEY, "revenue", "segment_revenue", "gap", "gap_pct", "status"
    )


def headline_kpis(financials: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the latest value, prior-year value, YoY growth and CAGR per company and metric."""
    financial_metrics = deduplicate_annual_reports(financials).unpivot(
        list(COMPANY_YEAR_KEY),
        ["revenue", "operating_income", "net_income"],
        "metric",
        "value",
    )
    subscriber_metrics = segment_totals(segments, 1).unpivot(
        list(COMPANY_YEAR_KEY), None, "metric", "value"
    )
    kpis = with_columns(
        series.get_series_endpoints(
            financial_metrics.unionByName(subscriber_metrics),
            [*COMPANY_KEY, "metric"],
            "value",
        ),
        yoy_pct=rounded_percent(
            "latest_value - prior_value", "greatest(prior_value, 0)", 1
        ),
    )
    kpis_with_cagr = series.with_cagr(
        kpis, "first_value", "latest_value", "latest_year - first_year"
    )
    return kpis_with_cagr.drop("first_value")


def peer_comparison(
    companies: DataFrame,
    financials: DataFrame,
    segments: DataFrame,
    year: int,
    peers: int = 3,
    scale: int = PER_USER_SCALE,
) -> DataFrame:
    """Compare each company's metrics for a year with those of its largest sector peers by revenue.

    A company's peers are always in its sector's top ``peers + 1``, so only that list is joined to
    each company. This avoids a pairwise self-join.
    """
    metrics = {
        "subscribers": expr("double(subscribers)"),
        "revenue": expr("double(revenue)"),
        "operating_margin": percent("operating_income", "revenue"),
        "blended_arpu": ratio(
            f"{scale:d} * revenue", f"{MONTHS_PER_YEAR} * subscribers"
        ),
        "content_cost": expr("double(content_cost)"),
    }
    company_metrics = (
        with_subscribers(financials, segments)
        .filter(f"fiscal_year = {year:d}")
        .join(
            companies.filter("sector IS NOT NULL").select(*COMPANY_KEY, "sector"),
            "company_id",
        )
        .select(
            *COMPANY_KEY, "sector", "revenue", array(*metrics.values()).alias("figures")
        )
    )
    sector_leaders = aggregate(
        top_k(
            company_metrics,
            ["sector"],
            [desc_nulls_last("revenue"), "company_id"],
            peers + 1,
        ),
        ["sector"],
        leaders="sort_array(collect_list(struct(place, company_id, figures)))",
    )
    comparison = with_columns(
        join_group_summary(company_metrics, sector_leaders, ["sector"]),
        peers="filter(leaders, leader -> leader.company_id <> company_id)",
    ).select("*", posexplode(lit(list(metrics))).alias("line", "metric"))

    columns = ["metric", "figures[line] AS own_value"]
    for index in range(peers):
        columns.append(f"get(peers, {index}).company_id AS peer_{index + 1}_id")
        columns.append(f"get(peers, {index}).figures[line] AS peer_{index + 1}")
    return comparison.selectExpr(*COMPANY_KEY, *columns)


def ltv_cac(
    financials: DataFrame, segments: DataFrame, scale: int = PER_USER_SCALE
) -> DataFrame:
    """Compute lifetime value (LTV), customer acquisition cost (CAC), their ratio and payback."""
    weighted_arpu = aggregate(
        deduplicate_segment_years(
            segments.filter("arpu IS NOT NULL"), "subscribers", "arpu"
        ),
        COMPANY_YEAR_KEY,
        arpu=ratio("sum(subscribers * arpu)", "sum(subscribers)"),
    )
    unit_economics = with_columns(
        deduplicate_annual_reports(financials).join(
            weighted_arpu, list(COMPANY_YEAR_KEY), "left"
        ),
        ltv=ratio("arpu * gross_margin", "monthly_churn"),
        cac=ratio(f"{scale:d} * marketing_cost", "gross_adds"),
    )
    return unit_economics.selectExpr(
        *COMPANY_YEAR_KEY,
        "arpu",
        "ltv",
        "cac",
        "try_divide(ltv, cac) AS ltv_to_cac",
        "try_divide(cac, arpu * gross_margin) AS payback_months",
    )


def conversion_rate(financials: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the share of active users who subscribe and its YoY change in percentage points."""
    count_columns = ("subscribers", "active_users")
    change_points = rounded_percent(
        "subscribers * prior_active_users - prior_subscribers * active_users",
        "active_users * prior_active_users",
        4,
    )
    return series.with_prior_values(
        with_subscribers(financials, segments), COMPANY_KEY, *count_columns
    ).select(
        *COMPANY_YEAR_KEY,
        *count_columns,
        percent(*count_columns).alias("conversion_pct"),
        change_points.alias("change_points"),
    )


def customer_growth_forecast(
    financials: DataFrame, segments: DataFrame, scenarios: DataFrame, horizon: int = 3
) -> DataFrame:
    """Forecast users, subscribers and revenue by compounding from each company's latest report."""
    latest_reports = aggregate(
        financials,
        COMPANY_KEY,
        fiscal_year="max(fiscal_year)",
        active_users="max_by(active_users, fiscal_year)",
        revenue="max_by(revenue, fiscal_year)",
    )
    baseline = latest_reports.join(
        segment_totals(segments), list(COMPANY_YEAR_KEY), "left"
    )
    measures = ("active_users", "subscribers", "revenue")
    forecast = series.forecast_scenarios(
        baseline.withColumnRenamed("fiscal_year", "base_year"),
        scenarios,
        horizon,
        *measures,
    )
    return forecast.select(
        *COMPANY_KEY, "scenario", "fiscal_year", "base_year", *measures
    )


def unit_economics_forecast(
    economics: DataFrame, scenarios: DataFrame, horizon: int = 3
) -> DataFrame:
    """Forecast ``ltv_cac`` metrics from each company's latest year with positive LTV and CAC.

    A scenario's ``churn_growth`` reduces LTV and its ``cac_growth`` increases CAC. Revenue per
    subscriber is held constant, as in ``customer_growth_forecast``.
    """
    measures = ("ltv", "cac", "payback_months")
    baseline = aggregate(
        economics.filter("ltv > 0 AND cac > 0"),
        COMPANY_KEY,
        base_year="max(fiscal_year)",
        **{f"base_{name}": f"max_by({name}, fiscal_year)" for name in measures},
    )
    cac_factor_sql = "pow(1 + cac_growth, fiscal_year - base_year)"
    return series.forecast_scenarios(baseline, scenarios, horizon).selectExpr(
        *COMPANY_KEY,
        "scenario",
        "fiscal_year",
        "base_year",
        "try_divide(base_ltv, pow(1 + churn_growth, fiscal_year - base_year)) AS ltv",
        f"base_cac * {cac_factor_sql} AS cac",
        "try_divide(ltv, cac) AS ltv_to_cac",
        f"base_payback_months * {cac_factor_sql} AS payback_months",
    )


def scenario_backtest(financials: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compare actuals with budgets derived from the prior year at each scenario's growth and margin.

    ``is_closest`` flags the scenario with the smallest absolute revenue error, including ties.
    """
    reports = series.with_prior_values(
        deduplicate_annual_reports(financials),
        COMPANY_KEY,
        "revenue",
        "operating_income",
    )
    scenario_years = cross_join_cases(
        reports.filter("prior_revenue > 0 AND revenue IS NOT NULL"), scenarios
    )
    margin_sql = "double(prior_operating_income) / prior_revenue + margin_shift"
    comparison = scenario_years.selectExpr(
        *COMPANY_YEAR_KEY,
        "scenario",
        "prior_revenue * (1 + growth) AS budget_revenue",
        "revenue",
        "100 * try_divide(revenue - budget_revenue, budget_revenue) AS revenue_variance_pct",
        f"budget_revenue * ({margin_sql}) AS budget_income",
        "operating_income",
        "operating_income - budget_income AS income_variance",
    )
    abs_error = expr("round(abs(revenue - budget_revenue), 6)")
    min_abs_error = F.min(abs_error).over(Window.partitionBy(*COMPANY_YEAR_KEY))
    return comparison.withColumn("is_closest", abs_error == min_abs_error)
