"""Comparison of guidance with actuals by company, quarter and metric.

Values of different metrics share one column and are never summed together. The logged status is
self-reported by the company; it is shown alongside the values and never derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lag, lit, signum, when

from tallybridge.functions.arithmetic import (
    Number,
    percent,
    rounded_percent,
    to_decimal,
)
from tallybridge.operators.groups import (
    aggregate,
    join_group_summary,
    with_columns,
    with_row_number,
)

KPI_KEY = ("company_id", "quarter_id", "metric")
SERIES_KEY = ("company_id", "metric")
KPI_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in KPI_KEY)

# SQL predicates that classify a logged status as a beat, in line or a miss.
IS_BEAT = "status IN ('Above', 'Beat')"
IS_IN_LINE = "status = 'In-Line'"
IS_MISS = "status = 'Below'"

LOWER_IS_BETTER = ("Op_Expense", "Churn_Rate")
ADDITIVE_METRICS = ("Revenue", "Op_Income")


def get_latest_filings(filings: DataFrame, filing_id: str) -> DataFrame:
    """Return the latest filing per company, quarter and metric, dropping rows with a null key."""
    value_columns = [
        name for name in filings.columns if name not in (*KPI_KEY, filing_id)
    ]
    return aggregate(
        filings.filter(KPI_KEY_NOT_NULL),
        KPI_KEY,
        **{filing_id: f"max({filing_id})"},
        **{name: f"max_by({name}, {filing_id})" for name in value_columns},
    )


def join_guidance_and_actuals(
    guidance: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest ``actual`` to the latest ``guidance`` and its ``unit``."""
    latest_actuals = get_latest_filings(actuals, "actual_id").selectExpr(
        *KPI_KEY, "kpi_value AS actual"
    )
    latest_guidance = get_latest_filings(guidance, "guid_id").selectExpr(
        *KPI_KEY, "kpi_value AS guidance", "unit"
    )
    return latest_actuals.join(latest_guidance, list(KPI_KEY), how)


def with_quarter_ordinal(quarters: DataFrame) -> DataFrame:
    """Return the quarter calendar with a consecutive ``ordinal`` in chronological order.

    The calendar has only four rows per year, so it is safe to collect and sort as a single array.
    """
    sorted_quarters_sql = (
        "sort_array(collect_list(struct(fiscal_year, quarter_label, quarter_id)))"
    )
    return quarters.selectExpr(
        f"posexplode({sorted_quarters_sql}) AS (ordinal, quarter)"
    ).select("ordinal", "quarter.*")


def build_kpi_results(
    guidance: DataFrame, actuals: DataFrame, quarters: DataFrame, log: DataFrame
) -> DataFrame:
    """Join guidance and actuals for known quarters, with the latest log entry if there is one.

    The reports below only filter and project this result, so Spark pushes their predicates down
    to each scan.
    """
    return (
        join_guidance_and_actuals(guidance, actuals)
        .join(get_latest_filings(log, "log_id"), list(KPI_KEY), "left")
        .join(quarters, "quarter_id")
    )


def kpi_variance(results: DataFrame, metric: str = "Revenue") -> DataFrame:
    """Return the variance, percentage variance and status for one metric's logged quarters."""
    return _filter_logged_results(results, metric).select(
        "company_id",
        "quarter_id",
        "quarter_label",
        "period_end",
        "guidance",
        "actual",
        expr("actual - guidance AS variance"),
        rounded_percent("actual - guidance", "guidance", 2).alias("var_pct"),
        "status",
    )


def margin_beats(results: DataFrame, metric: str = "Gross_Margin") -> DataFrame:
    """Return a percentage metric's variance from guidance in percentage points and basis points."""
    return _filter_logged_results(results, metric).selectExpr(
        "company_id",
        "quarter_id",
        "quarter_label",
        "guidance AS guided_pct",
        "actual AS actual_pct",
        "round(actual - guidance, 1) AS beat_points",
        "round(100 * (actual - guidance)) AS beat_bps",
        "status",
        "analyst_note",
    )


def annotated_variance(results: DataFrame, metric: str = "Op_Income") -> DataFrame:
    """Return one metric's unrounded variance with the analyst note."""
    return _filter_logged_results(results, metric).selectExpr(
        "company_id",
        "quarter_id",
        "quarter_label",
        "guidance",
        "actual",
        "actual - guidance AS variance",
        "status",
        "analyst_note",
    )


def kpi_scorecard(results: DataFrame) -> DataFrame:
    """Return the variance for every metric and quarter, including those without a log entry."""
    return results.selectExpr(
        *KPI_KEY,
        "quarter_label",
        "guidance",
        "actual",
        "round(actual - guidance, 1) AS variance",
        "unit",
        "status",
    )


def beat_miss_breakdown(log: DataFrame) -> DataFrame:
    """Count beat, in-line and miss log rows per company and metric, and compute the hit rate."""
    counts = aggregate(
        log.filter("company_id IS NOT NULL AND metric IS NOT NULL"),
        SERIES_KEY,
        total_quarters="count(*)",
        quarters_beat=f"count_if({IS_BEAT})",
        quarters_inline=f"count_if({IS_IN_LINE})",
        quarters_missed=f"count_if({IS_MISS})",
    )
    hit_rate_pct = rounded_percent(
        "quarters_beat + quarters_inline", "total_quarters", 0
    )
    return counts.withColumn("hit_rate_pct", hit_rate_pct.cast("int"))


def hit_rate(log: DataFrame) -> DataFrame:
    """Rank each company's metrics by how often guidance was met or beaten."""
    return placed_by_hit_rate(beat_miss_breakdown(log))


def placed_by_hit_rate(breakdown: DataFrame) -> DataFrame:
    """Compute the ``hit_rate`` ranking from a precomputed ``beat_miss_breakdown``."""
    hit_rates = breakdown.selectExpr(
        *SERIES_KEY,
        "total_quarters",
        "quarters_beat + quarters_inline AS met_or_beat",
        "quarters_missed AS missed",
        "hit_rate_pct",
    )
    bucket_sql = "struct(-hit_rate_pct AS rate, left(metric, 2) AS initials)"
    return with_row_number(hit_rates, ["company_id"], bucket_sql, ["metric"], "place")


def normalize_status(log: DataFrame) -> DataFrame:
    """Add ``label``: the status normalized to 'Beat' or 'Missed'. Other statuses pass through."""
    label_sql = (
        f"CASE WHEN {IS_BEAT} THEN 'Beat' WHEN {IS_MISS} THEN 'Missed' ELSE status END"
    )
    return with_columns(log, label=label_sql)


def polarity(lower_is_better: Sequence[str] = LOWER_IS_BETTER) -> Column:
    """Return 1 if higher is better for the row's metric, or -1 if lower is better."""
    return when(col("metric").isin(list(lower_is_better)), -1).otherwise(1)


def status_vs_numbers(
    log: DataFrame,
    guidance: DataFrame,
    actuals: DataFrame,
    lower_is_better: Sequence[str] = LOWER_IS_BETTER,
) -> DataFrame:
    """Return all log rows, flagging beat or miss statuses that contradict the computed variance."""
    variances = with_columns(
        join_guidance_and_actuals(guidance, actuals), variance="actual - guidance"
    )
    comparison = with_columns(
        join_group_summary(normalize_status(log), variances, KPI_KEY),
        outcome=signum("variance") * polarity(lower_is_better),
        claim="CASE label WHEN 'Beat' THEN 1 WHEN 'Missed' THEN -1 ELSE 0 END",
    )
    return comparison.selectExpr(
        "log_id", *KPI_KEY, "label", "variance", "claim * outcome < 0 AS contradicted"
    )


def exceeds_variance_threshold(
    actual: str, baseline: str, threshold_pct: Number
) -> Column:
    """Check if ``actual`` is over ``threshold_pct`` percent from ``baseline``, without rounding."""
    return expr(
        f"100 * abs({actual} - {baseline}) > {to_decimal(threshold_pct):f} * abs({baseline})"
    )


def variance_alerts(
    guidance: DataFrame,
    actuals: DataFrame,
    quarters: DataFrame,
    threshold_pct: Number = 5,
) -> DataFrame:
    """Return actuals, flagging variances from budget or the prior quarter above the threshold."""
    kpis = join_guidance_and_actuals(guidance, actuals, "left").join(
        with_quarter_ordinal(quarters), "quarter_id"
    )
    prior_quarter_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("ordinal").rangeBetween(-1, -1)
    )
    comparison = kpis.select(
        *KPI_KEY,
        "actual",
        col("guidance").alias("budget"),
        F.max("actual").over(prior_quarter_window).alias("prior_actual"),
    )

    def build_alert_flag(baseline: str) -> Column:
        return coalesce(
            exceeds_variance_threshold(
                "actual", f"nullif({baseline}, 0)", threshold_pct
            ),
            lit(False),
        )

    return with_columns(
        comparison,
        budget_pct=percent("actual - budget", "abs(budget)"),
        prior_pct=percent("actual - prior_actual", "abs(prior_actual)"),
        budget_alert=build_alert_flag("budget"),
        prior_alert=build_alert_flag("prior_actual"),
    )


def kpi_year_to_date(
    guidance: DataFrame,
    actuals: DataFrame,
    quarters: DataFrame,
    metrics: Sequence[str] = ADDITIVE_METRICS,
) -> DataFrame:
    """Compute year-to-date totals of additive metrics and the streak of quarters meeting guidance."""
    kpis = (
        join_guidance_and_actuals(guidance, actuals)
        .filter(col("metric").isin(list(metrics)))
        .filter("guidance IS NOT NULL AND actual IS NOT NULL")
        .join(with_quarter_ordinal(quarters), "quarter_id")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ordinal")
    ytd_window = Window.partitionBy(*SERIES_KEY, "fiscal_year").orderBy("ordinal")
    prior_met_ordinal = lag(expr("if(actual >= guidance, ordinal, NULL)")).over(
        series_window
    )
    streak_start = expr("max(if(last_met <=> ordinal - 1, NULL, ordinal))").over(
        series_window
    )
    running_totals = with_columns(
        kpis.withColumn("last_met", prior_met_ordinal),
        run_start=streak_start,
        ytd_guidance=F.sum("guidance").over(ytd_window),
        ytd_actual=F.sum("actual").over(ytd_window),
    )
    return running_totals.selectExpr(
        *KPI_KEY,
        "fiscal_year",
        "quarter_label",
        "ytd_guidance",
        "ytd_actual",
        "ytd_actual - ytd_guidance AS ytd_variance",
        "if(actual >= guidance, ordinal - run_start + 1, 0) AS streak",
    )


def _filter_logged_results(results: DataFrame, metric: str) -> DataFrame:
    return results.filter((col("metric") == metric) & isnotnull("log_id"))
