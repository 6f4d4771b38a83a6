"""Flatten each company's latest filing, summarise its KPIs and upsert its actuals into history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, try_to_date

from tallybridge.functions.arithmetic import rounded_percent, rounded_ratio
from tallybridge.functions.lists import last_per_key
from tallybridge.operators.groups import aggregate, with_columns
from tallybridge.operators.kpi import IS_BEAT, IS_IN_LINE, KPI_KEY, SERIES_KEY

QUARTERS_PER_YEAR = 4
PERIOD_END_FORMAT = "MMM d yyyy"

# Maps each output column to its source array field in a metric entry.
_METRIC_ARRAY_FIELDS = {
    "guidance": "guidance",
    "actual": "actual",
    "status": "status",
    "analyst_note": "notes",
}


def flatten_metrics(companies: DataFrame) -> DataFrame:
    """Return one row per company, metric and quarter present in any of the metric's arrays.

    Duplicate metrics are resolved by keeping the last entry.
    """
    metric_entries = companies.select(
        "company_id", "fiscal_year", inline(last_per_key("kpi_store", "metric"))
    )
    metric_quarters = metric_entries.selectExpr(
        "*", f"explode(sequence(1, {QUARTERS_PER_YEAR})) AS position"
    )
    in_bounds = " OR ".join(
        f"position <= array_size({field})" for field in _METRIC_ARRAY_FIELDS.values()
    )
    return metric_quarters.filter(in_bounds).selectExpr(
        "company_id",
        "metric",
        "fiscal_year",
        "concat('Q', position) AS quarter_label",
        "unit",
        "higher_is_better",
        *(
            f"try_element_at({field}, position) AS {column}"
            for column, field in _METRIC_ARRAY_FIELDS.items()
        ),
    )


def with_quarter_end_date(quarters: DataFrame) -> DataFrame:
    """Add ``end_date`` by parsing the calendar's ``period_end`` string; null if parsing fails."""
    return quarters.withColumn("end_date", try_to_date("period_end", PERIOD_END_FORMAT))


def flatten_filings_with_calendar(
    companies: DataFrame, quarters: DataFrame
) -> DataFrame:
    """Left-join ``flatten_metrics`` to the calendar, whose columns are null for unmatched quarters."""
    return flatten_metrics(companies).join(
        quarters, ["fiscal_year", "quarter_label"], "left"
    )


def kpi_favourability(filed_metrics: DataFrame, *extra_columns: str) -> DataFrame:
    """Compare each filed quarter's actual with guidance, accounting for lower-is-better metrics.

    ``tone`` is derived from the company-reported status and does not affect ``favourable``.
    """
    variance = "round(actual - guidance, 2)"
    evaluated = with_columns(
        filed_metrics.filter("guidance IS NOT NULL AND actual IS NOT NULL"),
        variance=variance,
        variance_pct=rounded_percent("actual - guidance", "guidance", 1),
        favourable=f"if(NOT higher_is_better, {variance} <= 0, {variance} >= 0)",
        tone=f"CASE WHEN {IS_BEAT} THEN 'positive' WHEN {IS_IN_LINE} THEN 'neutral' ELSE 'negative' END",
    )
    metric_columns = ("guidance", "actual", "variance", "variance_pct", "favourable")
    text_columns = ("status", "tone", "analyst_note")
    return evaluated.select(
        *SERIES_KEY, *extra_columns, "quarter_label", *metric_columns, *text_columns
    )


def kpi_summary(favourability: DataFrame) -> DataFrame:
    """Summarise each company and metric: favourable count, mean variance, best and worst quarter.

    Best is the highest variance, regardless of metric polarity. Ties go to the earlier quarter.
    """
    return aggregate(
        favourability,
        [*SERIES_KEY, "unit"],
        quarter_count="count(*)",
        favourable_count="count_if(favourable)",
        avg_variance=rounded_ratio("sum(variance)", "count(*)", 1),
        best_quarter="min_by(quarter_label, struct(-variance, quarter_label))",
        worst_quarter="min_by(quarter_label, struct(variance, quarter_label))",
    )


def apply_newer_actuals(
    latest_actuals: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build the merge target for filings by upserting newer ``latest_actuals`` into ``history``.

    ``seen`` stores the last actuals row applied per key, so each row overrides a filing only once.
    """
    incoming = latest_actuals.selectExpr(
        *KPI_KEY, "kpi_value", "unit", "struct(actual_id, kpi_value, unit) AS seen"
    )
    if history is None:
        return incoming
    joined = history.join(
        incoming.selectExpr(*KPI_KEY, "seen AS latest"), list(KPI_KEY), "full"
    )
    is_newer = """latest IS NOT NULL
        AND (seen IS NULL OR latest.actual_id >= seen.actual_id AND latest <> seen)"""
    return with_columns(joined, newer=is_newer).selectExpr(
        *KPI_KEY,
        "if(newer, latest.kpi_value, kpi_value) AS kpi_value",
        "if(newer, latest.unit, unit) AS unit",
        "if(newer, latest, seen) AS seen",
    )


def merge_actuals(target: DataFrame, filed_metrics: DataFrame) -> DataFrame:
    """Upsert filed actuals into ``target``, the output of ``apply_newer_actuals``.

    ``action`` is ``inserted``, ``updated``, ``unchanged`` or ``kept`` (no filed actual for the key).
    """
    existing = target.selectExpr("*", "kpi_value AS previous_value", "true AS stored")
    incoming = filed_metrics.filter(
        "actual IS NOT NULL AND quarter_id IS NOT NULL"
    ).selectExpr(*KPI_KEY, "actual", "unit AS filed_unit")
    action_sql = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN actual IS NULL THEN 'kept'
             WHEN actual = previous_value THEN 'unchanged'
             ELSE 'updated' END
    """
    return with_columns(
        existing.join(incoming, list(KPI_KEY), "full"), action=action_sql
    ).selectExpr(
        *KPI_KEY,
        "coalesce(actual, previous_value) AS kpi_value",
        "if(action IN ('inserted', 'updated'), filed_unit, unit) AS unit",
        "previous_value",
        "action",
        "seen",
    )
