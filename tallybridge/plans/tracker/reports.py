"""Reports on guidance, actuals and the variance log."""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallybridge.functions.arithmetic import Number
from tallybridge.operators import filings, kpi
from tallybridge.operators.keys import find_key_violations
from tallybridge.sources.catalog import register_tables, run_sql
from tallybridge.sources.frames import to_report
from tallybridge.sources.tables import read_table, read_tables

TABLES = ("companies", "fiscal_quarters", "guidance", "actuals", "variance_log")
FACT_ID_COLUMNS = {
    "guidance": "guid_id",
    "actuals": "actual_id",
    "variance_log": "log_id",
}

PENDING_GUIDANCE_SQL = f"""
    WITH reported AS (
        SELECT DISTINCT company_id, quarter_id, metric
        FROM actuals
        WHERE kpi_value IS NOT NULL AND {kpi.KPI_KEY_NOT_NULL}
    )
    SELECT g.guid_id, g.company_id, c.ticker, q.fiscal_year, q.quarter_label, g.metric,
           double(g.kpi_value) AS guidance
    FROM guidance AS g
    JOIN fiscal_quarters AS q ON q.quarter_id = g.quarter_id
    LEFT ANTI JOIN reported AS r
        ON r.company_id <=> g.company_id AND r.quarter_id <=> g.quarter_id AND r.metric <=> g.metric
    LEFT JOIN companies AS c ON c.company_id = g.company_id
    WHERE q.fiscal_year <= :through_year
"""


def revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue guidance with actuals by company and quarter, including the logged status.

    Uses the latest filing of each value, and includes only quarters with guidance, an actual and a
    log entry. The company's status is returned unchanged, even if the numbers contradict it.
    """
    return to_report(kpi.kpi_variance(_read_kpi_results(spark, data_dir)))


def margin_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin variance from guidance in percentage points, with the analyst's note.

    Uses the latest filing of each value, and includes only quarters with a log entry. Basis points
    are computed from the unrounded difference.
    """
    return to_report(kpi.margin_beats(_read_kpi_results(spark, data_dir)))


def operating_income_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's operating income variance with the analyst's note.

    Operating income is sensitive to one-off items, so the note is often more informative than the
    variance. Every quarter with a log entry is included, and notes are not truncated.
    """
    return to_report(kpi.annotated_variance(_read_kpi_results(spark, data_dir)))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare guidance with actuals by company, metric and quarter, with or without a log entry.

    Uses the latest filing of each value. The unit of measure is taken from the guidance
    record.
    """
    return to_report(kpi.kpi_scorecard(_read_kpi_results(spark, data_dir)))


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's metrics by how often guidance was met or beaten.

    Shows which of a company's forecasts are reliable. Uses the logged status without deduplicating
    the log; rows with an unknown status count only towards the total.
    """
    return kpi.hit_rate(read_table(spark, data_dir, "variance_log"))


def kpi_favourability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quarter in each company's latest filing as favourable or unfavourable.

    Requires both guidance and an actual. Meeting guidance exactly is favourable, as is an actual
    below guidance for metrics that the filing marks as lower-is-better.
    """
    metrics_df = filings.flatten_metrics(read_table(spark, data_dir, "companies"))
    return to_report(filings.kpi_favourability(metrics_df))


def status_vs_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the logged statuses and flag those that the numbers contradict.

    Returns one row per log entry. ``contradicted`` is null if guidance or the actual is missing,
    and a result in line with guidance is never flagged.
    """
    tables = read_tables(spark, data_dir, "variance_log", "guidance", "actuals")
    return to_report(kpi.status_vs_numbers(*tables))


def variance_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: Number = 5
) -> DataFrame:
    """Flag actuals that deviate from budget or from the previous quarter by ``threshold_pct``.

    Returns every actual whose quarter is in the fiscal calendar, with a flag for each comparison.
    The budget is the latest guidance. No alert is raised if the baseline is missing.
    """
    tables = read_tables(spark, data_dir, "guidance", "actuals", "fiscal_quarters")
    return to_report(kpi.variance_alerts(*tables, threshold_pct))


def kpi_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date revenue and operating income with guidance, and track streaks.

    Totals reset each fiscal year. A streak counts consecutive quarters that met guidance; it
    continues across years and resets on a miss or a missing value.
    """
    tables = read_tables(spark, data_dir, "guidance", "actuals", "fiscal_quarters")
    return to_report(kpi.kpi_year_to_date(*tables))


def kpi_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guidance, actuals and variance log rows with a null, duplicate or orphaned key.

    Other reports silently drop or deduplicate these rows, so use this report to find them. Each
    row appears once per violated constraint.
    """
    return find_fact_key_violations(
        {name: read_table(spark, data_dir, name) for name in TABLES}
    )


def find_fact_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find key violations in the fact tables, given all five tracker tables from any source."""
    dimensions = {
        "company": tables["companies"].select("company_id"),
        "quarter": tables["fiscal_quarters"].select("quarter_id"),
    }
    fact_dfs = [
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{id_column} AS row_id", *kpi.KPI_KEY
        )
        for name, id_column in FACT_ID_COLUMNS.items()
    ]
    fact_keys = reduce(DataFrame.unionByName, fact_dfs)
    return find_key_violations(
        fact_keys, ["table_name", *kpi.KPI_KEY], dimensions
    ).drop(*kpi.KPI_KEY)


def named_sql_report(
    spark: SparkSession,
    data_dir: str,
    text: str = PENDING_GUIDANCE_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the five tracker tables by name and run an ad hoc SQL query against them.

    The default query lists guidance through 2024 with no reported actual. An invalid statement
    raises ``SqlStatementError``.
    """
    register_tables({name: read_table(spark, data_dir, name) for name in TABLES})
    return run_sql(
        spark, text, {"through_year": 2024} if parameters is None else parameters
    )


def _read_kpi_results(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "guidance", "actuals", "fiscal_quarters", "variance_log"
    )
    return kpi.build_kpi_results(*tables)
