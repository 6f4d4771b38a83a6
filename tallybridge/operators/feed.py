"""Deduplication and data quality checks for the weekly feed.

Reports can arrive late, duplicated or corrected. Rows with the same ``report_id`` are duplicates.
For each unit and week the latest ``reported_at`` wins, with ties broken by highest ``report_id``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr

from tallybridge.operators.groups import aggregate, with_columns, top_k

FIRST_MONDAY = date(2025, 1, 6)
MEASURE_COLUMNS = (
    "plan_volume",
    "plan_rate",
    "plan_cost",
    "actual_volume",
    "actual_rate",
    "actual_cost",
)

UNIT_KEY = ("network_id", "unit_id")
# For grouping, the most selective key comes first: Spark's sort compares the first key fastest.
UNIT_PARTITION_KEY = ("unit_id", "network_id")
UNIT_WEEK_KEY = ("unit_id", "week_num", "network_id")
# Version ordering within a unit and week: the greatest value is the latest report.
REPORT_VERSION = "struct(reported_at, report_id)"

_REQUIRED_COLUMNS = ("week_start", "active_flag", *MEASURE_COLUMNS)
# The tolerance allows for independent rounding: volume to 1 decimal place, rate to 4, cost to 2.
_COST_MISMATCH = """
    abs(actual_cost - actual_volume * actual_rate)
        > 0.05 * abs(actual_rate) + 0.00005 * abs(actual_volume) + 0.01
"""


def latest_reports(weekly_reports: DataFrame) -> DataFrame:
    """Deduplicate the feed to the latest report for each unit and week."""
    newest_first = [desc("reported_at"), desc("report_id")]
    return top_k(weekly_reports, UNIT_WEEK_KEY, newest_first, 1).drop("place")


def to_merge_schema(weekly_reports: DataFrame) -> DataFrame:
    """Add ``first_reported_at`` to match the schema that ``merge_reports`` expects."""
    return with_columns(weekly_reports, first_reported_at="reported_at")


def merge_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report and the earliest ``first_reported_at`` for each unit and week.

    The merge is associative, commutative and idempotent: merging incrementally gives the same
    result as merging all reports at once, regardless of order or duplicates.
    """
    payload_columns = [
        name
        for name in reports.columns
        if name not in (*UNIT_WEEK_KEY, "first_reported_at")
    ]
    merged = aggregate(
        reports,
        UNIT_WEEK_KEY,
        first_reported_at="min(first_reported_at)",
        _winner=f"max_by(struct({', '.join(payload_columns)}), {REPORT_VERSION})",
    )
    return merged.select("*", "_winner.*").select(reports.columns)


def validate_reports(weekly_reports: DataFrame, roster: DataFrame) -> DataFrame:
    """Drop exact duplicates and label each report ``unknown_unit``, ``incomplete`` or ``loaded``."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    status_sql = f"""
        CASE WHEN NOT in_roster THEN 'unknown_unit'
             WHEN {is_incomplete} THEN 'incomplete'
             ELSE 'loaded' END AS verdict
    """
    reports = _with_roster_flag(weekly_reports.distinct(), roster)
    return reports.selectExpr(*weekly_reports.columns, status_sql)


def profile_table(weekly_reports: DataFrame) -> DataFrame:
    """Return the row count, distinct unit count and latest week, per network and overall."""
    unit_stats = aggregate(
        weekly_reports, UNIT_KEY, row_count="count(*)", last_week="max(week_num)"
    )
    row_count = "zeroifnull(sum(row_count))"
    last_week = "max(last_week)"
    network_stats = aggregate(
        unit_stats,
        ["network_id"],
        row_count=row_count,
        units="count(unit_id)",
        last_week=last_week,
    )
    overall_stats = aggregate(
        unit_stats,
        [],
        row_count=row_count,
        units="count(DISTINCT unit_id)",
        last_week=last_week,
    )
    return network_stats.selectExpr("'network' AS scope", "*").unionByName(
        overall_stats.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
    )


def audit_feed(
    weekly_reports: DataFrame, roster: DataFrame, start: date = FIRST_MONDAY
) -> DataFrame:
    """Count data quality violations per unit.

    The rules are: one report per week, no gaps, weeks dated from ``start``, cost equal to volume
    times rate, and no reactivation. The last three apply only to each week's latest report.
    """
    expected_week_start = f"date_add(DATE '{start.isoformat()}', 7 * (week_num - 1))"
    flagged_reports = weekly_reports.selectExpr(
        *UNIT_WEEK_KEY,
        "report_id",
        "reported_at",
        "active_flag",
        f"NOT week_start <=> {expected_week_start} AS bad_date",
        f"{_COST_MISMATCH} AS cost_mismatch",
    )
    unit_weeks = aggregate(
        aggregate(flagged_reports, flagged_reports.columns, copies="count(*)"),
        UNIT_WEEK_KEY,
        reports="count(*)",
        copies="sum(copies)",
        latest=f"max_by(struct(active_flag, bad_date, cost_mismatch), {REPORT_VERSION})",
    )
    first_inactive = expr("min(if(NOT latest.active_flag, week_num, NULL))")
    unit_stats = aggregate(
        unit_weeks.withColumn(
            "first_inactive",
            first_inactive.over(Window.partitionBy(*UNIT_PARTITION_KEY)),
        ),
        UNIT_KEY,
        weeks_reported="count(*)",
        repeats="sum(copies - reports)",
        corrections="sum(reports - 1)",
        missing_weeks="bigint(max(week_num)) - min(week_num) + 1 - count(*)",
        bad_dates="count_if(latest.bad_date)",
        cost_mismatches="count_if(latest.cost_mismatch)",
        reactivated_weeks="count_if(latest.active_flag AND week_num > first_inactive)",
    )
    return _with_roster_flag(unit_stats, roster).select(
        *UNIT_KEY, "in_roster", *unit_stats.columns[len(UNIT_KEY) :]
    )


def restatement_impact(weekly_reports: DataFrame) -> DataFrame:
    """Compare each network's weekly cost after corrections with the cost first reported."""
    unit_weeks = aggregate(
        weekly_reports,
        UNIT_WEEK_KEY,
        corrected="min(report_id) < max(report_id)",
        first_cost=f"zeroifnull(min_by(actual_cost, {REPORT_VERSION}))",
        final_cost=f"zeroifnull(max_by(actual_cost, {REPORT_VERSION}))",
    )
    return aggregate(
        unit_weeks,
        ["network_id", "week_num"],
        units="count(*)",
        corrected_units="count_if(corrected)",
        first_cost="sum(first_cost)",
        final_cost="sum(final_cost)",
        restatement="sum(final_cost) - sum(first_cost)",
        gross_restatement="sum(abs(final_cost - first_cost))",
    )


def _with_roster_flag(df: DataFrame, roster: DataFrame) -> DataFrame:
    roster_lookup = roster.selectExpr("unit_id", "true AS in_roster")
    return df.join(roster_lookup, "unit_id", "left").fillna(False, ["in_roster"])
