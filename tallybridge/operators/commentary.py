"""Budget variances and turning points for annual financial commentary.

Input rows are deduplicated. The prior year is always the immediately preceding fiscal year, with
no fallback to an earlier year if it is missing.
"""

from pyspark.sql import DataFrame

from tallybridge.functions.arithmetic import Number, percent, to_decimal
from tallybridge.functions.layout import explode_statement_lines
from tallybridge.operators.groups import aggregate, with_columns, cross_join_cases
from tallybridge.operators.growth import COMPANY_KEY, deduplicate_annual_reports
from tallybridge.operators.segments import (
    COMPANY_YEAR_KEY,
    SEGMENT_KEY,
    deduplicate_segment_years,
)
from tallybridge.operators.series import with_prior_values

COST_LINES = ("content_cost", "marketing_cost", "other_cost")
STATEMENT_LINES = ("revenue", *COST_LINES, "operating_income", "net_income")

# Negate cost variances so that a positive value always means higher profit.
_FAVOURABLE_VARIANCE_SQL = (
    f"if(line_item IN {COST_LINES}, -budget_variance, budget_variance)"
)
_PRIOR_YEARS_WINDOW = """OVER (PARTITION BY company_id ORDER BY fiscal_year
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def statement_variances(
    financials: DataFrame, scenarios: DataFrame, threshold_pct: Number = 5
) -> DataFrame:
    """Compare each statement line with the prior year and with each scenario's budget.

    The budget is the prior-year actual grown at the scenario's rate. An alert is set when the
    absolute percentage variance exceeds the threshold, and is false if the percentage is undefined.
    """
    other_cost = "revenue - content_cost - marketing_cost - operating_income"
    company_years = with_prior_values(
        with_columns(deduplicate_annual_reports(financials), other_cost=other_cost),
        COMPANY_KEY,
        *STATEMENT_LINES,
    )
    line_items = explode_statement_lines(
        ("line_num", "line_item", "actual", "prior_actual"),
        *((line, line, f"prior_{line}") for line in STATEMENT_LINES),
    )
    with_budget = with_columns(
        cross_join_cases(
            company_years.select(*COMPANY_YEAR_KEY, line_items), scenarios
        ),
        budget="prior_actual * (1 + CAST(growth AS decimal(14,8)))",
    )
    variances = with_columns(
        with_budget,
        budget_variance="actual - budget",
        prior_variance="actual - prior_actual",
    )
    alert_template = "({1} <> 0 AND 100 * abs({0}) > {2:f} * abs({1})) IS TRUE"
    with_alerts = with_columns(
        variances,
        budget_pct=percent("budget_variance", "abs(budget)"),
        prior_pct=percent("prior_variance", "abs(prior_actual)"),
        favourable=f"{_FAVOURABLE_VARIANCE_SQL} >= 0",
        budget_alert=alert_template.format(
            "budget_variance", "budget", to_decimal(threshold_pct)
        ),
        prior_alert=alert_template.format(
            "prior_variance", "prior_actual", to_decimal(threshold_pct)
        ),
    )
    return with_alerts.select(
        *(*COMPANY_YEAR_KEY, "scenario", "line_num", "line_item"),
        *("actual", "budget", "prior_actual"),
        *("budget_variance", "budget_pct", "prior_variance", "prior_pct"),
        *("favourable", "budget_alert", "prior_alert"),
    )


def executive_summary(variances: DataFrame) -> DataFrame:
    """Return alert counts and the most unfavourable budget variance per company, year and scenario."""
    worst_line = f"min(struct({_FAVOURABLE_VARIANCE_SQL} AS gain, line_num, line_item, budget_variance))"
    summary = aggregate(
        variances,
        [*COMPANY_YEAR_KEY, "scenario"],
        budget_alerts="count_if(budget_alert)",
        prior_alerts="count_if(prior_alert)",
        worst=f"{worst_line} FILTER (WHERE NOT favourable)",
    )
    return summary.selectExpr(
        "* EXCEPT (worst)",
        "worst.line_item AS worst_line",
        "worst.budget_variance AS worst_variance",
    )


def profit_turning_points(financials: DataFrame) -> DataFrame:
    """Find years in which a company first turns a profit, or its profit falls while revenue grows."""
    company_years = with_columns(
        with_prior_values(
            deduplicate_annual_reports(financials),
            COMPANY_KEY,
            "revenue",
            "operating_income",
        ),
        best_before=f"max(operating_income) {_PRIOR_YEARS_WINDOW}",
    )
    is_profit_squeeze = (
        "revenue > prior_revenue AND operating_income < prior_operating_income"
    )
    return _explode_events(
        company_years,
        (
            "first_profit",
            "operating_income > 0 AND best_before <= 0",
            "NULL",
            "operating_income",
        ),
        ("profit_squeeze", is_profit_squeeze, "NULL", "operating_income"),
    )


def subscriber_turning_points(segments: DataFrame) -> DataFrame:
    """Find years with a subscriber decline, record net adds or a new largest segment."""
    segment_years = deduplicate_segment_years(segments, "subscribers").filter(
        "subscribers IS NOT NULL"
    )
    totals = aggregate(
        with_prior_values(segment_years, SEGMENT_KEY, "subscribers"),
        COMPANY_YEAR_KEY,
        net_adds="CAST(sum(subscribers - prior_subscribers) AS decimal(28,2))",
        most="max(subscribers)",
        # Break ties by segment name in both directions; the results match only if there is no tie.
        first_largest="min_by(segment, struct(-subscribers, segment))",
        last_largest="max_by(segment, struct(subscribers, segment))",
    )
    with_leader = with_columns(
        totals, leader="if(first_largest = last_largest, first_largest, NULL)"
    )
    return _explode_events(
        with_columns(
            with_prior_values(with_leader, COMPANY_KEY, "leader"),
            record=f"max(net_adds) {_PRIOR_YEARS_WINDOW}",
        ),
        ("subscriber_decline", "net_adds < 0", "NULL", "net_adds"),
        ("record_net_adds", "net_adds > 0 AND net_adds > record", "NULL", "net_adds"),
        ("new_leader", "leader <> prior_leader", "leader", "most"),
    )


def _explode_events(
    company_years: DataFrame, *events: tuple[str, str, str, str]
) -> DataFrame:
    """Return one row per company, year and event whose condition holds.

    Each event is a tuple of its name and SQL expressions for its condition, segment and amount.
    """
    candidates = explode_statement_lines(
        ("number", "event", "applies", "segment", "amount"), *events
    )
    matched_events = company_years.select(*COMPANY_YEAR_KEY, candidates).filter(
        "applies"
    )
    return matched_events.selectExpr(
        *COMPANY_YEAR_KEY, "event", "string(segment) AS segment", "amount"
    )
