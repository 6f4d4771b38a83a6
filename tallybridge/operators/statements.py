"""Three-statement forecast: linked income statement, cash flow and balance sheet, in millions.

The annual report data has no balance sheet, so opening balances are estimated from revenue using
assumed ratios. Cash then rolls forward with net cash flow, and equity with retained earnings.
Neither is a balancing figure, so ``balance_check`` independently verifies that the statements tie.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallybridge.operators import series
from tallybridge.operators.groups import aggregate, with_columns

INCOME_LINES = (
    "revenue",
    "content_cost",
    "marketing_cost",
    "depreciation",
    "other_cost",
    "operating_income",
    "interest",
    "tax",
    "net_income",
)
CASH_FLOW_LINES = (
    "working_capital_change",
    "operating_cash_flow",
    "capex",
    "free_cash_flow",
    "debt_repayment",
    "dividends",
    "net_cash_flow",
)
BALANCE_LINES = (
    "cash",
    "receivables",
    "fixed_assets",
    "total_assets",
    "payables",
    "debt",
    "funding_gap",
    "total_liabilities",
    "equity",
    "balance_check",
)


@dataclass(frozen=True)
class StatementAssumptions:
    """Assumptions for line items missing from annual reports. Shares are fractions of revenue."""

    tax_rate: float = 0.21  # applied to pre-tax profit; losses generate no tax credit
    payout_ratio: float = 0.0  # fraction of net income, when positive
    receivable_days: float = 30.0  # days of revenue
    payable_days: float = 45.0  # days of operating cost
    opening_cash_share: float = 0.15
    fixed_asset_share: float = 0.20
    asset_life_years: float = 8.0
    opening_debt_share: float = 0.15
    debt_term_years: float = 10.0  # repaid in equal annual instalments
    interest_rate: float = 0.055  # applied to each year's opening debt


def get_base_year_ratios(financials: DataFrame) -> DataFrame:
    """Return each company's base-year revenue, operating margin and cost ratios.

    The base year is the latest year with positive revenue and non-null operating income.
    """
    metric_exprs = {
        "revenue": "double(revenue)",
        "base_margin": "double(operating_income) / revenue",
        "content_share": "double(zeroifnull(content_cost)) / revenue",
        "marketing_share": "double(zeroifnull(marketing_cost)) / revenue",
    }
    return aggregate(
        financials.filter("revenue > 0 AND operating_income IS NOT NULL"),
        ["company_id"],
        base_year="max(fiscal_year)",
        **{name: f"max_by({expr}, fiscal_year)" for name, expr in metric_exprs.items()},
    )


def forecast_financial_statements(
    base: DataFrame,
    scenarios: DataFrame,
    horizon: int = 3,
    assumptions: StatementAssumptions = StatementAssumptions(),
) -> DataFrame:
    """Forecast all three statements per company, scenario and year from ``get_base_year_ratios``.

    Each scenario specifies annual revenue ``growth`` and an annual ``margin_shift``. If cash would
    go negative, the shortfall is reported as ``funding_gap``, a non-interest-bearing liability.
    """
    inputs_df = with_columns(
        base,
        base_revenue="revenue",
        **{name: lit(float(value)) for name, value in asdict(assumptions).items()},
    )
    forecast_df = with_columns(
        series.forecast_scenarios(inputs_df, scenarios, horizon, "revenue"),
        elapsed="fiscal_year - base_year",
        prior_revenue="base_revenue * pow(1 + growth, fiscal_year - base_year - 1)",
    )
    return _with_balance_sheet(
        _with_cash_flow(_with_income_statement(_with_schedules(forecast_df)))
    ).select(
        "company_id",
        "scenario",
        "fiscal_year",
        "base_year",
        *INCOME_LINES,
        *CASH_FLOW_LINES,
        *BALANCE_LINES,
    )


def _with_schedules(forecast_df: DataFrame) -> DataFrame:
    """Add the closing, opening and initial balances driven only by revenue and elapsed years."""

    def build_balances_sql(revenue_expr: str, elapsed_expr: str) -> str:
        cost_expr = (
            f"{revenue_expr} * (1 - base_margin - margin_shift * {elapsed_expr})"
        )
        return f"""struct(
            {revenue_expr} * receivable_days / 365 AS receivables,
            {cost_expr} * payable_days / 365 AS payables,
            {revenue_expr} * fixed_asset_share AS fixed_assets,
            base_revenue * opening_debt_share * greatest(1 - {elapsed_expr} / debt_term_years, 0) AS debt
        )"""

    return with_columns(
        forecast_df,
        closing=build_balances_sql("revenue", "elapsed"),
        opening=build_balances_sql("prior_revenue", "(elapsed - 1)"),
        initial=build_balances_sql("base_revenue", "0"),
    ).select("*", "closing.*")


def _with_income_statement(forecast_df: DataFrame) -> DataFrame:
    return forecast_df.selectExpr(
        "*",
        "revenue * content_share AS content_cost",
        "revenue * marketing_share AS marketing_cost",
        "opening.fixed_assets / asset_life_years AS depreciation",
        "revenue * (base_margin + margin_shift * elapsed) AS operating_income",
        "revenue - content_cost - marketing_cost - depreciation - operating_income AS other_cost",
        "opening.debt * interest_rate AS interest",
        "greatest(operating_income - interest, 0) * tax_rate AS tax",
        "operating_income - interest - tax AS net_income",
    )


def _with_cash_flow(forecast_df: DataFrame) -> DataFrame:
    return forecast_df.selectExpr(
        "*",
        "receivables - payables - opening.receivables + opening.payables AS working_capital_change",
        "net_income + depreciation - working_capital_change AS operating_cash_flow",
        "fixed_assets - opening.fixed_assets + depreciation AS capex",
        "operating_cash_flow - capex AS free_cash_flow",
        "opening.debt - debt AS debt_repayment",
        "greatest(net_income, 0) * payout_ratio AS dividends",
        "free_cash_flow - debt_repayment - dividends AS net_cash_flow",
    )


def _with_balance_sheet(forecast_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("company_id", "scenario").orderBy(
        "fiscal_year"
    )
    cumulative_df = with_columns(
        forecast_df,
        cash_raised=F.sum("net_cash_flow").over(cumulative_window),
        retained=F.expr("sum(net_income - dividends)").over(cumulative_window),
        initial_cash="base_revenue * opening_cash_share",
    )
    return cumulative_df.selectExpr(
        "*",
        "greatest(initial_cash + cash_raised, 0) AS cash",
        "greatest(-initial_cash - cash_raised, 0) AS funding_gap",
        "cash + receivables + fixed_assets AS total_assets",
        "payables + debt + funding_gap AS total_liabilities",
        "initial_cash + initial.receivables + initial.fixed_assets - initial.payables"
        " - initial.debt + retained AS equity",
        "round(total_assets - total_liabilities - equity, 6) AS balance_check",
    )
