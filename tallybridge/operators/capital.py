"""Capital budgeting over a table of projects: capex, income, debt coverage, NPV and IRR.

All capex is spent in year 0. Income is received at the end of each year of the holding period and
follows the project's ``ramp`` up to its stabilised level. The project is sold in the final year for
its stabilised income divided by the exit cap rate. Debt is interest-only. Tax, growth and selling
costs are not modelled.

Signs, ratios and returns do not depend on project size, so they are computed per unit of capex,
which keeps the decimal precision low enough for exact arithmetic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallybridge.functions.arithmetic import Number, ratio, rounded_ratio, to_decimal
from tallybridge.functions.discounting import discounted, present_value
from tallybridge.operators.cash_flows import irr, with_irr
from tallybridge.operators.groups import aggregate, with_columns

# Columns that must be positive to model a project's construction, income and exit, respectively.
REQUIRED_BUILD_COLUMNS = ("size_mw", "cost_per_mw", "build_months")
REQUIRED_INCOME_COLUMNS = ("size_mw", "cost_per_mw", "yield_on_cost", "hold_years")
REQUIRED_EXIT_COLUMNS = (*REQUIRED_INCOME_COLUMNS, "exit_cap_rate")

# Lender covenants: minimum debt service coverage ratio (DSCR, income / interest) and maximum
# ratio of debt to stabilised income.
MIN_DSCR = 1.5
MAX_DEBT_TO_INCOME = 5.5
# Shifts applied in the two sensitivity tables, in basis points.
SHIFTS_BPS = {
    "yield_on_cost": (-200, -100, 0, 100, 200),
    "exit_cap_rate": (-100, -50, 0, 50, 100),
}

_INTEREST_SQL = "(loan_to_cost * debt_rate)"
_SPEND_TYPE = "decimal(24,6)"
# A hurdle must be exceeded by more than this tolerance, to allow for root-finding error.
_EPSILON = 1e-9


def usable(projects: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the projects whose required columns are all positive."""
    return projects.filter(" AND ".join(f"{name} > 0" for name in required_columns))


def find_invalid_projects(
    projects: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return the projects that ``usable`` filters out, with a ``reason`` column."""
    error_exprs = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name} is missing'"
        f" WHEN {name} <= 0 THEN '{name} is not positive' END"
        for name in required_columns
    )
    return with_columns(projects, reason=f"concat_ws('; ', {error_exprs})").filter(
        "reason <> ''"
    )


def with_project_sizing(projects: DataFrame) -> DataFrame:
    """Add ``capex`` and ``stable_noi``, the annual net operating income once fully leased."""
    capex = "size_mw * cost_per_mw"
    return with_columns(projects, capex=capex, stable_noi=f"{capex} * yield_on_cost")


def with_debt_sizing(sized_projects: DataFrame) -> DataFrame:
    """Add ``debt``, ``equity`` (capex less debt) and annual ``interest``."""
    return with_columns(
        sized_projects,
        debt="capex * loan_to_cost",
        equity="double(capex) * (1 - loan_to_cost)",
        interest=f"double(capex) * {_INTEREST_SQL}",
    )


def noi_ramp(sized_projects: DataFrame, first_year: int = 1) -> DataFrame:
    """Explode each project into one row per ``year_num`` through the exit year, with its ``noi``."""
    project_years = sized_projects.selectExpr(
        "*", f"explode(sequence({first_year:d}, hold_years)) AS year_num"
    )
    return with_columns(
        project_years,
        noi=f"if(year_num = 0, 0, double(capex) * {_income_sql('year_num')})",
    )


def capex_phasing(projects: DataFrame) -> DataFrame:
    """Allocate capex to build months by draw weight, or along an S-curve if no weight is positive.

    The last month absorbs the rounding remainder, so every schedule sums to exactly its capex.
    """
    weights = """
        if(
            exists(slice(draw_weights, 1, build_months), weight -> weight > 0),
            transform(sequence(1, build_months), m -> greatest(try_element_at(draw_weights, m), 0)),
            transform(sequence(1, build_months), m -> bigint(m) * (build_months + 1 - m))
        )
    """
    with_weights = usable(projects, REQUIRED_BUILD_COLUMNS).selectExpr(
        "project_id",
        f"CAST(size_mw * cost_per_mw AS {_SPEND_TYPE}) AS capex",
        f"{weights} AS weights",
    )
    # Repartition before exploding into months to avoid a much larger shuffle for the windows.
    # posexplode_outer stops Spark from pushing a non-empty array check ahead of the filter above.
    project_months = with_weights.repartition("project_id").selectExpr(
        "project_id",
        "capex",
        "size(weights) AS months",
        "posexplode_outer(weights) AS (position, weight)",
    )
    project_window = Window.partitionBy("project_id")
    # Scale capex to millionths so the multiplication loses no precision.
    share_millionths = rounded_ratio(
        "CAST(capex * 1000000 AS decimal(22,0)) * weight", "total", 0
    )
    shares = with_columns(
        project_months.withColumn("total", F.sum("weight").over(project_window)),
        share=share_millionths * expr("0.000001"),
    )
    running_totals = shares.withColumn(
        "drawn", F.sum("share").over(project_window.orderBy("position"))
    )
    remainder = "if(position + 1 = months, capex - drawn, 0)"
    return running_totals.selectExpr(
        "project_id",
        "position + 1 AS month_num",
        f"CAST(share + {remainder} AS {_SPEND_TYPE}) AS spend",
        f"CAST(drawn + {remainder} AS {_SPEND_TYPE}) AS cumulative_spend",
    )


def dscr_schedule(projects: DataFrame) -> DataFrame:
    """Compute the DSCR for each year before the exit year, and each project's minimum DSCR."""
    interest_due = f"greatest({_INTEREST_SQL}, 0)"
    financed_projects = with_columns(
        with_debt_sizing(
            with_project_sizing(usable(projects, REQUIRED_INCOME_COLUMNS))
        ),
        min_dscr=rounded_ratio(_min_income_sql("hold_years - 1"), interest_due, 2),
    )
    dscr = rounded_ratio(
        f"if(year_num < hold_years, {_income_sql('year_num')}, NULL)", interest_due, 2
    )
    return noi_ramp(financed_projects).select(
        "project_id",
        "year_num",
        "noi",
        "debt",
        "interest",
        dscr.alias("dscr"),
        "min_dscr",
    )


def project_cash_flows(projects: DataFrame, *extra_columns: str) -> DataFrame:
    """Return annual unlevered cash flows, from the initial outlay through lease-up to sale."""
    return noi_ramp(
        with_project_sizing(usable(projects, REQUIRED_EXIT_COLUMNS)), first_year=0
    ).selectExpr(
        "project_id",
        *extra_columns,
        "year_num",
        "if(year_num = 0, -capex, 0) AS outlay",
        "noi",
        "if(year_num = hold_years, double(stable_noi) / exit_cap_rate, 0) AS sale",
        f"double(capex) * {_cash_flow_sql('year_num')} AS cash_flow",
    )


def with_return(projects: DataFrame, levered: bool = False) -> DataFrame:
    """Add annual ``flows`` per unit of capex and their ``irr``, using equity flows if ``levered``."""
    flows = f"""
        filter(
            transform(
                sequence(0, hold_years), t -> (t AS year_num, {_cash_flow_sql("t", levered)} AS amount)
            ),
            flow -> flow.amount <> 0
        )
    """
    return with_irr(with_columns(projects, flows=flows))


def investment_screen(projects: DataFrame, min_dscr: Number = MIN_DSCR) -> DataFrame:
    """Flag projects whose IRR exceeds the discount rate and whose DSCR, if any, exceeds ``min_dscr``."""
    financed_projects = with_debt_sizing(
        with_project_sizing(usable(projects, REQUIRED_EXIT_COLUMNS))
    )
    metrics = with_columns(
        with_return(financed_projects),
        npv=col("capex") * present_value("flows", "discount_rate"),
        min_dscr=ratio(
            _min_income_sql("hold_years - 1"), f"greatest({_INTEREST_SQL}, 0)"
        ),
    )
    passes_irr = f"irr - discount_rate > {_EPSILON}"
    passes_dscr = f"min_dscr - {to_decimal(min_dscr):f} > {_EPSILON} OR debt = 0"
    return metrics.selectExpr(
        "project_id",
        "capex",
        "debt",
        "npv",
        "irr",
        "min_dscr",
        f"({passes_irr} AND ({passes_dscr})) IS TRUE AS passes",
    )


def investment_headroom(projects: DataFrame) -> DataFrame:
    """Compute the break-even yield on cost and exit cap rate, each of which makes the NPV zero.

    Headroom is the number of basis points an assumption can worsen before reaching break-even.
    The break-even exit cap rate is null if discounted income alone repays the outlay.
    """
    discounted_ramp = discounted(
        "coalesce(try_element_at(ramp, t), 1)", "t", "discount_rate"
    )
    pv_factors = with_columns(
        usable(projects, REQUIRED_EXIT_COLUMNS),
        income_years=f"aggregate(sequence(1, hold_years), 0D, (so_far, t) -> so_far + {discounted_ramp})",
        exit_factor=discounted("1", "hold_years", "discount_rate"),
    )
    pv_multiple = "greatest(income_years + exit_factor / exit_cap_rate, 0)"
    unrecovered_outlay = "greatest(1 - yield_on_cost * income_years, 0)"
    return pv_factors.selectExpr(
        "project_id",
        f"try_divide(1, {pv_multiple}) AS break_even_yield",
        "10000 * (yield_on_cost - break_even_yield) AS yield_headroom_bps",
        f"try_divide(yield_on_cost * exit_factor, {unrecovered_outlay}) AS break_even_exit_cap",
        "10000 * (break_even_exit_cap - exit_cap_rate) AS exit_cap_headroom_bps",
    )


def irr_sensitivity(
    projects: DataFrame, shifts_bps: Mapping[str, Sequence[int]] = SHIFTS_BPS
) -> DataFrame:
    """Recompute the IRR with one assumption at a time shifted by the given basis points."""
    scenarios = ", ".join(
        f"('{name}' AS driver, {shift:d} AS shift_bps, {name} + {shift:d} * 0.0001 AS driver_value)"
        for name, shifts in shifts_bps.items()
        for shift in shifts
    )
    shifted_projects = with_columns(
        usable(projects, REQUIRED_EXIT_COLUMNS).selectExpr(
            "*", f"inline(array({scenarios}))"
        ),
        **{name: f"if(driver = '{name}', driver_value, {name})" for name in shifts_bps},
    )
    returns = with_columns(
        with_return(shifted_projects), irr="if(driver_value > 0, irr, NULL)"
    )
    return returns.select("project_id", "driver", "shift_bps", "driver_value", "irr")


def levered_irr(projects: DataFrame) -> DataFrame:
    """Compute the equity IRR, with debt drawn in year 0 and repaid from the sale proceeds."""
    financed_projects = usable(projects, REQUIRED_EXIT_COLUMNS).dropna(
        subset=["loan_to_cost", "debt_rate"]
    )
    return with_return(
        with_debt_sizing(with_project_sizing(financed_projects)), levered=True
    ).selectExpr("project_id", "debt", "equity", "sign_changes", "irr AS levered_irr")


def debt_capacity(
    projects: DataFrame,
    max_debt_to_income: Number = MAX_DEBT_TO_INCOME,
    min_dscr: Number = MIN_DSCR,
) -> DataFrame:
    """Return the maximum debt under the loan-to-cost, leverage and DSCR limits, and the binding limit."""
    limits = with_columns(
        with_project_sizing(usable(projects, REQUIRED_INCOME_COLUMNS)),
        by_leverage=f"{to_decimal(max_debt_to_income):f} * yield_on_cost",
        lowest=_min_income_sql("hold_years"),
        income_needed=f"if(debt_rate > 0, {to_decimal(min_dscr):f} * debt_rate, NULL)",
    )
    # Cross-multiply instead of dividing so that ties with the DSCR limit compare exactly.
    dscr_check_template = "({} * income_needed <= lowest) IS NOT FALSE"
    binding_limit = f"""
        CASE WHEN loan_to_cost <= by_leverage AND {dscr_check_template.format("loan_to_cost")} THEN 'cost'
             WHEN {dscr_check_template.format("by_leverage")} THEN 'leverage'
             ELSE 'cover' END
    """
    return limits.selectExpr(
        "project_id",
        "double(capex * loan_to_cost) AS cost_limit",
        "double(capex) * by_leverage AS leverage_limit",
        "try_divide(double(capex) * lowest, income_needed) AS cover_limit",
        "least(cost_limit, leverage_limit, cover_limit) AS debt_capacity",
        f"{binding_limit} AS binding_limit",
    )


def lease_up_delay_stress(
    projects: DataFrame, delays: Sequence[int] = (0, 1, 2), min_dscr: Number = MIN_DSCR
) -> DataFrame:
    """Compute the IRR and years below ``min_dscr`` for each lease-up delay, with the exit year fixed."""
    delayed_projects = with_columns(
        usable(projects, REQUIRED_EXIT_COLUMNS).withColumn(
            "delay_years", explode(lit(list(delays)))
        ),
        ramp="concat(array_repeat(0.0, delay_years), coalesce(ramp, array()))",
        income_needed=f"{to_decimal(min_dscr):f} * {_INTEREST_SQL}",
    )
    breaches_dscr = f"t < hold_years AND {_income_sql('t')} < income_needed"
    breach_count = f"size(filter(sequence(1, hold_years), t -> {breaches_dscr}))"
    return with_return(delayed_projects).selectExpr(
        "project_id",
        "delay_years",
        "irr",
        f"if(income_needed IS NULL, NULL, {breach_count}) AS thin_years",
    )


def portfolio_returns(projects: DataFrame) -> DataFrame:
    """Compute each portfolio's pooled IRR and cash multiple, assuming its projects start together."""
    portfolio_projects = with_project_sizing(
        usable(projects, REQUIRED_EXIT_COLUMNS).filter("portfolio_id IS NOT NULL")
    )
    income = "CAST(stable_noi AS decimal(31,12)) * coalesce(try_element_at(ramp, year_num), 1.0)"
    portfolio_years = aggregate(
        noi_ramp(portfolio_projects, first_year=0),
        ["portfolio_id", "year_num"],
        started="count_if(year_num = 0)",
        operating=f"sum(if(year_num = 0, -capex, {income}))",
        sales="sum(if(year_num = hold_years, double(stable_noi) / exit_cap_rate, 0))",
    )
    # Outlay and income are summed as decimals, so offsetting amounts net to exactly zero. Sale
    # proceeds are floating-point quotients, so treat a net flow within their rounding error as zero.
    net_cash_flow = "if(abs(operating + sales) > 1e-13 * sales, operating + sales, 0)"
    pooled_returns = irr(
        with_columns(portfolio_years, cash_flow=net_cash_flow),
        ["portfolio_id"],
        project_count="started",
        total_capex="if(year_num = 0, -operating, 0)",
        returned="if(year_num > 0, cash_flow, 0)",
    )
    return pooled_returns.selectExpr(
        "portfolio_id",
        "project_count",
        "total_capex",
        "returned / total_capex AS cash_multiple",
        "irr AS pooled_irr",
    )


def _income_sql(year: str) -> str:
    """Build SQL for a year's exact income per unit of capex, using the full yield after the ramp."""
    return f"coalesce(try_element_at(ramp, {year}) * yield_on_cost, yield_on_cost)"


def _min_income_sql(last_year: str) -> str:
    """Build SQL for the minimum income in years 1 to ``last_year``, or null if the range is empty."""
    incomes = f"transform(sequence(1, {last_year}), t -> {_income_sql('t')})"
    return f"if({last_year} > 0, array_min({incomes}), NULL)"


def _cash_flow_sql(year: str, levered: bool = False) -> str:
    """Build SQL for a year's cash flow per unit of capex, as a double with the exact value's sign."""
    loan, net_income = "0", _income_sql(year)
    if levered:
        loan = "loan_to_cost"
        net_income = f"{net_income} - {_INTEREST_SQL}"
    # Scaling the exit-year flow by the cap rate defers the division, keeping the numerator exact.
    scaled_exit_flow = (
        f"CAST({net_income} - {loan} AS decimal(24,8)) * exit_cap_rate + yield_on_cost"
    )
    return f"""
        CASE {year}
            WHEN 0 THEN double({loan} - 1)
            WHEN hold_years THEN try_divide(double({scaled_exit_flow}), exit_cap_rate)
            ELSE double({net_income})
        END
    """
