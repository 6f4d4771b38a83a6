"""Multi-currency consolidation of entity gross merchandise value (GMV) into group net revenue.

Amounts are exact decimals, in thousands. A posting with no GMV, or no FX rate for its currency and
month, is *unpriced*: it is excluded from totals, and each total reports the excluded count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from tallybridge.functions.arithmetic import (
    Expr,
    Number,
    decimal_lit,
    percent,
    ratio,
    to_column,
    to_decimal,
)
from tallybridge.functions.layout import explode_statement_lines
from tallybridge.functions.text import format_accounting, remove_first_occurrence
from tallybridge.operators.groups import (
    Keys,
    aggregate,
    join_group_summary,
    with_columns,
    cross_join_cases,
    with_row_number,
    with_group_totals,
)

GROUP_MONTH_KEY = ("group_id", "month_start")
ENTITY_BOOK_KEY = ("group_id", "entity_id", "currency", "month_start")

# Default scenarios: strong, base and weak USD, and take rates from 8% to 15% in 50 bps steps.
BASE_SCENARIO = "base"
_USD_SCENARIOS = ("strong", BASE_SCENARIO, "weak")
TAKE_RATES_BPS = tuple(range(800, 1501, 50))

# Sums have precision 38. Cast them down first, or Spark reduces the scale when multiplying.
TRANSLATED_TYPE = "decimal(29,8)"
_REVENUE_TYPE = "decimal(33,12)"

UNPRICED_REASON_SQL = """
    CASE WHEN gmv IS NULL THEN 'no_value'
         WHEN currency IS NULL THEN 'no_currency'
         WHEN fx_rate IS NULL THEN 'no_rate' END
"""


@dataclass(frozen=True)
class ConsolidationTerms:
    """Parameters for a group's monthly consolidation."""

    take_rate: Number = 0.12  # fraction of GMV recognised as revenue
    elimination: Number = 0.02  # fraction of gross revenue that is intercompany
    overhead: Number = 150  # in thousands, charged once per group and month
    reporting_currency: str = "USD"


def with_fx_rate(
    df: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str | None = None,
) -> DataFrame:
    """Add ``scenario`` and ``fx_rate`` by currency and month, with no fallback to other months.

    If ``scenario`` is None, each row is repeated for every scenario in ``fx_rates``.
    """
    if scenario is None:
        scenario_rows = cross_join_cases(df, fx_rates.select("scenario").distinct())
    else:
        scenario_rows = df.withColumn("scenario", lit(scenario))
    rate = when(col("currency") == terms.reporting_currency, decimal_lit(1)).otherwise(
        col("rate")
    )
    joined = scenario_rows.join(
        fx_rates, ["scenario", "currency", "month_start"], "left"
    )
    return joined.select(*scenario_rows.columns, rate.alias("fx_rate"))


def translated_total_sql(rate: str = "fx_rate", where: str = "true") -> str:
    """Build SQL that sums GMV in the reporting currency, defaulting to 0 if no row is priced."""
    return f"CAST(zeroifnull(sum(gmv * {rate}) FILTER (WHERE {where})) AS {TRANSLATED_TYPE})"


def aggregate_priced_postings(
    postings_with_fx: DataFrame, by: Keys, **extra_aggs: Expr
) -> DataFrame:
    """Aggregate ``with_fx_rate`` output into ``usd_gmv`` and ``unpriced_postings`` per group."""
    unpriced_count = "count_if(gmv IS NULL OR fx_rate IS NULL)"
    return aggregate(
        postings_with_fx,
        by,
        usd_gmv=translated_total_sql(),
        unpriced_postings=unpriced_count,
        **extra_aggs,
    )


def unpriced_postings(postings_with_fx: DataFrame) -> DataFrame:
    """Return the postings excluded from totals, with a ``reason`` column."""
    return (
        with_columns(postings_with_fx, reason=UNPRICED_REASON_SQL)
        .filter("reason IS NOT NULL")
        .drop("fx_rate")
    )


def compute_gross_revenue(gmv: Expr, terms: ConsolidationTerms) -> Column:
    """Return GMV multiplied by the take rate."""
    return to_column(gmv) * decimal_lit(terms.take_rate)


def compute_net_revenue(gross_revenue: Expr, terms: ConsolidationTerms) -> Column:
    """Return monthly gross revenue less intercompany elimination and overhead."""
    retained_fraction = decimal_lit(1 - to_decimal(terms.elimination))
    return to_column(gross_revenue) * retained_fraction - decimal_lit(terms.overhead)


def with_net_revenue(statement: DataFrame, terms: ConsolidationTerms) -> DataFrame:
    """Add ``elimination``, ``overhead`` and ``net_revenue`` to rows that have ``gross_revenue``."""
    return with_columns(
        statement,
        elimination=col("gross_revenue") * decimal_lit(terms.elimination),
        overhead=decimal_lit(terms.overhead),
        net_revenue=compute_net_revenue("gross_revenue", terms),
    )


def aggregate_entity_books(postings: DataFrame) -> DataFrame:
    """Sum ``gmv`` per entity, currency and month, counting all ``postings`` and ``valued`` ones.

    Already aggregated input is returned unchanged, so several outputs can share one postings scan.
    """
    if "valued" in postings.columns:
        return postings
    counts = {"postings": "count(*)", "valued": "count(gmv)"}
    return aggregate(
        postings, ENTITY_BOOK_KEY, **counts, gmv="CAST(sum(gmv) AS decimal(20,2))"
    )


def entity_revenue(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str | None = None,
) -> DataFrame:
    """Compute local and translated revenue per entity, currency and month."""
    entity_books = aggregate_entity_books(postings)
    local_revenue = with_columns(
        with_fx_rate(entity_books, fx_rates, terms, scenario),
        local_revenue=compute_gross_revenue("gmv", terms),
    )
    return local_revenue.selectExpr(
        *ENTITY_BOOK_KEY,
        "scenario",
        "gmv",
        "fx_rate",
        "local_revenue",
        "local_revenue * fx_rate AS usd_revenue",
        "fx_rate IS NULL AS rate_missing",
    )


def entity_ledger(
    revenue: DataFrame, terms: ConsolidationTerms = ConsolidationTerms()
) -> DataFrame:
    """Unpivot one scenario's revenue into five ledger lines, from GMV to translated revenue."""
    line_items = explode_statement_lines(
        ("line_num", "line_item", "amount"),
        ("gmv", "gmv"),
        ("take_rate_pct", decimal_lit(100 * to_decimal(terms.take_rate))),
        ("local_revenue", "local_revenue"),
        ("fx_rate", "fx_rate"),
        ("usd_revenue", "usd_revenue"),
    )
    return revenue.select(*ENTITY_BOOK_KEY, line_items)


def consolidate(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Compute gross revenue, deductions and net revenue per group, month and scenario."""
    statement_key = [*GROUP_MONTH_KEY, "scenario"]
    entity_books = aggregate_entity_books(postings)
    # Count entities and pre-aggregate their books before the scenario fan-out multiplies the rows.
    entity_counts = aggregate(
        entity_books, GROUP_MONTH_KEY, entities="count(DISTINCT entity_id)"
    )
    currency_totals = aggregate(
        entity_books,
        [*GROUP_MONTH_KEY, "currency"],
        gmv="CAST(sum(gmv) AS decimal(22,2))",
        postings="sum(postings)",
        valued="sum(valued)",
    )
    totals = aggregate(
        with_fx_rate(currency_totals, fx_rates, terms),
        statement_key,
        usd_gmv=translated_total_sql(),
        unpriced_postings="sum(postings - nvl2(fx_rate, valued, 0))",
    ).join(entity_counts, list(GROUP_MONTH_KEY))
    gross_revenue = compute_gross_revenue("usd_gmv", terms).alias("gross_revenue")
    gross_statement = totals.select(
        *statement_key, "entities", "unpriced_postings", gross_revenue
    )
    return with_net_revenue(gross_statement, terms)


def reconciliation_breaks(revenue: DataFrame, statement: DataFrame) -> DataFrame:
    """Return the statements whose gross revenue differs from the sum of their entities' revenue."""
    statement_key = [*GROUP_MONTH_KEY, "scenario"]
    signed_amounts = revenue.selectExpr(
        *statement_key, f"CAST(usd_revenue AS {_REVENUE_TYPE}) AS amount"
    ).unionByName(
        statement.selectExpr(
            *statement_key, f"CAST(-gross_revenue AS {_REVENUE_TYPE}) AS amount"
        )
    )
    return aggregate(signed_amounts, statement_key, difference="sum(amount)").filter(
        "round(difference, 6) <> 0"
    )


def entity_contribution(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
    name_suffix: str = " Marketplace",
) -> DataFrame:
    """Compute each entity's revenue and share of its group's monthly total.

    ``label`` is the entity's latest name with the first occurrence of ``name_suffix`` removed.
    """
    postings_with_fx = with_fx_rate(postings, fx_rates, terms, scenario)
    latest_name = "max_by(entity_name, posting_id)"
    entity_totals = aggregate_priced_postings(
        postings_with_fx, [*GROUP_MONTH_KEY, "entity_id"], name=latest_name
    )
    group_totals = aggregate(
        postings_with_fx, GROUP_MONTH_KEY, group_gmv=translated_total_sql()
    )
    return join_group_summary(entity_totals, group_totals, GROUP_MONTH_KEY).select(
        *GROUP_MONTH_KEY,
        "entity_id",
        remove_first_occurrence("name", name_suffix).alias("label"),
        F.round(compute_gross_revenue("usd_gmv", terms)).alias("usd_revenue"),
        percent("usd_gmv", "group_gmv").alias("share_pct"),
        "unpriced_postings",
    )


def scenario_grid(
    postings: DataFrame,
    fx_rates: DataFrame,
    take_rates_bps: Sequence[int] = TAKE_RATES_BPS,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Build a statement per scenario and take rate, aggregating before the take-rate fan-out."""
    statement_key = [*GROUP_MONTH_KEY, "scenario"]
    totals = aggregate_priced_postings(
        with_fx_rate(postings, fx_rates, terms), statement_key
    )
    grid = with_columns(
        totals.withColumn("take_rate_bps", explode(lit(list(take_rates_bps)))),
        gross_revenue="usd_gmv * CAST(take_rate_bps * 0.0001 AS decimal(5,4))",
    )
    return with_net_revenue(grid, terms).select(
        *statement_key,
        "take_rate_bps",
        "gross_revenue",
        "elimination",
        "net_revenue",
        "unpriced_postings",
    )


def fx_swing(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Compute the net revenue change from strong to weak USD as a percentage of the base case.

    Only postings priced in all three scenarios are included, so the totals are comparable.
    """
    gross_by_scenario = {
        name: compute_gross_revenue(translated_total_sql(name, "usable"), terms)
        for name in _USD_SCENARIOS
    }
    net_revenue = aggregate(
        _with_scenario_rates(postings, fx_rates, terms),
        GROUP_MONTH_KEY,
        **{
            f"net_{name}": compute_net_revenue(gross_by_scenario[name], terms)
            for name in _USD_SCENARIOS
        },
        unpriced_postings="count_if(NOT usable)",
    )
    swing_pct = percent("net_weak - net_strong", "net_base").alias("swing_pct")
    return net_revenue.select(*net_revenue.columns[:-1], swing_pct, "unpriced_postings")


def fx_exposure(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Break down ``fx_swing`` by currency, with each currency's share of base revenue.

    A month's ``net_swing`` values sum to its weak-USD net revenue minus its strong-USD net revenue.
    """
    currency_revenue = aggregate(
        _with_scenario_rates(postings, fx_rates, terms).filter("usable"),
        [*GROUP_MONTH_KEY, "currency"],
        **{
            name: compute_gross_revenue(translated_total_sql(name), terms)
            for name in _USD_SCENARIOS
        },
    )
    return with_group_totals(
        currency_revenue, GROUP_MONTH_KEY, group_base="sum(base)"
    ).select(
        *GROUP_MONTH_KEY,
        "currency",
        col("base").alias("base_revenue"),
        percent("base", "group_base").alias("share_pct"),
        (
            compute_net_revenue("weak", terms) - compute_net_revenue("strong", terms)
        ).alias("net_swing"),
    )


def take_rate_sensitivity(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Compute net revenue per percentage point of take rate, and the break-even take rate."""
    statement_key = [*GROUP_MONTH_KEY, "scenario"]
    net_per_point = col("usd_gmv") * decimal_lit(
        (1 - to_decimal(terms.elimination)) / 100
    )
    break_even_pct = when(
        expr("usd_gmv > 0"), ratio(decimal_lit(terms.overhead), net_per_point)
    )
    return aggregate_priced_postings(
        with_fx_rate(postings, fx_rates, terms), statement_key
    ).select(
        *statement_key,
        "usd_gmv",
        net_per_point.alias("net_per_point"),
        break_even_pct.alias("break_even_pct"),
        "unpriced_postings",
    )


def consolidation_schedule(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Build the signed line items that reconcile a month's entity revenue to group net revenue.

    ``complete`` is false on every line whose amount excludes an unpriced posting.
    """
    numbered_entities = with_row_number(
        aggregate_priced_postings(
            with_fx_rate(postings, fx_rates, terms, scenario),
            [*GROUP_MONTH_KEY, "entity_id"],
        ),
        GROUP_MONTH_KEY,
        "shiftright(entity_id, 16)",
        ["entity_id"],
        "entity_num",
        entities="1",
        group_gmv="usd_gmv",
        group_unpriced="unpriced_postings",
    )
    amounts = with_columns(
        numbered_entities,
        revenue=compute_gross_revenue("usd_gmv", terms),
        gross_revenue=compute_gross_revenue(
            f"CAST(group_gmv AS {TRANSLATED_TYPE})", terms
        ),
    )
    # Emit the closing lines from the last entity's row, so the postings are aggregated only once.
    line_items_sql = """
        posexplode(slice(
            array(
                ('entity' AS item, revenue AS amount),
                ('gross' AS item, gross_revenue AS amount),
                ('elimination' AS item, -elimination AS amount),
                ('overhead' AS item, -overhead AS amount),
                ('net' AS item, net_revenue AS amount)
            ),
            1,
            if(entity_num = entities, 5, 1)
        )) AS (closing_num, line)
    """
    schedule = with_net_revenue(amounts, terms).selectExpr("*", line_items_sql)
    return with_columns(
        schedule, shown=format_accounting("line.amount", suffix="K")
    ).selectExpr(
        *GROUP_MONTH_KEY,
        "entity_num + closing_num AS line_num",
        "line.item AS line_item",
        "if(closing_num = 0, entity_id, NULL) AS entity_id",
        "line.amount",
        "shown",
        "if(closing_num = 0, unpriced_postings, group_unpriced) = 0 AS complete",
    )


def constant_currency_growth(
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Compute each month's year-over-year growth, as reported and at prior-year FX rates.

    A posting is included only if its currency has a rate in both months.
    """
    currency_totals = aggregate(
        postings,
        [*GROUP_MONTH_KEY, "currency"],
        gmv="CAST(sum(gmv) AS decimal(22,2))",
        postings="count(*)",
        valued="count(gmv)",
    )
    # Duplicate each month: once as the current period, and once as the next year's prior period.
    periods = with_columns(
        currency_totals.selectExpr("*", "explode(array(true, false)) AS is_current"),
        month="if(is_current, month_start, add_months(month_start, 12))",
    )
    for rate_column, month_expr in {
        "rate_then": "add_months(month, -12)",
        "rate_now": "month",
    }.items():
        periods = with_fx_rate(
            with_columns(periods, month_start=month_expr), fx_rates, terms, scenario
        )
        periods = periods.withColumnRenamed("fx_rate", rate_column)

    has_both_rates = "rate_then IS NOT NULL AND rate_now IS NOT NULL"
    current_filter = f"{has_both_rates} AND is_current"
    prior_filter = f"{has_both_rates} AND NOT is_current"
    monthly_totals = aggregate(
        periods,
        GROUP_MONTH_KEY,
        revenue=compute_gross_revenue(
            translated_total_sql("rate_now", current_filter), terms
        ),
        prior_revenue=compute_gross_revenue(
            translated_total_sql("rate_then", prior_filter), terms
        ),
        constant_revenue=compute_gross_revenue(
            translated_total_sql("rate_then", current_filter), terms
        ),
        skipped_postings=f"sum(postings - if({has_both_rates}, valued, 0))",
        has_both="bool_or(is_current) AND bool_or(NOT is_current)",
    )
    return monthly_totals.filter("has_both").select(
        *GROUP_MONTH_KEY,
        "revenue",
        "prior_revenue",
        "constant_revenue",
        expr("revenue - constant_revenue AS fx_effect"),
        percent("revenue - prior_revenue", "prior_revenue").alias("growth_pct"),
        percent("constant_revenue - prior_revenue", "prior_revenue").alias(
            "constant_growth_pct"
        ),
        "skipped_postings",
    )


def _with_scenario_rates(
    postings: DataFrame, fx_rates: DataFrame, terms: ConsolidationTerms
) -> DataFrame:
    """Add a rate column per USD scenario, and a ``usable`` flag for postings priced in all."""
    pivoted_rates = aggregate(
        fx_rates,
        ["currency", "month_start"],
        **{
            name: f"max(rate) FILTER (WHERE scenario = '{name}')"
            for name in _USD_SCENARIOS
        },
    )
    par_rate = when(col("currency") == terms.reporting_currency, decimal_lit(1))
    postings_with_fx = with_columns(
        postings.join(pivoted_rates, ["currency", "month_start"], "left"),
        **{name: par_rate.otherwise(col(name)) for name in _USD_SCENARIOS},
    )
    return with_columns(
        postings_with_fx,
        usable=" AND ".join(f"{name} IS NOT NULL" for name in ("gmv", *_USD_SCENARIOS)),
    )
