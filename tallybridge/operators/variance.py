"""Plan vs. actual cost variance for delivery networks, decomposed into volume and rate effects.

Variance is actual minus plan, so a negative cost variance is favourable. ``weekly`` is not
deduplicated here; apply ``feed.latest_reports`` first so corrections supersede earlier reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last, lit

from tallybridge.functions.arithmetic import (
    Expr,
    percent,
    rounded_percent,
    rounded_ratio,
)
from tallybridge.functions.layout import explode_statement_lines
from tallybridge.operators.groups import (
    MAX_BROADCAST_ROWS,
    Keys,
    aggregate,
    join_group_summary,
    with_columns,
    top_k,
)
from tallybridge.sources.frames import materialize

NETWORK_KEY = ("network_id",)
EFFECT_COLUMNS = ("volume_effect", "rate_effect", "interaction_effect")

# Row-level SQL expression for each amount in the variance bridge.
BRIDGE_TERMS = {
    "plan_cost": "plan_cost",
    "actual_cost": "actual_cost",
    "volume_effect": "(actual_volume - plan_volume) * plan_rate",
    "rate_effect": "(actual_rate - plan_rate) * plan_volume",
    "interaction_effect": "(actual_volume - plan_volume) * (actual_rate - plan_rate)",
}
VARIANCE_EXPR = "actual_cost - plan_cost"
RESIDUAL_EXPR = f"{VARIANCE_EXPR} - volume_effect - rate_effect - interaction_effect"

_RATE_COLUMNS = ("actual_rate", "plan_rate")
_RATE_AGGREGATES = {
    f"{rate}_{agg_func}": f"{agg_func}({rate})"
    for rate in _RATE_COLUMNS
    for agg_func in ("sum", "count")
}


def aggregate_bridge_totals(
    weekly: DataFrame, by: Keys, empty_as_zero: bool = False, **extra_aggs: Expr
) -> DataFrame:
    """Sum planned cost, actual cost and the three effects per group.

    A sum with no non-null inputs is null, or zero if ``empty_as_zero`` is set. ``weekly`` may be
    pre-aggregated at a finer grain, so that several reports can share one scan.
    """
    sum_template = "zeroifnull(sum({}))" if empty_as_zero else "sum({})"
    input_cols = weekly.columns
    sum_exprs = {
        name: sum_template.format(name if name in input_cols else expr)
        for name, expr in BRIDGE_TERMS.items()
    }
    return aggregate(weekly, by, **sum_exprs, **extra_aggs)


def plan_vs_actual(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Return planned and actual cost by week, with the variance as an amount and a percentage."""
    group_keys = [*by, "week_num", "week_start"]
    return with_columns(
        aggregate_bridge_totals(weekly, group_keys).drop(*EFFECT_COLUMNS),
        cost_variance=VARIANCE_EXPR,
        variance_pct=rounded_percent(VARIANCE_EXPR, "plan_cost", 2),
    )


def variance_bridge(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Decompose each week's cost variance into volume, rate and interaction effects.

    Costs are rounded and adjusted independently, so the effects may not sum to the total variance.
    The difference is reported as ``residual`` rather than absorbed into an effect.
    """
    group_keys = [*by, "week_num", "week_start"]
    return aggregate_bridge_totals(weekly, group_keys).selectExpr(
        *group_keys,
        *EFFECT_COLUMNS,
        f"{VARIANCE_EXPR} AS total_variance",
        f"{RESIDUAL_EXPR} AS residual",
    )


def filter_trailing_weeks(
    weekly: DataFrame,
    weeks: int = 4,
    by: Keys = NETWORK_KEY,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Filter to each network's trailing ``weeks`` weeks; networks may end in different weeks.

    Each network's last week is computed once, from the weekly ``totals`` if provided. The earliest
    of these gives a lower bound that lets the scan skip older weeks.
    """
    source_df = weekly if totals is None else totals
    (last_weeks_df,) = materialize(aggregate(source_df, by, _last_week="max(week_num)"))
    network_count, min_last_week = last_weeks_df.selectExpr(
        "count(*)", "zeroifnull(min(_last_week))"
    ).first()
    lookup_df = (
        broadcast(last_weeks_df)
        if by and network_count <= MAX_BROADCAST_ROWS
        else last_weeks_df
    )
    joined_df = join_group_summary(
        weekly.filter(col("week_num") > min_last_week - weeks), lookup_df, by
    )
    return joined_df.filter(f"week_num > _last_week - {weeks:d}").drop("_last_week")


def aggregate_recent_unit_variances(
    weekly: DataFrame,
    weeks: int = 4,
    by: Keys = NETWORK_KEY,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each unit's variances over the weeks selected by ``filter_trailing_weeks``."""
    return aggregate(
        filter_trailing_weeks(weekly, weeks, by, totals),
        [*by, "unit_id", "region"],
        cost_variance="sum(actual_cost) - sum(plan_cost)",
        volume_variance="sum(actual_volume) - sum(plan_volume)",
        avg_rate_variance=_mean_rate("actual_rate - plan_rate"),
        rate_effect=f"sum({BRIDGE_TERMS['rate_effect']})",
    )


def top_k_units(units: DataFrame, by: Keys, amount_col: str, k: int) -> DataFrame:
    """Return each group's top ``k`` units by amount, ranked from 1.

    Ties are broken by unit, then region.
    """
    sort_order = [
        desc_nulls_last(amount_col),
        asc_nulls_last("unit_id"),
        asc_nulls_last("region"),
    ]
    non_key_cols = [name for name in units.columns if name not in by]
    return top_k(units, by, sort_order, k).select(*by, "place", *non_key_cols)


def worst_units(
    unit_variances: DataFrame, k: int = 10, by: Keys = NETWORK_KEY
) -> DataFrame:
    """Return the ``k`` units with the largest cost overrun, as candidates for corrective action.

    Expects the output of ``aggregate_recent_unit_variances``.
    """
    return top_k_units(unit_variances.drop("rate_effect"), by, "cost_variance", k)


def churn_impact(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Return units that became inactive, with the planned cost of their inactive weeks.

    ``last_active_week`` actually holds the last inactive week; the name is kept as finance uses it.
    """
    return get_churned_units(
        build_unit_histories(weekly.filter("active_flag = false"), by)
    )


def build_unit_histories(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Return one row per unit and reporting region, summarising its inactive weeks, if any."""
    inactive_filter = "FILTER (WHERE NOT active_flag)"
    return aggregate(
        weekly,
        [*by, "unit_id", "region"],
        first_inactive_week=f"min(week_num) {inactive_filter}",
        last_active_week=f"max(week_num) {inactive_filter}",
        lost_plan_cost_opportunity=f"sum(plan_cost) {inactive_filter}",
    )


def get_churned_units(histories: DataFrame) -> DataFrame:
    """Derive the ``churn_impact`` result from precomputed ``build_unit_histories`` output."""
    return histories.filter("first_inactive_week IS NOT NULL")


def aggregate_by_region_week(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Pre-aggregate by region and week; week-level reports accept this in place of ``weekly``."""
    return aggregate_bridge_totals(
        weekly, [*by, "region", "week_num", "week_start"], **_RATE_AGGREGATES
    )


def rate_trend(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Compute unweighted mean rates by region and week.

    Used to distinguish regional from network-wide rate inflation.
    """
    group_keys = [*by, "region", "week_num"]
    input_cols = weekly.columns
    agg_exprs = {
        name: f"sum({name})" if name in input_cols else expr
        for name, expr in _RATE_AGGREGATES.items()
    }
    mean_cols = {
        f"avg_{rate}": rounded_ratio(f"{rate}_sum", f"{rate}_count", 4)
        for rate in _RATE_COLUMNS
    }
    return with_columns(aggregate(weekly, group_keys, **agg_exprs), **mean_cols).drop(
        *agg_exprs
    )


def ramp_performance(
    weekly: DataFrame, roster: DataFrame, by: Keys = NETWORK_KEY
) -> DataFrame:
    """Return weekly actual volume as a percentage of plan for units onboarded mid-period."""
    new_units_df = roster.filter("onboard_week > 0").select("unit_id", "onboard_week")
    return weekly.join(new_units_df, "unit_id").select(
        *by,
        "unit_id",
        "onboard_week",
        "week_num",
        F.expr("week_num - onboard_week AS weeks_since_onboard"),
        "actual_volume",
        "plan_volume",
        rounded_percent("actual_volume", "plan_volume", 1).alias("pct_of_plan"),
    )


def bridge_waterfall(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Build a six-step waterfall from full-period planned to actual cost, with running totals."""
    steps = explode_statement_lines(
        ("step_num", "step", "amount", "running_level"),
        ("plan", "plan_cost", "plan_cost"),
        ("volume", "volume_effect", "plan_cost + volume_effect"),
        ("rate", "rate_effect", "plan_cost + volume_effect + rate_effect"),
        ("interaction", "interaction_effect", "actual_cost - residual"),
        ("residual", "residual", "actual_cost"),
        ("actual", "actual_cost", "actual_cost"),
    )
    totals = aggregate_bridge_totals(weekly, by, empty_as_zero=True)
    # Cast costs to the effects' type. Otherwise, sharing a column with a precision-38 cost would
    # reduce the effects to that cost's decimal scale.
    amount_type = totals.schema["volume_effect"].dataType
    cast_df = with_columns(
        totals,
        plan_cost=col("plan_cost").cast(amount_type),
        actual_cost=col("actual_cost").cast(amount_type),
        residual=RESIDUAL_EXPR,
        variance_pct=rounded_percent(VARIANCE_EXPR, "plan_cost", 1),
    )
    return cast_df.select(*by, steps, "variance_pct")


def with_variance_drivers(totals: DataFrame) -> DataFrame:
    """Add the largest absolute effect and the largest opposite-sign effect to bridge totals."""
    main_driver_df = with_columns(
        totals, **_largest_effect_sql("main_driver", "main_effect", "abs({})")
    )
    return with_columns(
        main_driver_df,
        main_effect="zeroifnull(main_effect)",
        **_largest_effect_sql(
            "offset_by", "offset_effect", "if(main_effect > 0, -{0}, {0})"
        ),
    )


def variance_summary(weekly: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Return each week's variance with a favourable flag, main driver and offsetting effect."""
    group_keys = [*by, "week_num"]
    return with_variance_drivers(
        aggregate_bridge_totals(weekly, group_keys, empty_as_zero=True)
    ).selectExpr(
        *group_keys,
        f"{VARIANCE_EXPR} AS total_variance",
        f"{VARIANCE_EXPR} <= 0 AS favourable",
        "main_driver",
        "main_effect",
        "offset_by",
        "offset_effect",
    )


def rate_concentration(
    unit_variances: DataFrame, k: int = 5, by: Keys = NETWORK_KEY
) -> DataFrame:
    """Return the ``k`` units with the most unfavourable rate effect.

    Expects the output of ``aggregate_recent_unit_variances``. Shares are relative to the group's
    total unfavourable rate effect.
    """
    unfavourable_df = unit_variances.select(
        *by, "unit_id", "region", "rate_effect"
    ).filter("rate_effect > 0")
    top_units_df = join_group_summary(
        top_k_units(unfavourable_df, by, "rate_effect", k).withColumn(
            "_so_far",
            F.sum("rate_effect").over(Window.partitionBy(*by).orderBy("place")),
        ),
        aggregate(unfavourable_df, by, _total="sum(rate_effect)"),
        by,
    )
    return with_columns(
        top_units_df,
        share_pct=percent("rate_effect", "_total"),
        cumulative_share_pct=percent("_so_far", "_total"),
    ).drop("_so_far", "_total")


def regional_bridge_rollup(weekly: DataFrame) -> DataFrame:
    """Roll up the variance bridge to unit, region, network and overall levels."""
    hierarchy_cols = ["network_id", "region", "unit_id"]
    # Aggregate to unit level first so the grouping sets do not expand the fact table per level.
    unit_totals_df = aggregate_bridge_totals(weekly, hierarchy_cols)
    sum_cols = [F.expr(f"zeroifnull(sum({name})) AS {name}") for name in BRIDGE_TERMS]
    scope_col = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'region' ELSE 'network' END AS scope"
    )
    subtotals_df = unit_totals_df.groupingSets(
        [hierarchy_cols[:2], hierarchy_cols[:1]], *hierarchy_cols[:2]
    ).agg(scope_col, *sum_cols)
    grand_total_df = unit_totals_df.agg(lit("all").alias("scope"), *sum_cols)
    return (
        unit_totals_df.selectExpr("'unit' AS scope", "*")
        .fillna(0, list(BRIDGE_TERMS))
        .unionByName(subtotals_df, allowMissingColumns=True)
        .unionByName(grand_total_df, allowMissingColumns=True)
    )


def build_network_summary(
    histories: DataFrame, totals: DataFrame, roster: DataFrame
) -> DataFrame:
    """Build one review summary row per network: unit counts, cost totals and weeks over plan.

    ``histories`` comes from ``build_unit_histories``. ``totals`` comes from
    ``aggregate_bridge_totals``, grouped by network and week or at a finer grain.
    """
    units_df = aggregate(
        histories, [*NETWORK_KEY, "unit_id"], churned="count(first_inactive_week) > 0"
    )
    unit_counts_df = aggregate(
        units_df.join(roster.select("unit_id", "onboard_week"), "unit_id", "left"),
        NETWORK_KEY,
        units="count(*)",
        new_units="count_if(onboard_week > 0)",
        churned_units="count_if(churned)",
    )
    period_totals_df = aggregate(
        aggregate_bridge_totals(totals, [*NETWORK_KEY, "week_num"]),
        NETWORK_KEY,
        last_week="max(week_num)",
        weeks_over_plan="count_if(actual_cost > plan_cost)",
        **{name: f"sum({name})" for name in BRIDGE_TERMS},
    )
    return unit_counts_df.join(period_totals_df, list(NETWORK_KEY)).select(
        *unit_counts_df.columns,
        "last_week",
        "plan_cost",
        "actual_cost",
        F.expr(f"{VARIANCE_EXPR} AS cost_variance"),
        rounded_percent(VARIANCE_EXPR, "plan_cost", 1).alias("variance_pct"),
        *EFFECT_COLUMNS,
        "weeks_over_plan",
    )


def _mean_rate(rate_expr: str) -> Column:
    return rounded_ratio(f"sum({rate_expr})", f"count({rate_expr})", 4)


def _largest_effect_sql(
    label_col: str, amount_col: str, score_template: str
) -> dict[str, str]:
    """Build SQL for the name and amount of the effect with the highest positive score.

    ``score_template`` is formatted with each effect column. Ties follow ``EFFECT_COLUMNS`` order.
    """
    max_score = f"greatest({', '.join(score_template.format(effect) for effect in EFFECT_COLUMNS)})"
    when_clauses = {
        e: f"WHEN {score_template.format(e)} > 0 AND {score_template.format(e)} = {max_score}"
        for e in EFFECT_COLUMNS
    }
    label_branches = (
        f"{clause} THEN '{effect.removesuffix('_effect')}'"
        for effect, clause in when_clauses.items()
    )
    amount_branches = (
        f"{clause} THEN {effect}" for effect, clause in when_clauses.items()
    )
    return {
        label_col: f"CASE {' '.join(label_branches)} END",
        amount_col: f"CASE {' '.join(amount_branches)} END",
    }
