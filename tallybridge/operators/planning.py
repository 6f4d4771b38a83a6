"""Driver-based planning: weekly plans from unit capacity, and projections from planner outlooks.

Each step operates on a single roster row, so building a plan requires no shuffle.
"""

from dataclasses import dataclass
from datetime import date
from decimal import localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from tallybridge.functions.arithmetic import Number, decimal_lit, to_decimal
from tallybridge.functions.lists import last_per_key
from tallybridge.operators.feed import FIRST_MONDAY
from tallybridge.operators.groups import Keys, aggregate, with_columns, cross_join_cases
from tallybridge.operators.variance import NETWORK_KEY, aggregate_bridge_totals
from tallybridge.sources.schemas import MONEY, RATE, VOLUME

# The scale is large enough to represent exactly any volume whose cost could fall on a half cent.
_PRECISE_VOLUME_TYPE = "decimal(30,17)"


@dataclass(frozen=True)
class PlanAssumptions:
    """Input assumptions for a planning cycle. Shares and growth rates are fractions."""

    start: date = FIRST_MONDAY
    weeks: int = 26
    operating_days: Number = 6.5  # per week
    opening_load: Number = (
        0.55  # fraction of full capacity, before the first week's growth
    )
    weekly_growth: Number = 0.028
    headroom: Number = (
        1.15  # maximum deliverable volume, as a multiple of full capacity
    )
    plan_rate: Number = 2.85  # cost per package
    rate_trend: Number = 0.0009  # fraction of the plan rate, per calendar week
    grace_weeks: int = (
        5  # weeks after onboarding during which churn signals are ignored
    )


def weekly_capacity(assumptions: PlanAssumptions) -> Column:
    """Return a unit's maximum weekly package volume from its ``daily_capacity`` and headroom."""
    effective_days = to_decimal(assumptions.operating_days) * to_decimal(
        assumptions.headroom
    )
    return col("daily_capacity") * decimal_lit(effective_days)


def resolve_outlook(roster: DataFrame, assumptions: PlanAssumptions) -> DataFrame:
    """Deduplicate ``outlook`` to the last entry per week and derive ``churn_week`` from it."""
    churn_weeks_sql = f"""
        filter(outlook, entry -> entry.churn_signal
            AND entry.week_num > greatest(onboard_week + {assumptions.grace_weeks:d}, 0)).week_num
    """
    return with_columns(
        with_columns(roster, outlook=last_per_key("outlook", "week_num")),
        churn_week=f"array_min({churn_weeks_sql})",
        outlook="map_from_arrays(outlook.week_num, outlook)",
    )


def build_period_spine(roster: DataFrame, assumptions: PlanAssumptions) -> DataFrame:
    """Generate one row per unit for each week of the cycle after its ``onboard_week``."""
    week_sequence_sql = (
        f"sequence(greatest(onboard_week + 1, 1), {assumptions.weeks:d})"
    )
    eligible_units = roster.filter(
        f"onboard_week < {assumptions.weeks:d} AND daily_capacity IS NOT NULL"
    )
    return with_columns(
        eligible_units.selectExpr("*", f"explode({week_sequence_sql}) AS week_num"),
        week_start=f"date_add(DATE '{assumptions.start.isoformat()}', 7 * (week_num - 1))",
    )


def with_growth_plan(
    spine: DataFrame, assumptions: PlanAssumptions, to_round: bool = True
) -> DataFrame:
    """Add an uncapped ``plan_volume`` compounded from the unit's first week and a flat ``plan_rate``.

    Set ``to_round`` if the results will be rounded: they are then computed as decimals so that
    rounding ties are exact. Otherwise doubles are used, which is several times faster.
    """
    initial_load = to_decimal(assumptions.operating_days) * to_decimal(
        assumptions.opening_load
    )
    growth_factor = 1 + to_decimal(assumptions.weekly_growth)
    load_sql = f"{initial_load:f} * pow({growth_factor:f}, week_num - onboard_week)"
    volume_sql = f"daily_capacity * {load_sql}"
    if to_round:
        with localcontext(prec=50):
            weekly_loads = [
                f"{initial_load * growth_factor**week:.20f}"
                for week in range(assumptions.weeks + 1)
            ]
        # Spark has no decimal pow(), so look up precomputed values. Only units onboarded before
        # the cycle can index past the end of the array and fall back to pow().
        lookup_sql = f"get(array({', '.join(weekly_loads)}), week_num - onboard_week)"
        load_sql = f"coalesce({lookup_sql}, CAST({load_sql} AS decimal(30,20)))"
        volume_sql = f"CAST(daily_capacity * {load_sql} AS {_PRECISE_VOLUME_TYPE})"
    return with_columns(
        spine, plan_volume=volume_sql, plan_rate=decimal_lit(assumptions.plan_rate)
    )


def capacity_clamp(plan: DataFrame, assumptions: PlanAssumptions) -> DataFrame:
    """Add ``actual_volume``: plan volume adjusted by ``demand_shock``, clamped to [0, capacity]."""
    demand = expr("plan_volume * (1 + coalesce(demand_shock, 0.0))")
    clamped_volume = greatest(least(demand, weekly_capacity(assumptions)), lit(0))
    return plan.withColumn(
        "actual_volume", clamped_volume.cast(plan.schema["plan_volume"].dataType)
    )


def rate_drift(plan: DataFrame, assumptions: PlanAssumptions) -> DataFrame:
    """Add ``actual_rate``: the plan rate adjusted by ``rate_shock`` and a linear weekly trend."""
    trend_sql = f"{to_decimal(assumptions.rate_trend):f} * (week_num - 1)"
    rate_sql = f"plan_rate * (1 + coalesce(rate_shock, 0.0) + {trend_sql})"
    return with_columns(plan, actual_rate=f"CAST({rate_sql} AS decimal(18,10))")


def churn_status(plan: DataFrame) -> DataFrame:
    """Add ``active_flag``. From ``churn_week`` onward, use zero volume and the plan rate."""
    is_active_sql = "churn_week IS NULL OR week_num < churn_week"
    return with_columns(
        plan,
        active_flag=is_active_sql,
        actual_volume=f"if({is_active_sql}, actual_volume, 0.0)",
        actual_rate=f"if({is_active_sql}, actual_rate, plan_rate)",
    )


def extend_cost(plan: DataFrame) -> DataFrame:
    """Add ``plan_cost`` and ``actual_cost`` as volume times rate, before any rounding."""
    return with_columns(
        plan,
        plan_cost="plan_volume * plan_rate",
        actual_cost="actual_volume * actual_rate",
    )


def project_unit_weeks(
    roster: DataFrame, assumptions: PlanAssumptions, to_round: bool = True
) -> DataFrame:
    """Compute unrounded planned and projected values for each unit and week."""
    spine = with_columns(
        build_period_spine(resolve_outlook(roster, assumptions), assumptions),
        demand_shock="outlook[week_num].demand_shock",
        rate_shock="outlook[week_num].rate_shock",
    )
    return (
        with_growth_plan(spine, assumptions, to_round)
        .transform(capacity_clamp, assumptions)
        .transform(rate_drift, assumptions)
        .transform(churn_status)
        .transform(extend_cost)
    )


def weekly_plan(
    roster: DataFrame, assumptions: PlanAssumptions = PlanAssumptions()
) -> DataFrame:
    """Return the cycle's plan and projection, rounded to the weekly feed's decimal types."""
    measure_columns = [
        col(f"{prefix}_{measure}").cast(data_type)
        for prefix in ("plan", "actual")
        for measure, data_type in (("volume", VOLUME), ("rate", RATE), ("cost", MONEY))
    ]
    return project_unit_weeks(roster, assumptions).select(
        "network_id",
        "unit_id",
        "region",
        "week_start",
        "week_num",
        *measure_columns,
        "active_flag",
    )


def outlook_bridge(
    roster: DataFrame,
    assumptions: PlanAssumptions = PlanAssumptions(),
    by: Keys = NETWORK_KEY,
) -> DataFrame:
    """Decompose the projected weekly cost variance from plan into volume and rate effects."""
    unit_weeks = project_unit_weeks(roster, assumptions, to_round=False)
    totals = aggregate_bridge_totals(unit_weeks, [*by, "week_num"])
    return totals.withColumnRenamed("actual_cost", "projected_cost")


def plan_capacity_gap(
    roster: DataFrame,
    growth_rates: DataFrame,
    assumptions: PlanAssumptions = PlanAssumptions(),
    by: Keys = NETWORK_KEY,
) -> DataFrame:
    """Compute the planned volume in excess of capacity for each ``growth_bps`` in ``growth_rates``.

    Plan volume and its cap are both proportional to capacity, so units are pre-aggregated into
    cohorts by onboarding week before being expanded across weeks and growth rates.
    """
    cohorts = aggregate(
        roster.filter("daily_capacity >= 0"),
        [*by, "onboard_week"],
        units="count(*)",
        working_units="count_if(daily_capacity > 0)",
        daily_capacity="sum(daily_capacity)",
    )
    growth_factor = expr("pow(1 + growth_bps / 10000, week_num - onboard_week)")
    cohort_weeks = with_columns(
        build_period_spine(cross_join_cases(cohorts, growth_rates), assumptions),
        full=col("daily_capacity") * float(assumptions.operating_days),
        load=growth_factor * float(assumptions.opening_load),
        headroom=lit(float(assumptions.headroom)),
    )
    capacity_gaps = aggregate(
        cohort_weeks,
        [*by, "growth_bps", "week_num"],
        units="sum(units)",
        capped_units="sum(if(load > headroom, working_units, 0))",
        plan_volume="sum(full * load)",
        excess_volume="sum(full * greatest(load - headroom, 0))",
    )
    return capacity_gaps.withColumn(
        "excess_cost", col("excess_volume") * float(assumptions.plan_rate)
    )
