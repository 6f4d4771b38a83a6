"""Root-cause diagnostics for variances: rate drift, volume shortfalls and churn.

``deduped_reports`` is the output of ``feed.latest_reports``; ``weekly_reports`` is the raw feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    product,
    rank,
    when,
)

from tallybridge.functions.arithmetic import percent, ratio, rounded_ratio
from tallybridge.functions.lists import array_median
from tallybridge.operators.feed import (
    UNIT_PARTITION_KEY,
    MEASURE_COLUMNS,
    UNIT_KEY,
    latest_reports,
)
from tallybridge.operators.groups import (
    Keys,
    aggregate,
    join_group_summary,
    with_columns,
    exact_median,
)
from tallybridge.operators.planning import PlanAssumptions, weekly_capacity
from tallybridge.operators.variance import (
    BRIDGE_TERMS,
    NETWORK_KEY,
    VARIANCE_EXPR,
    aggregate_bridge_totals,
    top_k_units,
    filter_trailing_weeks,
)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_PRICED_AND_ACTIVE = "active_flag AND actual_rate IS NOT NULL AND plan_rate IS NOT NULL"
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def regional_rate_drift(
    deduped_reports: DataFrame, by: Keys = NETWORK_KEY
) -> DataFrame:
    """Fit each region's weekly least-squares trend in rate variance, ranked within its network."""
    rate_variance = "(actual_rate - plan_rate)"
    moments = {
        "n": "count(*)",
        "x": "sum(week_num)",
        "xx": "sum(bigint(week_num) * week_num)",
        "y": f"sum({rate_variance})",
        "xy": f"sum({rate_variance} * week_num)",
    }
    region_moments = aggregate(
        deduped_reports.filter(_PRICED_AND_ACTIVE), [*by, "region"], **moments
    )
    network_window = Window.partitionBy(*by)
    slopes = region_moments.select(
        *by,
        "region",
        col("n").alias("observations"),
        _least_squares_slope(*(col(name) for name in moments)).alias("weekly_drift"),
        _least_squares_slope(
            *(F.sum(name).over(network_window) for name in moments)
        ).alias("network_drift"),
    )
    drift_rank = rank().over(network_window.orderBy(desc("weekly_drift")))
    return slopes.withColumn("drift_rank", drift_rank).filter(
        "weekly_drift IS NOT NULL"
    )


def volume_shortfall_causes(
    deduped_reports: DataFrame,
    roster: DataFrame,
    ramp_weeks: int = 4,
    assumptions: PlanAssumptions = PlanAssumptions(),
    by: Keys = NETWORK_KEY,
) -> DataFrame:
    """Sum the volume effect by first matching cause: churn, unknown unit, capacity, ramp or demand."""
    roster_lookup = roster.selectExpr(
        "unit_id", "onboard_week", "daily_capacity", "true AS in_roster"
    )
    is_ramping = expr(f"onboard_week > 0 AND week_num - onboard_week <= {ramp_weeks:d}")
    cause = (
        when(expr("NOT active_flag"), "churn")
        .when(isnull("in_roster"), "unknown_unit")
        .when(col("plan_volume") > weekly_capacity(assumptions), "capacity")
        .when(is_ramping, "ramp")
        .otherwise("demand")
    )
    valid_reports = deduped_reports.dropna(
        subset=["plan_volume", "actual_volume", "plan_rate"]
    )
    return aggregate(
        valid_reports.join(roster_lookup, "unit_id", "left").withColumn("cause", cause),
        [*by, "cause"],
        unit_weeks="count(*)",
        units="count(DISTINCT unit_id)",
        volume_variance="sum(actual_volume - plan_volume)",
        volume_effect=f"sum({BRIDGE_TERMS['volume_effect']})",
    )


def unit_deep_dive(
    weekly_reports: DataFrame,
    roster: DataFrame,
    weeks: int = 4,
    k: int = 5,
    ramp_weeks: int = 4,
) -> DataFrame:
    """Classify the likely ``cause`` of each network's ``k`` largest recent cost overruns.

    The first matching rule applies: ``onboarding`` if the unit is in its ramp period; ``one_off``
    if one of several weeks accounts for at least 75% of the overrun; ``volume`` if the volume
    effect is at least the rate effect; ``regional_rates`` if the rate premium of the region's other
    units explains at least half of the rate effect; otherwise ``own_rates``. Only the latest report
    per unit and week is used.
    """
    unit_totals = aggregate_bridge_totals(
        latest_reports(filter_trailing_weeks(weekly_reports, weeks)).dropna(
            subset=MEASURE_COLUMNS
        ),
        [*NETWORK_KEY, "unit_id", "region"],
        weeks="count(*)",
        first_week="min(week_num)",
        worst_week=f"max({VARIANCE_EXPR})",
    ).withColumn("cost_variance", expr(VARIANCE_EXPR))
    region_key = [*NETWORK_KEY, "region"]
    top_overruns = join_group_summary(
        top_k_units(unit_totals, NETWORK_KEY, "cost_variance", k).filter(
            "cost_variance > 0"
        ),
        aggregate(
            unit_totals,
            region_key,
            region_effect="sum(rate_effect)",
            region_plan="sum(plan_cost)",
        ),
        region_key,
    )
    peer_rate_premium = ratio("region_effect - rate_effect", "region_plan - plan_cost")
    cause_sql = f"""
        CASE WHEN onboard_week > 0 AND first_week - onboard_week <= {ramp_weeks:d} THEN 'onboarding'
             WHEN weeks > 1 AND 4 * worst_week >= 3 * cost_variance THEN 'one_off'
             WHEN volume_effect >= rate_effect THEN 'volume'
             WHEN 2 * regional_rate_effect >= rate_effect THEN 'regional_rates'
             ELSE 'own_rates' END AS cause
    """
    metric_columns = (
        "cost_variance",
        "volume_effect",
        "rate_effect",
        "regional_rate_effect",
    )
    return (
        top_overruns.join(roster.select("unit_id", "onboard_week"), "unit_id", "left")
        .withColumn("regional_rate_effect", col("plan_cost") * peer_rate_premium)
        .selectExpr(
            *NETWORK_KEY, "place", "unit_id", "region", *metric_columns, cause_sql
        )
    )


def ramp_cohort_curve(weekly_reports: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute volume attainment against plan by onboarding cohort and weeks since onboarding.

    Reports are deduplicated to the latest version after the join has filtered out the other units.
    """
    cohort_units = roster.filter("onboard_week > 0").select("unit_id", "onboard_week")
    unit_weeks = with_columns(
        latest_reports(
            join_group_summary(weekly_reports, cohort_units, ["unit_id"], "inner")
        ),
        weeks_since_onboard="week_num - onboard_week",
    ).filter(
        "weeks_since_onboard > 0 AND plan_volume > 0 AND actual_volume IS NOT NULL"
    )
    cohort_key = ["onboard_week", "weeks_since_onboard"]
    curve = exact_median(
        unit_weeks,
        cohort_key,
        percent("actual_volume", "plan_volume"),
        "median_pct",
        unit_weeks="1",
        at_plan="int(actual_volume >= plan_volume)",
        actual="actual_volume",
        plan="plan_volume",
    )
    pct_of_plan = percent("actual", "plan").alias("pct_of_plan")
    return curve.select(*cohort_key, "unit_weeks", "at_plan", pct_of_plan, "median_pct")


def unit_survival(
    weekly_reports: DataFrame, roster: DataFrame, by: Keys = NETWORK_KEY
) -> DataFrame:
    """Estimate Kaplan-Meier hazard and survival by tenure, to calibrate the plan's churn assumption.

    A unit that never went inactive is censored at its last report.
    """
    unit_key = [*by, "unit_id"]
    roster_reports = join_group_summary(
        weekly_reports, roster.select("unit_id", "onboard_week"), ["unit_id"], "inner"
    )
    unit_tenures = aggregate(
        with_columns(roster_reports, tenure="week_num - onboard_week").filter(
            "tenure > 0"
        ),
        unit_key,
        left_at="min(if(NOT active_flag, tenure, NULL))",
        seen_until="max(tenure)",
    )
    exit_counts = aggregate(
        with_columns(unit_tenures, tenure="coalesce(left_at, seen_until)"),
        [*by, "tenure"],
        churned="count(left_at)",
        censored="count_if(left_at IS NULL)",
    )
    network_window = Window.partitionBy(*by)
    at_risk = expr("sum(churned + censored)").over(
        network_window.orderBy(desc("tenure"))
    )
    life_table = with_columns(
        exit_counts.select(
            *by, "tenure", at_risk.alias("at_risk"), "churned", "censored"
        ),
        hazard="churned / at_risk",
    )
    return with_columns(
        life_table,
        survival=product(expr("1 - hazard")).over(network_window.orderBy("tenure")),
    )


def rate_variance_percentiles(
    weekly_reports: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    by: Keys = NETWORK_KEY,
) -> DataFrame:
    """Estimate rate variance percentiles, to show whether overruns are widespread or in the tail."""
    approx_percentiles = percentile_approx(
        expr("double(actual_rate - plan_rate)"),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    distribution = aggregate(
        weekly_reports.filter(_PRICED_AND_ACTIVE),
        by,
        observations="count(*)",
        _q=approx_percentiles,
    )
    percentile_columns = (
        f"_q[{i}] AS p{percentile:02d}" for i, percentile in enumerate(percentiles)
    )
    return distribution.selectExpr(*by, "observations", *percentile_columns)


def active_units_estimate(weekly_reports: DataFrame) -> DataFrame:
    """Estimate distinct active units per region: weekly, over a trailing four weeks and to date.

    Only the HLL sketches per region and week are shuffled; longer periods merge those sketches.
    """
    sketches = aggregate(
        weekly_reports.filter("active_flag"),
        ["region", "week_num"],
        row_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(unit_id), {_HLL_PRECISION_BITS})",
    )
    cumulative_window = Window.partitionBy("region").orderBy("week_num")
    merged_sketch = hll_union_agg("sketch")
    return with_columns(
        sketches,
        units_week="hll_sketch_estimate(sketch)",
        units_4_weeks=hll_sketch_estimate(
            merged_sketch.over(cumulative_window.rangeBetween(-3, 0))
        ),
        units_to_date=hll_sketch_estimate(merged_sketch.over(cumulative_window)),
    ).drop("sketch")


def disruption_outliers(
    deduped_reports: DataFrame, threshold: float = 3.5, min_weeks: int = 8
) -> DataFrame:
    """Return the weeks in which a unit's volume attainment is an outlier for that unit.

    The modified z-score uses the median and median absolute deviation (MAD), so outliers do not
    inflate the scale. A unit has one latest report per week, which bounds the collected array.
    """
    valid_reports = deduped_reports.filter(
        "active_flag AND plan_volume > 0 AND actual_volume IS NOT NULL"
    )
    unit_history = aggregate(
        with_columns(valid_reports, attainment=ratio("actual_volume", "plan_volume")),
        UNIT_PARTITION_KEY,
        weeks="collect_list(struct(week_num, attainment))",
    ).filter(f"size(weeks) >= {min_weeks:d}")
    unit_medians = with_columns(unit_history, typical=array_median("weeks.attainment"))
    mad = array_median("transform(weeks, week -> abs(week.attainment - typical))")
    outliers_sql = f"""
        filter(
            transform(weeks, week -> struct(
                week.week_num AS week_num,
                week.attainment AS attainment,
                typical,
                try_divide(week.attainment - typical, {MAD_TO_SIGMA}D * spread) AS score
            )),
            week -> spread >= 1e-9 AND abs(week.score) > {float(threshold)}D
        )
    """
    return with_columns(unit_medians, spread=mad).selectExpr(
        *UNIT_KEY, f"inline({outliers_sql})"
    )


def _least_squares_slope(
    n: Column, sum_x: Column, sum_xx: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Compute the least-squares slope from exact sums; null if all x values are equal."""
    n = n.cast("decimal(19,0)")
    sum_x = sum_x.cast("decimal(19,0)")
    return rounded_ratio(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x, 8)
