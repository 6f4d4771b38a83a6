"""Reports on the weekly feed and the roster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import diagnostics, feed, planning, variance
from tallybridge.operators.planning import PlanAssumptions
from tallybridge.sources.frames import to_report, table_from_records
from tallybridge.sources.schemas import INT, record
from tallybridge.sources.tables import read_table


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual cost by network and week.

    This is the first report in a weekly review. The feed is not deduplicated, so duplicates and
    corrections are included, and an inconsistent ``week_start`` produces a separate row.
    """
    return to_report(variance.plan_vs_actual(_read_weekly(spark, data_dir)))


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each network's weekly cost variance into volume, rate and interaction effects.

    Shows whether a variance comes from package volume or from cost per package. The feed is not
    deduplicated.
    """
    return to_report(variance.variance_bridge(_read_weekly(spark, data_dir)))


def worst_units(
    spark: SparkSession, data_dir: str, weeks: int = 4, k: int = 10
) -> DataFrame:
    """Return each network's top ``k`` units by cost overrun in its most recent weeks.

    These are the units that need an action plan. A unit that changed region is ranked once per
    region, and a network with no overrun still lists its least favourable units.
    """
    recent_variances = variance.aggregate_recent_unit_variances(
        _read_weekly(spark, data_dir), weeks
    )
    return to_report(variance.worst_units(recent_variances, k))


def churn_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that became inactive and the planned cost lost to that churn.

    Churn lowers actual cost, which makes a network look misleadingly under plan. Returns one row
    per unit and region; a null active flag is not treated as inactive.
    """
    return to_report(variance.churn_impact(_read_weekly(spark, data_dir)))


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual and planned rate by network, region and week.

    Rising rates in one region suggest a local labour market issue; a rise in all regions suggests
    the rate card. The means are not weighted by volume and include inactive units.
    """
    return to_report(variance.rate_trend(_read_weekly(spark, data_dir)))


def ramp_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly actual and planned volume for units onboarded mid-period.

    Returns one row per report from these units, so a slow ramp-up shows before it affects totals.
    """
    return to_report(
        variance.ramp_performance(
            _read_weekly(spark, data_dir), _read_roster(spark, data_dir)
        )
    )


def bridge_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each network's plan-to-actual cost waterfall for the whole period.

    Returns six steps, each with a running total for charting. The residual step holds the variance
    that the three effects do not explain.
    """
    return to_report(variance.bridge_waterfall(_read_weekly(spark, data_dir)))


def variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each network's weekly variance: favourability, main driver and offsetting effect.

    In a favourable week, a volume shortfall can mask a rising rate; ``offset_by`` identifies such
    cases.
    """
    return to_report(variance.variance_summary(_read_weekly(spark, data_dir)))


def rate_concentration(
    spark: SparkSession, data_dir: str, weeks: int = 4, k: int = 5
) -> DataFrame:
    """Return each network's top ``k`` units by recent unfavourable rate effect.

    If the effect is concentrated in a few units, review their rate cards first. Shares are relative
    to all of the network's units with an unfavourable rate effect, not only the top ``k``.
    """
    recent_variances = variance.aggregate_recent_unit_variances(
        _read_weekly(spark, data_dir), weeks
    )
    return to_report(variance.rate_concentration(recent_variances, k))


def regional_bridge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the variance bridge by unit, region, network and grand total.

    ``scope`` gives the aggregation level, which distinguishes a subtotal from a unit with a null
    region. Each level sums exactly to its parent, so drill-downs reconcile.
    """
    return to_report(variance.regional_bridge_rollup(_read_weekly(spark, data_dir)))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count, distinct unit count and latest week, per network and overall.

    Useful as a post-load sanity check. Row counts include duplicates, and a unit that reports in
    two networks is counted once overall.
    """
    return feed.profile_table(_read_weekly(spark, data_dir))


def weekly_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each unit for duplicates, corrections, gaps, invalid dates or costs, and reactivations.

    Identifies units with data quality issues to fix before their figures are used, and flags units
    missing from the roster.
    """
    return feed.audit_feed(_read_weekly(spark, data_dir), _read_roster(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much corrections changed each network's originally reported weekly cost.

    ``restatement`` is the net change. ``gross_restatement`` sums absolute changes, so it measures
    the reliability of the original reports.
    """
    return to_report(feed.restatement_impact(_read_weekly(spark, data_dir)))


def regional_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by rate trend to identify rate cards that need review.

    The trend is fitted to the latest reports of active units and shown next to the network-wide
    trend. It requires at least two distinct weeks per region.
    """
    return to_report(
        diagnostics.regional_rate_drift(_read_latest_reports(spark, data_dir))
    )


def volume_shortfall_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each network's volume effect to churn, capacity, onboarding or demand.

    Each cause needs a different response, so check this before lowering the next plan. Uses only
    the latest reports; units missing from the roster are reported as a separate cause.
    """
    latest = _read_latest_reports(spark, data_dir)
    roster = _read_roster(spark, data_dir)
    return to_report(diagnostics.volume_shortfall_causes(latest, roster))


def unit_deep_dive(
    spark: SparkSession, data_dir: str, weeks: int = 4, k: int = 5
) -> DataFrame:
    """Attribute each network's top recent overruns to onboarding, a single week, volume or rates.

    ``regional_rate_effect`` is the rate effect the unit would have had at the rates of the other
    units in its region.
    """
    weekly = _read_weekly(spark, data_dir)
    roster = _read_roster(spark, data_dir)
    return to_report(diagnostics.unit_deep_dive(weekly, roster, weeks, k))


def ramp_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each onboarding cohort reaches planned volume, across all networks.

    A cohort is the set of units that started in the same week. Comparing the exact median with the
    volume-weighted figure shows whether a few large units dominate the result.
    """
    return diagnostics.ramp_cohort_curve(
        _read_weekly(spark, data_dir), _read_roster(spark, data_dir)
    )


def unit_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn probability and survival by network and unit tenure.

    Use it to calibrate a plan's churn assumption. A unit is considered churned from its first
    inactive report, even if that report was later corrected.
    """
    return diagnostics.unit_survival(
        _read_weekly(spark, data_dir), _read_roster(spark, data_dir)
    )


def rate_variance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of rate variance for each network.

    A high median indicates widespread overruns; a high 99th percentile alone indicates that they
    are confined to the tail. Only reports from active units are included.
    """
    return diagnostics.rate_variance_percentiles(_read_weekly(spark, data_dir))


def active_units_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active units per region: weekly, rolling four-week and cumulative.

    Regions are aggregated across all networks. A unit that is active in several weeks is counted
    once, and the estimates are accurate to about one percent.
    """
    return diagnostics.active_units_estimate(_read_weekly(spark, data_dir))


def disruption_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Find weeks in which a unit's volume against plan is an outlier from its own baseline.

    These are likely one-off events rather than trends. ``threshold`` is in robust standard
    deviations, and a baseline requires at least eight active weeks.
    """
    return diagnostics.disruption_outliers(
        _read_latest_reports(spark, data_dir), threshold
    )


def outlook_bridge(
    spark: SparkSession, data_dir: str, assumptions: PlanAssumptions = PlanAssumptions()
) -> DataFrame:
    """Bridge the next cycle's planned cost to its projected cost, by network and week.

    The projection applies the planners' outlook to the plan, so expected variances can be reviewed
    before the cycle starts. Values are not rounded.
    """
    return planning.outlook_bridge(_read_roster(spark, data_dir), assumptions)


def plan_capacity_gap(
    spark: SparkSession,
    data_dir: str,
    growth_bps: Sequence[int] = (140, 280, 420),
    assumptions: PlanAssumptions = PlanAssumptions(),
) -> DataFrame:
    """Compute the planned volume above unit capacity, and its cost, for each growth rate.

    Shows the week in which a growth target exceeds capacity. ``growth_bps`` holds weekly rates in
    basis points; the planners' outlook is not applied.
    """
    records = [{"growth_bps": rate} for rate in set(growth_bps)]
    growth_rates = table_from_records(spark, records, record(growth_bps=INT))
    return planning.plan_capacity_gap(
        _read_roster(spark, data_dir), growth_rates, assumptions
    )


def _read_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_weekly")


def _read_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_reports(_read_weekly(spark, data_dir))


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_roster")
