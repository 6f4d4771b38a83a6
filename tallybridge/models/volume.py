"""Short-range volume forecast that adjusts each unit's plan using its historical gap to plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from tallybridge.models.features import trailing_mean_sql, with_plan_gaps
from tallybridge.models.linear import fit_linear
from tallybridge.operators.feed import UNIT_PARTITION_KEY, UNIT_KEY, latest_reports
from tallybridge.operators.groups import aggregate, with_columns
from tallybridge.operators.planning import PlanAssumptions, weekly_capacity
from tallybridge.sources.frames import to_report
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables

FEATURES = ("lifetime_gap", "quarter_gap", "month_gap", "ramp_ahead", "ramp_behind")

# A new unit's shortfall decays exponentially with roughly this time constant, in weeks.
_RAMP_WEEKS = 4


def volume_reforecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = 48,
    horizon: int = 4,
    assumptions: PlanAssumptions = PlanAssumptions(),
) -> DataFrame:
    """Forecast the volume of every planned week after the cutoff, up to the horizon.

    A linear model of the gap to plan is trained on the horizon ending at the cutoff. Forecasts are
    capped at the unit's capacity, and are 0 for units that were inactive as of the cutoff.
    Publishes ``features``, ``model``, ``forecast`` and ``quality``.
    """
    weekly, roster = read_validated_tables(
        spark, data_dir, "unit_weekly", "unit_roster"
    )
    latest = latest_reports(weekly)
    with Store.for_job(spark, output_dir, "volume_reforecast").revise() as revision:
        features = revision.write(
            "features", build_forecast_features(latest, roster, cutoff, horizon)
        )
        capacity = when(expr("daily_capacity > 0"), weekly_capacity(assumptions))
        with_capacity = features.withColumn("most", capacity)
        # Don't train on weeks planned at or above capacity: they reflect the cap, not demand.
        training_filter = "volume_gap IS NOT NULL AND (plan_volume < most) IS NOT FALSE"
        examples = with_capacity.filter(f"week_num <= {cutoff:d} AND {training_filter}")
        model = fit_linear(
            with_columns(examples, label="volume_gap", weight="1"), FEATURES
        )

        demand = col("plan_volume") * greatest(model.predict() + 1, lit(0))
        volume = when(col("has_left"), 0.0).otherwise(F.round(least(demand, "most"), 1))
        forecast = with_capacity.filter(f"week_num > {cutoff:d}").select(
            *UNIT_KEY,
            "week_num",
            "plan_volume",
            "actual_volume",
            "active_flag",
            volume.alias("forecast_volume"),
        )
        tables = {
            "model": model.to_table(spark),
            "forecast": to_report(forecast),
            "quality": evaluate_forecast(forecast),
        }
        return revision.write_all(tables)["forecast"]


def build_forecast_features(
    latest: DataFrame, roster: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    """Build features for each planned unit-week within one horizon either side of the cutoff.

    To avoid leakage, a week's features use only data available at the start of its horizon.
    """

    def history_sql(as_of_week: int) -> str:
        lifetime, quarter, month = (
            trailing_mean_sql("volume_gap", as_of_week, n) for n in (None, 13, 4)
        )
        has_known_status = f"week_num <= {as_of_week} AND active_flag IS NOT NULL"
        return f"""struct(
            {as_of_week} AS as_of,
            coalesce({lifetime}, 0) AS lifetime_gap,
            coalesce({quarter}, {lifetime}, 0) AS quarter_gap,
            coalesce({month}, {quarter}, {lifetime}, 0) AS month_gap,
            (max_by(active_flag, week_num) FILTER (WHERE {has_known_status})) IS FALSE AS has_left
        )"""

    def ramp_sql(week_col: str) -> str:
        decay = f"exp(-({week_col} - onboard_week) / {_RAMP_WEEKS})"
        return f"if(onboard_week > 0 AND {week_col} > onboard_week, {decay}, 0)"

    in_window = f"week_num > {cutoff - horizon:d} AND week_num <= {cutoff + horizon:d}"
    week_struct = (
        "struct(week_num, plan_volume, actual_volume, active_flag, volume_gap)"
    )
    units = aggregate(
        with_plan_gaps(latest),
        UNIT_PARTITION_KEY,
        earlier=history_sql(cutoff - horizon),
        current=history_sql(cutoff),
        weeks=f"collect_list({week_struct}) FILTER (WHERE {in_window} AND plan_volume > 0)",
    )
    unit_attributes = roster.select("unit_id", "onboard_week", "daily_capacity")
    enriched_units = units.join(unit_attributes, "unit_id", "left")
    unit_weeks = with_columns(
        enriched_units.selectExpr("*", "inline(weeks)"),
        past=f"if(week_num > {cutoff:d}, current, earlier)",
    ).select("*", "past.*")
    features = with_columns(
        unit_weeks, ramp_ahead=ramp_sql("week_num"), ramp_behind=ramp_sql("as_of")
    )
    return features.drop("earlier", "current", "past", "weeks")


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row comparing total absolute forecast and plan error over active weeks with actuals."""
    return forecast.filter("active_flag AND actual_volume IS NOT NULL").selectExpr(
        "count(*) AS unit_weeks",
        "sum(abs(forecast_volume - actual_volume)) AS forecast_error",
        "double(sum(abs(plan_volume - actual_volume))) AS plan_error",
        "try_divide(forecast_error, plan_error) AS error_ratio",
    )
