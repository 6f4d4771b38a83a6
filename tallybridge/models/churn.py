"""Churn prediction: the probability that an active unit becomes inactive."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.models.features import trailing_mean_sql, with_plan_gaps
from tallybridge.models.linear import LinearModel, fit_logistic
from tallybridge.operators.feed import UNIT_KEY, latest_reports
from tallybridge.operators.groups import aggregate, with_columns
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables

FEATURES = ("volume_gap", "recent_volume_gap", "rate_gap", "late_starter")


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = 39,
    horizon: int = 13,
) -> DataFrame:
    """Predict the risk of churn within the horizon for each unit active in the cutoff week.

    Trains a logistic regression on earlier snapshots whose full horizon had elapsed by the cutoff.
    The returned ``churned`` column is the observed outcome and is used only for evaluation.
    Publishes ``snapshots``, ``model``, ``risks`` and ``quality``.
    """
    weekly, roster = read_validated_tables(
        spark, data_dir, "unit_weekly", "unit_roster"
    )
    latest = latest_reports(weekly)
    with Store.for_job(spark, output_dir, "churn_risk").revise() as revision:
        snapshots = revision.write(
            "snapshots", build_unit_snapshots(latest, roster, cutoff, horizon)
        )
        examples = with_columns(
            snapshots.filter(f"as_of < {cutoff:d}"), label="int(churned)", weight="1"
        )
        model_table = revision.write(
            "model", fit_logistic(examples, FEATURES).to_table(spark)
        )
        risk = LinearModel.from_table(model_table).probability().alias("risk")
        current = snapshots.filter(f"as_of = {cutoff:d}")
        risks = revision.write("risks", current.select(*UNIT_KEY, "churned", risk))
        revision.write("quality", evaluate_auc(risks))
    return risks


def build_unit_snapshots(
    latest: DataFrame, roster: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    """Build point-in-time features and churn labels for active units that have not yet churned.

    Snapshots are taken at the cutoff and every ``horizon`` weeks before it.
    """

    def snapshot_sql(week: int) -> str:
        return f"""struct(
            {week} AS as_of,
            bool_or(active_flag AND week_num = {week}) AS was_active,
            zeroifnull({trailing_mean_sql("volume_gap", week)}) AS volume_gap,
            zeroifnull({trailing_mean_sql("volume_gap", week, weeks=4)}) AS recent_volume_gap,
            zeroifnull({trailing_mean_sql("rate_gap", week)}) AS rate_gap
        )"""

    weeks = [cutoff, *range(cutoff - horizon, 0, -horizon)]
    units = aggregate(
        with_plan_gaps(latest),
        UNIT_KEY,
        left_in="min(week_num) FILTER (WHERE NOT active_flag)",
        snapshots=f"array({', '.join(map(snapshot_sql, weeks))})",
    )
    return (
        units.join(roster.select("unit_id", "onboard_week"), "unit_id", "left")
        .selectExpr(
            "*", "inline(snapshots)", "if(onboard_week > 0, 1, 0) AS late_starter"
        )
        .filter("was_active AND (left_in IS NULL OR left_in > as_of)")
        .selectExpr(
            *UNIT_KEY,
            "as_of",
            *FEATURES,
            f"(left_in <= as_of + {horizon:d}) IS TRUE AS churned",
        )
    )


def evaluate_auc(risks: DataFrame) -> DataFrame:
    """Return one row with the unit count, churned count and ROC AUC, counting ties as half.

    Concordant pairs are counted in parallel within risk buckets, so the global sort covers at most
    1,001 bucket totals.
    """
    counts_by_risk = aggregate(
        with_columns(risks, band="floor(risk * 1000)"),
        ["band", "risk"],
        gone="count_if(churned)",
        stayed="count_if(NOT churned)",
    )
    bucket_totals = aggregate(
        with_columns(
            counts_by_risk,
            below="sum(stayed) OVER (PARTITION BY band ORDER BY risk) - stayed / 2",
        ),
        ["band"],
        pairs="sum(gone * below)",
        gone="sum(gone)",
        stayed="sum(stayed)",
    )
    concordant_pairs_sql = """
        aggregate(
            sort_array(collect_list(struct(band, pairs, gone, stayed))),
            (0D AS pairs, 0D AS below),
            (seen, b) -> (
                seen.pairs + b.pairs + b.gone * seen.below AS pairs, seen.below + b.stayed AS below
            )
        ).pairs
    """
    return bucket_totals.selectExpr(
        "zeroifnull(sum(gone + stayed)) AS units",
        "zeroifnull(sum(gone)) AS churned",
        f"try_divide({concordant_pairs_sql}, double(sum(gone)) * sum(stayed)) AS auc",
    )
