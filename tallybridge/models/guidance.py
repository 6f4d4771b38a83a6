"""Prediction of whether a reported KPI reaches its guidance, based on the company's history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybridge.models.linear import fit_logistic
from tallybridge.operators import kpi
from tallybridge.operators.groups import (
    aggregate,
    join_group_summary,
    with_columns,
    with_group_totals,
)
from tallybridge.operators.kpi import KPI_KEY, LOWER_IS_BETTER, SERIES_KEY
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables

FEATURES = ("own_odds", "company_odds", "polarity")

# Additive smoothing: a pseudo-count added to both hits and misses to down-weight short histories.
_PRIOR_QUARTERS = 2


def guidance_beat_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    lower_is_better: Sequence[str] = LOWER_IS_BETTER,
) -> DataFrame:
    """Predict the probability that each KPI value in ``year`` is at least its guidance.

    A logistic regression combines the metric's own history with the company's history on its other
    metrics, both from earlier years only. Publishes ``outcomes``, ``habits``, ``model``, ``odds``
    and ``quality``.
    """
    guidance, actuals, quarters = read_validated_tables(
        spark, data_dir, "guidance", "actuals", "fiscal_quarters"
    )
    labelled_pairs = (
        kpi.join_guidance_and_actuals(guidance, actuals)
        .join(quarters.filter(f"fiscal_year <= {year:d}"), "quarter_id")
        .selectExpr(
            *KPI_KEY,
            f"fiscal_year < {year:d} AS is_past",
            "actual >= guidance AS reached",
        )
        .filter("reached IS NOT NULL")
    )
    with Store.for_job(spark, output_dir, "guidance_beat_odds").revise() as revision:
        outcomes = revision.write("outcomes", labelled_pairs)
        features = revision.write(
            "habits", build_guidance_features(outcomes, lower_is_better)
        )
        model = fit_logistic(_build_leave_one_out_examples(features), FEATURES)
        probabilities = with_columns(
            features, own_odds=_log_odds_sql("hits", "misses")
        ).select(*SERIES_KEY, model.probability().alias("probability"))
        predictions = (
            outcomes.filter("NOT is_past")
            .join(probabilities, list(SERIES_KEY))
            .select(*KPI_KEY, "reached", "probability")
        )
        tables = {
            "model": model.to_table(spark),
            "odds": predictions,
            "quality": _evaluate_brier_score(predictions, features),
        }
        return revision.write_all(tables)["odds"]


def build_guidance_features(
    outcomes: DataFrame, lower_is_better: Sequence[str]
) -> DataFrame:
    """Compute each metric's past hits and misses, and the log odds from the company's other metrics.

    A company that guides conservatively reports above guidance where higher is better and below it
    where lower is better, so counts are normalised by polarity before they are pooled.
    """
    counts = aggregate(
        outcomes,
        SERIES_KEY,
        hits="count_if(is_past AND reached)",
        misses="count_if(is_past AND NOT reached)",
    ).withColumn("polarity", kpi.polarity(lower_is_better))
    favourable = "if(polarity > 0, hits, misses)"
    unfavourable = "if(polarity > 0, misses, hits)"
    pooled = with_group_totals(
        counts,
        ["company_id"],
        all_good=f"sum({favourable})",
        all_bad=f"sum({unfavourable})",
    )
    other_metrics_log_odds = _log_odds_sql(
        f"all_good - {favourable}", f"all_bad - {unfavourable}"
    )
    return pooled.selectExpr(
        *counts.columns, f"polarity * {other_metrics_log_odds} AS company_odds"
    )


def _log_odds_sql(hits: str, misses: str) -> str:
    return f"ln(({hits} + {_PRIOR_QUARTERS}) / ({misses} + {_PRIOR_QUARTERS}))"


def _build_leave_one_out_examples(features: DataFrame) -> DataFrame:
    """Build training examples from past quarters, excluding each from its own metric's history.

    All hits of a metric have identical features, as do all its misses, so they collapse into two
    weighted rows.
    """
    examples = features.selectExpr(
        "*", "stack(2, 1, hits, 0, misses) AS (label, weight)"
    )
    return with_columns(
        examples.filter("weight > 0"),
        own_odds=_log_odds_sql("hits - label", "misses - (1 - label)"),
    )


def _evaluate_brier_score(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row with the Brier scores of the model and of a historical hit rate baseline."""
    base_rate = features.selectExpr(
        "try_divide(sum(hits), sum(hits + misses)) AS base_rate"
    )
    return join_group_summary(predictions, base_rate, []).selectExpr(
        "count(*) AS pairs",
        "avg(pow(probability - int(reached), 2)) AS brier",
        "avg(pow(base_rate - int(reached), 2)) AS base_rate_brier",
        "try_divide(brier, base_rate_brier) AS brier_ratio",
    )
