"""Test the models for holdout quality, data leakage past the cutoff, and determinism."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallybridge.models import churn, guidance, profiles, volume
from tallybridge.models.linear import LinearModel, fit_linear, fit_logistic
from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.tables import table_path
from tests.comparison import assert_matches_sql, assert_same_rows, run_in_duckdb
from tests.tables import report, values, write_tables

LATEST_REPORTS_SQL = """(
    SELECT DISTINCT ON (network_id, unit_id, week_num) * FROM unit_weekly
    ORDER BY reported_at DESC, report_id DESC
)"""
# Per model: the prediction column, its valid range, and reference SQL for all other columns.
MODEL_REFERENCE_SPECS = {
    churn.churn_risk: (
        "risk",
        (0, 1),
        f"""SELECT network_id, unit_id,
                   count(*) FILTER (NOT active_flag AND week_num BETWEEN 40 AND 52) > 0 AS churned
            FROM {LATEST_REPORTS_SQL} GROUP BY ALL
            HAVING bool_or(active_flag AND week_num = 39)
                AND count(*) FILTER (NOT active_flag AND week_num < 39) = 0""",
    ),
    volume.volume_reforecast: (
        "forecast_volume",
        (0, np.inf),
        f"""SELECT network_id, unit_id, week_num, plan_volume::DOUBLE AS plan_volume,
                   actual_volume::DOUBLE AS actual_volume, active_flag
            FROM {LATEST_REPORTS_SQL} WHERE week_num BETWEEN 49 AND 52 AND plan_volume > 0""",
    ),
    guidance.guidance_beat_odds: (
        "probability",
        (0, 1),
        """SELECT company_id, quarter_id, metric,
                  arg_max_null(a.kpi_value, actual_id) >= arg_max_null(g.kpi_value, guid_id)
                      AS reached
           FROM guidance AS g
           JOIN actuals AS a USING (company_id, quarter_id, metric)
           JOIN fiscal_quarters USING (quarter_id)
           WHERE fiscal_year = 2024 GROUP BY ALL HAVING reached IS NOT NULL""",
    ),
    profiles.unit_profiles: (
        "profile",
        (0, 3),
        f"""SELECT network_id, unit_id, avg(actual_volume / plan_volume) AS attainment,
                   stddev_pop(actual_volume / plan_volume) AS volatility,
                   avg(actual_rate / plan_rate) AS rate_ratio
            FROM {LATEST_REPORTS_SQL}
            WHERE active_flag AND plan_volume > 0 AND plan_rate > 0
                AND actual_volume IS NOT NULL AND actual_rate IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 8""",
    ),
}


def write_modified_tables(target_dir: Path, data_dir: str, **replacements: str) -> str:
    """Copy the tables to `target_dir` in a different row order, applying column replacements."""
    for table_name in SCHEMAS:
        select_list = (
            f"* REPLACE ({replacements[table_name]})"
            if table_name in replacements
            else "*"
        )
        arrow_table = run_in_duckdb(
            f"SELECT {select_list} FROM {table_name} AS t ORDER BY hash(t)", data_dir
        )
        pq.write_table(arrow_table, table_path(target_dir, table_name))
    return str(target_dir)


def corrupt_after_week_sql(week: int) -> str:
    return f"""
        if(week_num > {week}, NOT active_flag, active_flag) AS active_flag,
        if(week_num > {week}, plan_volume, actual_volume) AS actual_volume,
        if(week_num > {week}, NULL, actual_rate) AS actual_rate
    """


@pytest.mark.parametrize(
    "model", MODEL_REFERENCE_SPECS, ids=lambda model: model.__name__
)
def test_models_score_every_eligible_row_on_dirty_data(spark, rough_dir, model):
    prediction_col, (lower_bound, upper_bound), reference_sql = MODEL_REFERENCE_SPECS[
        model
    ]
    result_df = model(spark, rough_dir)
    assert (
        assert_matches_sql(result_df.drop(prediction_col), reference_sql, rough_dir) > 0
    )
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in values(result_df, prediction_col)
    )


def test_churn_risk_meets_holdout_auc_threshold(spark, large_dir, output_dir, store):
    risks_pdf = churn.churn_risk(spark, large_dir, output_dir).toPandas()
    n_churned = risks_pdf.churned.sum()
    n_retained = (~risks_pdf.churned).sum()
    auc = (
        risks_pdf.risk.rank()[risks_pdf.churned].sum() - n_churned * (n_churned + 1) / 2
    ) / (n_churned * n_retained)
    assert min(n_churned, n_retained) >= 100 and auc >= 0.7
    assert values(store.read("quality")) == [
        (len(risks_pdf), n_churned, pytest.approx(auc, abs=1e-3))
    ]


def test_churn_risk_has_no_leakage_past_cutoff(spark, medium_dir, tmp_path):
    modified_dir = write_modified_tables(
        tmp_path, medium_dir, unit_weekly=corrupt_after_week_sql(39)
    )
    original_df, modified_df = (
        churn.churn_risk(spark, data_dir) for data_dir in (medium_dir, modified_dir)
    )
    assert values(original_df.drop("churned")) == values(modified_df.drop("churned"))
    assert values(original_df) != values(modified_df)


def test_reforecast_outperforms_plan_without_leakage(
    spark, medium_dir, tmp_path, output_dir, store
):
    forecast_df = volume.volume_reforecast(spark, medium_dir, output_dir)
    scored_pdf = forecast_df.where(
        "active_flag AND actual_volume IS NOT NULL"
    ).toPandas()
    residuals = scored_pdf[["forecast_volume", "plan_volume"]].sub(
        scored_pdf.actual_volume, axis=0
    )
    total_abs_errors = residuals.abs().sum()
    error_ratio = total_abs_errors.forecast_volume / total_abs_errors.plan_volume
    assert len(scored_pdf) >= 1000 and error_ratio <= 0.75
    assert values(store.read("quality")) == [
        pytest.approx((len(scored_pdf), *total_abs_errors, error_ratio))
    ]

    modified_dir = write_modified_tables(
        tmp_path, medium_dir, unit_weekly=corrupt_after_week_sql(48)
    )
    modified_df = volume.volume_reforecast(spark, modified_dir)
    outcome_cols = ("actual_volume", "active_flag")
    assert values(modified_df.drop(*outcome_cols)) == values(
        forecast_df.drop(*outcome_cols)
    )


def test_guidance_odds_outperform_base_rate_without_leakage(
    spark, medium_dir, tmp_path, output_dir, store
):
    odds_df = guidance.guidance_beat_odds(spark, medium_dir, output_dir)
    scored_pdf = odds_df.toPandas()
    brier = ((scored_pdf.probability - scored_pdf.reached) ** 2).mean()
    baseline_brier = scored_pdf.reached.var(ddof=0)
    assert len(scored_pdf) >= 1000 and brier <= 0.92 * baseline_brier
    assert store.read("quality").first().brier == pytest.approx(brier)

    holdout_predicate = "quarter_id IN (SELECT quarter_id FROM fiscal_quarters WHERE fiscal_year >= 2024)"
    negated_expr = f"if({holdout_predicate}, -kpi_value, kpi_value) AS kpi_value"
    modified_df = guidance.guidance_beat_odds(
        spark, write_modified_tables(tmp_path, medium_dir, actuals=negated_expr)
    )
    assert values(modified_df.drop("reached")) == values(odds_df.drop("reached"))


def test_profile_clusters_are_compact_converged_and_deterministic(
    spark, medium_dir, tmp_path, output_dir, store
):
    result_df = profiles.unit_profiles(spark, medium_dir, output_dir)
    units_pdf = result_df.toPandas()
    features = units_pdf[list(profiles.FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(units_pdf.profile).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.attainment.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == units_pdf.profile).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(units_pdf)), units_pdf.profile].sum()
        <= (z_scores**2).sum().sum() / 2
    )

    feature_means = features.groupby(units_pdf.profile).mean()
    expected_summary = [
        (profile, (units_pdf.profile == profile).sum().item(), *row)
        for profile, *row in feature_means.itertuples()
    ]
    assert_same_rows(values(store.read("profiles")), expected_summary)
    rerun_df = profiles.unit_profiles(
        spark, write_modified_tables(tmp_path, medium_dir)
    )
    assert values(rerun_df, "unit_id", "profile") == values(
        result_df, "unit_id", "profile"
    )


def test_identical_units_share_one_profile(spark, tmp_path):
    weekly_rows = [
        report(unit, week, 30, 10) for unit in "ABCDEF" for week in range(1, 9)
    ]
    result_df = profiles.unit_profiles(
        spark, write_tables(tmp_path, unit_weekly=weekly_rows)
    )
    assert values(result_df, "profile") == [(0,)] * 6


def test_linear_fit_recovers_coefficients_and_round_trips_through_table(spark):
    train_df = spark.range(5000).selectExpr(
        "id % 7 AS x", "5 AS flat", "3 - 2 * x AS label", "1 AS weight"
    )
    model = fit_linear(train_df, ["x", "flat"])
    assert (model.intercept, model.coefficients) == (
        pytest.approx(3, abs=1e-3),
        pytest.approx({"x": -2}, abs=1e-3),
    )
    assert LinearModel.from_table(model.to_table(spark)) == model


def test_logistic_fit_on_single_class_returns_small_positive_probability(spark):
    train_df = spark.range(8).selectExpr("id AS x", "0 AS label", "1 AS weight")
    assert (
        train_df.select(fit_logistic(train_df, ["x"]).probability()).first()[0] == 0.1
    )


def test_logistic_fit_handles_separable_data_and_collinear_features(spark):
    train_df = spark.range(-500, 500).selectExpr(
        "id / 100 AS x", "x AS twin", "int(id >= 0) AS label", "1e6 AS weight"
    )
    model = fit_logistic(train_df, ["x", "twin"])
    probabilities = [
        p for _, p in values(train_df.select("x", model.probability().alias("p")))
    ]
    assert (
        probabilities == sorted(probabilities)
        and 0 <= probabilities[0] < 0.01
        and 0.99 < probabilities[-1] <= 1
    )


def test_auc_distinguishes_nearly_equal_scores(spark):
    distinct_rows = [
        (0.1, False),
        (0.500001, False),
        (0.500002, True),
        (0.500003, False),
    ]
    tied_rows = [(0.9, True), (0.9, False)]
    df = spark.createDataFrame(
        distinct_rows + tied_rows, "risk double, churned boolean"
    )
    assert churn.evaluate_auc(df).first() == (6, 2, 5.5 / 8)
