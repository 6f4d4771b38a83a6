"""Test approximate aggregates against exact values, and diagnostics against known results."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallybridge.operators import diagnostics, narrative
from tallybridge.plans.delivery import reports
from tallybridge.plans.delivery.jobs import review_action_plan
from tallybridge.sources.tables import table_path
from tests.tables import make_df, report, values


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def active_reports(data_dir):
    rows = pq.read_table(table_path(data_dir, "unit_weekly")).to_pylist()
    return [row for row in rows if row["active_flag"]]


def test_percentile_rank_error_is_within_half_percent(spark, data_dir, active_reports):
    variances_by_network = defaultdict(list)
    for row in active_reports:
        if None not in (row["actual_rate"], row["plan_rate"]):
            variances_by_network[row["network_id"]].append(
                float(row["actual_rate"] - row["plan_rate"])
            )

    result_rows = reports.rate_variance_percentiles(spark, data_dir).collect()
    assert len(result_rows) == len(variances_by_network)
    for network_id, observations, *estimates in result_rows:
        sorted_variances = sorted(variances_by_network[network_id])
        assert observations == len(sorted_variances) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * observations), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * observations) + 1, observations
            )
            assert (
                sorted_variances[min_rank - 1]
                <= estimate
                <= sorted_variances[max_rank - 1]
            )


def test_active_unit_estimates_are_within_five_percent(spark, data_dir, active_reports):
    units_by_region_week = defaultdict(list)
    for row in active_reports:
        units_by_region_week[row["region"], row["week_num"]].append(row["unit_id"])

    result_rows = reports.active_units_estimate(spark, data_dir).collect()
    assert len(result_rows) == len(units_by_region_week)
    for region, week, row_count, *estimates in result_rows:
        assert row_count == len(units_by_region_week[region, week])
        for first_week, estimate in zip((week, week - 3, 0), estimates, strict=True):
            window_weeks = range(first_week, week + 1)
            distinct_units = {
                unit
                for week_num in window_weeks
                for unit in units_by_region_week.get((region, week_num), [])
            }
            assert abs(estimate - len(distinct_units)) <= max(
                0.05 * len(distinct_units), 2
            )


def test_active_unit_estimates_are_accurate_at_high_cardinality(spark):
    weekly_df = spark.range(300_000).selectExpr(
        "'East' AS region",
        "int(id div 50000) AS week_num",
        "string(id - 40000 * week_num) AS unit_id",
        "true AS active_flag",
    )
    last_week_row = (
        diagnostics.active_units_estimate(weekly_df).filter("week_num = 5").first()
    )
    assert last_week_row[-3:] == pytest.approx((50_000, 80_000, 100_000), rel=0.05)


def test_survival_with_censoring(spark):
    weekly_rows = [
        report("gone early", 2, active_flag=False),
        report("silent", 2),
        report("gone late", 3),
        report("gone late", 4, active_flag=False),
        report("gone late", 5, active_flag=False),
    ]
    roster_rows = [
        {"unit_id": row["unit_id"], "onboard_week": 0} for row in weekly_rows[:3]
    ]
    survival_df = diagnostics.unit_survival(
        make_df(spark, "unit_weekly", weekly_rows),
        make_df(spark, "unit_roster", roster_rows),
        by=(),
    )
    assert values(survival_df) == [
        (2, 3, 1, 1, 1 / 3, pytest.approx(2 / 3)),
        (4, 1, 1, 0, 1, 0),
    ]


def test_outliers_flag_disrupted_week_but_skip_constant_unit(spark):
    volumes = {
        "noisy": [98, 99, 100, 101, 102, 99, 101, 20],
        "constant": [100] * 7 + [20],
    }
    weekly_rows = [
        report(unit, week, 100, volume)
        for unit, series in volumes.items()
        for week, volume in enumerate(series, start=1)
    ]
    outliers_df = diagnostics.disruption_outliers(
        make_df(spark, "unit_weekly", weekly_rows)
    )
    assert values(outliers_df, "unit_id", "week_num") == [("noisy", 8)]


def test_deep_dive_classifies_five_root_causes(spark):
    def make_unit_rows(unit_id, volumes=(100, 100), rate=2.0, region="East"):
        weekly_volumes = enumerate(volumes, start=9)
        return [
            report(unit_id, week, 100, volume, rate, region=region)
            for week, volume in weekly_volumes
        ]

    weekly_rows = [
        *make_unit_rows("onboarding", volumes=(110, 110)),
        *make_unit_rows("one_off", volumes=(100, 150)),
        *make_unit_rows("volume", volumes=(120, 120)),
        *make_unit_rows("own_rates", rate=2.5),
        *make_unit_rows("regional_rates", rate=2.4, region="West"),
        *make_unit_rows("regional_rates too", rate=2.4, region="West"),
        *make_unit_rows("on plan"),
    ]
    roster_df = make_df(
        spark, "unit_roster", [{"unit_id": "onboarding", "onboard_week": 8}]
    )
    result_rows = diagnostics.unit_deep_dive(
        make_df(spark, "unit_weekly", weekly_rows), roster_df, k=9
    ).collect()
    assert len(result_rows) == 6 and all(
        row.unit_id.startswith(row.cause) for row in result_rows
    )


def test_action_plan_items_and_text_match_variances(spark):
    weekly_rows = [
        report("U1", 1, 1000, 1000, 2.1),
        report("U1", 2, 1000, 1000, 2.3),
        report("U2", 2, 3000, 0, active_flag=False),
        report("U3", 1, network_id=2),
    ]
    roster_df = make_df(
        spark, "unit_roster", [{"unit_id": unit} for unit in ("U1", "U2", "U3")]
    )
    plan_df = narrative.action_plan(
        make_df(spark, "unit_weekly", weekly_rows), roster_df
    )
    assert values(plan_df, "network_id", "item_num", "topic", "amount") == [
        (1, 1, "summary", -5600),
        (1, 2, "rate_review", 400),
        (1, 3, "volume_review", -6000),
        (1, 4, "unit_deep_dive", 400),
        (2, 1, "summary", 0),
    ]
    summary_text, rate_text, volume_text, deep_dive_text, on_plan_text = (
        text for *_, text in values(plan_df, "network_id", "item_num", "text")
    )
    assert summary_text == (
        "Cost was $4,400 against a plan of $10,000, 56.0% under plan. The main driver was volume"
        " ($6,000 favourable), offset by rate ($400 unfavourable)."
    )
    assert "U1" in rate_text and "100%" in rate_text and "fastest in East" in rate_text
    assert "units that left ($6,000)" in volume_text
    assert "U1" in deep_dive_text and "U2" not in deep_dive_text
    assert on_plan_text == "Cost was $200 against a plan of $200."


def test_action_plan_covers_every_network_on_dirty_data(spark, rough, rough_dir):
    items = review_action_plan(spark, rough_dir).collect()
    summary_network_ids = [
        row.network_id for row in items if (row.item_num, row.topic) == (1, "summary")
    ]
    assert sorted(summary_network_ids) == sorted(
        {row["network_id"] for row in rough["unit_weekly"]}
    )
    assert all(row.text.endswith(".") for row in items)
