"""Test that the skew-safe group helpers match plain window functions and split skewed groups."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    isnotnull,
    median,
    row_number,
    spark_partition_id,
    when,
)

from tallybridge.equivalents import equivalent_sql
from tallybridge.operators import groups
from tallybridge.plans.consolidation.reports import consolidation_schedule
from tallybridge.plans.tracker.reports import hit_rate
from tests.comparison import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.tables import write_tables


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with a third of the rows on one key, null keys, and duplicate and null values."""
    return spark.range(-3000, 3000, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(pmod(hash(id), 900), 7)) AS key",
        "nullif(pmod(hash(id, 1), 4001) - 2000, 5) / 8 AS value",
    )


def test_range_partitions_scale_with_row_count_and_stay_bounded_under_skew(
    spark, monkeypatch
):
    def sum_by_key(df):
        captured_dfs.append(df)
        return groups.aggregate(df, ["key"], id="sum(id)")

    monkeypatch.setattr(groups, "ROWS_PER_RANGE", 500)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id div 2 END AS key"
    skewed_df = spark.range(16_000, numPartitions=6).selectExpr(key_expr, "id")
    captured_dfs = []
    result_df = groups.reduce_by_range_partition(skewed_df, ["key"], sum_by_key)
    partition_sizes = captured_dfs[-1].groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 500
    assert_same_rows(result_df.collect(), sum_by_key(skewed_df).collect())


@pytest.mark.parametrize("by", [["key"], []])
def test_group_totals_match_window_sum(rows, by):
    expected_df = rows.withColumn("total", F.sum("id").over(Window.partitionBy(*by)))
    assert_same_rows(
        groups.with_group_totals(rows, by, total="sum(id)").collect(),
        expected_df.collect(),
    )


def test_rank_descending_matches_window_rank(rows):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected_df = rows.withColumn("rank", when(isnotnull("value"), rank))
    result_df = groups.rank_descending(rows, ["key"], "value", "rank")
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_row_number_matches_window_row_number(rows):
    window = Window.partitionBy("key")
    order_cols = ["value", "id"]
    expected_df = rows.select(
        "*", F.sum("id").over(window), row_number().over(window.orderBy(*order_cols))
    )
    result_df = groups.with_row_number(
        rows, ["key"], "floor(value / 10)", order_cols, "number", total="id"
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_report_row_numbers_match_sql_when_skewed_group_spans_many_buckets(
    spark, tmp_path
):
    row_keys = [(n, n if n % 3 else 0) for n in range(3000)]
    variance_rows = [
        {
            "company_id": key,
            "metric": str(n % 700),
            "status": ["Beat", "Below"][n % 7 % 2],
        }
        for n, key in row_keys
    ]
    common_fields = {"month_start": date(2025, 1, 1), "currency": "USD", "gmv": 10}
    postings = [
        common_fields | {"group_id": key, "entity_id": (n - 900) * 999}
        for n, key in row_keys
    ]
    data_dir = write_tables(
        tmp_path, variance_log=variance_rows, entity_gmv=postings, fx_rates=[]
    )
    for query in (hit_rate, consolidation_schedule):
        assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


@pytest.mark.parametrize("value", ["value", "100 + value / 1e6", "sign(value) * 1e15"])
def test_exact_median_matches_builtin_median(rows, value):
    non_null_df = rows.dropna(subset="value")
    expected_df = non_null_df.groupBy("key").agg(count("*"), median(expr(value)))
    result_df = groups.exact_median(non_null_df, ["key"], value, "median", size="1")
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_group_totals_use_skew_join_when_broadcast_is_disabled(rows, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    assert "skew=true" in get_executed_plan(
        groups.with_group_totals(rows, ["key"], total="sum(id)")
    )


def test_top_k_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(groups.top_k(rows, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[1]


def test_summary_is_broadcast_only_within_row_limit(rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    summary_df = groups.aggregate(rows, ["key"], size="count(*)")
    for max_rows, expect_broadcast in [(1000, True), (10, False)]:
        joined_df = groups.join_group_summary(
            rows, groups.broadcast_if_small(summary_df, max_rows), ["key"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expect_broadcast


def test_cross_join_cases_enforces_max_cases(spark):
    single_row_df = spark.range(1).toDF("row")
    assert groups.cross_join_cases(single_row_df, spark.range(3)).count() == 3
    assert groups.cross_join_cases(single_row_df, spark.range(0)).count() == 0
    with pytest.raises(Exception, match="more than 10000 cases"):
        groups.cross_join_cases(
            single_row_df, spark.range(groups.MAX_CASES + 1)
        ).collect()
