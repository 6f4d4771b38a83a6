"""Tests for collapsing duplicate rows and expanding them again."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallybridge.llm.documents import collapse_duplicates, expand_duplicates
from tests.llm.corpus import sort_rows, edge_case_rows, table


def test_collapse_deduplicates_and_expand_restores_all_rows(spark):
    rows = (
        [(*row, True) for row in edge_case_rows()]
        + [(None, None, False)] * 5
        + [(1, "a", None)] * 3
    )
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), chosen=pa.bool_())
    collapsed_df = collapse_duplicates(docs_df)
    counts = Counter(rows).items()
    assert sort_rows(collapsed_df.collect()) == sort_rows(
        (*row, count) for row, count in counts
    )
    expected = [
        (*row, copy_index) for row, count in counts for copy_index in range(count)
    ]
    assert sort_rows(expand_duplicates(collapsed_df).collect()) == sort_rows(expected)


def test_expand_spreads_copies_of_one_row_across_partitions(spark):
    num_copies = 1_000_003
    expanded_df = expand_duplicates(
        table(spark, [(1, num_copies)], doc_id=pa.int64(), copies=pa.int64())
    )
    stats_df = expanded_df.selectExpr(
        "count(*)", "count(DISTINCT copy)", "min(copy)", "max(copy)"
    )
    assert stats_df.first() == (num_copies, num_copies, 0, num_copies - 1)
    partition_counts_df = expanded_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.select(F.max("count")).first()[0] < num_copies / 3
