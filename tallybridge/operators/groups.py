"""Skew-tolerant grouped totals, ranks and medians.

One network, company or group may hold a large share of all rows, and a window over it would run in
a single task. These helpers compute the same results with partial aggregates and joins that Spark
can parallelise. Elsewhere, windows only span low-cardinality time or geographic dimensions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lit,
    pmod,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tallybridge.functions.arithmetic import Expr, to_column

Keys = Sequence[str]

MAX_BROADCAST_ROWS = 1_000_000
MAX_CASES = 10_000
# Target rows per range partition, small enough for a task to sort in memory.
ROWS_PER_RANGE = 500_000

# The median's first pass bins values into log-scale bands, each about 0.025% wide.
_BANDS_PER_LOG_UNIT = 4096
# Skew is detected by counting rows per hash bucket: a hot key puts its bucket far above the mean.
_BUCKETS_PER_RANGE = 64
_SKEW_FACTOR = 4
_MIN_SKEWED_ROWS = 1000


def aggregate(df: DataFrame, by: Keys, **columns: Expr) -> DataFrame:
    """Run ``groupBy(...).agg(...)``, using the keyword names as column aliases."""
    agg_exprs = [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def with_columns(df: DataFrame, **columns: Expr) -> DataFrame:
    """Run ``withColumns``, using the keyword names as column names."""
    return df.withColumns({name: to_column(value) for name, value in columns.items()})


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Keys, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``summary``, which has one row per group, using null-safe key equality.

    The null-safe condition also gives the join its own shuffles. Adaptive query execution needs
    them to split a skewed partition, which it will not do if an upstream or downstream aggregation
    shares the partitioning.
    """
    if not by:
        summary_row = summary.select(struct(*summary.columns)).scalar()
        return df.withColumn("_summary", summary_row).select(*df.columns, "_summary.*")
    key_aliases = {key: f"_summary_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_totals(df: DataFrame, by: Keys, **totals: Expr) -> DataFrame:
    """Add group-level aggregates to every row."""
    return join_group_summary(df, aggregate(df, by, **totals), by)


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow summary and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark learns an aggregate's size only after it has also shuffled the other side of the join. The
    extra scan for the count pays off when that other side is a full fact table.
    """
    return broadcast(summary) if summary.count() <= max_rows else summary


def reduce_by_range_partition(
    df: DataFrame, by: Keys, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition on ``by`` to co-locate adjacent keys, then reduce groups with ``reduce_fn``.

    This suits mostly single-row groups, where a partial aggregate would sort whole input splits for
    no benefit. Rows are shuffled once, unsorted, into enough partitions to keep each near or below
    ``ROWS_PER_RANGE``. Only skewed groups are also pre-aggregated, so ``reduce_fn`` must accept its
    own output. ``df`` is scanned several times and should be materialised or cached.
    """
    row_count = df.count()
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_RANGE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = num_partitions * _BUCKETS_PER_RANGE
    bucket = pmod(xxhash64(*by), lit(num_buckets))
    skew_threshold = max(_SKEW_FACTOR * row_count / num_buckets, _MIN_SKEWED_ROWS)
    if (
        skewed_buckets := df.groupBy(bucket)
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    ):
        is_skewed = bucket.isin([bucket_id for bucket_id, _ in skewed_buckets])
        df = df.filter(~is_skewed).unionByName(reduce_fn(df.filter(is_skewed)))
    return reduce_fn(df.repartitionByRange(num_partitions, *by))


def cross_join_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small table of scenarios or assumptions.

    The cases are sent to the tasks as a single array via a scalar subquery. The query fails if
    there are more than ``MAX_CASES``.
    """
    case_array = collect_list(struct(*cases.columns))
    validated_cases = when(size(case_array) <= MAX_CASES, case_array).otherwise(
        raise_error(f"more than {MAX_CASES} cases")
    )
    return df.select(
        "*", inline(cases.limit(MAX_CASES + 1).select(validated_cases).scalar())
    )


def top_k(df: DataFrame, by: Keys, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows per group, with a 1-based row number in ``place``.

    Spark plans this as a window group limit for ``k`` up to 1,000: each task keeps only its first
    ``k`` rows per group before the shuffle, so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def rank_descending(df: DataFrame, by: Keys, value_column: str, name: str) -> DataFrame:
    """Add ``name``: the descending rank within the group, with gaps after ties; null for nulls.

    Only a group's distinct values are sorted, so use this on rounded values.
    """
    descending_window = Window.partitionBy(*by).orderBy(desc(value_column))
    value_counts = aggregate(df, [*by, value_column], _rows="count(*)")
    rank = when(
        isnotnull(value_column),
        F.sum("_rows").over(descending_window) - F.expr("_rows - 1"),
    )
    return join_group_summary(
        df,
        value_counts.select(*by, value_column, rank.cast("int").alias(name)),
        [*by, value_column],
    )


def with_row_number(
    df: DataFrame,
    by: Keys,
    band: Expr,
    order: Sequence[Column | str],
    name: str,
    **sums: Expr,
) -> DataFrame:
    """Add a 1-based row number per group as ``name``, and the group total of each of ``sums``.

    Rows are ordered by ``band``, then ``order``. A band is a coarse bucket of the sort order, such
    as an ID range. Bands are numbered in parallel, then offset by the row count of preceding bands.
    """
    band_key = [*by, "_band"]
    group_window = Window.partitionBy(*by)
    # Appending every column to the sort order lets both uses below share one scan and shuffle.
    band_window = Window.partitionBy(*band_key).orderBy(*order, *df.columns)
    banded = with_columns(
        with_columns(df, _band=band), _within=F.row_number().over(band_window)
    )
    sum_exprs = {alias: F.sum(to_column(expr)) for alias, expr in sums.items()}
    band_offsets = aggregate(
        banded, band_key, _rows="max(_within)", **sum_exprs
    ).select(
        *band_key,
        (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
            "_before"
        ),
        *(F.sum(alias).over(group_window).alias(alias) for alias in sums),
    )
    numbered = with_columns(
        join_group_summary(banded, band_offsets, band_key),
        **{name: "int(_before + _within)"},
    )
    return numbered.drop("_band", "_within", "_before")


def exact_median(
    df: DataFrame, by: Keys, value: Expr, name: str, **sums: Expr
) -> DataFrame:
    """Return one row per group with the exact median of ``value`` and the total of each of ``sums``.

    ``value`` must be non-null. Spark's built-in median holds all of a group's values in one task.
    Here a histogram locates the band containing the median, and only its distinct values are sorted.
    """
    band_key = [*by, "_band"]
    banded = with_columns(
        with_columns(df, _value=to_column(value).cast("double")),
        _band=f"floor(sign(_value) * log1p(abs(_value)) * {_BANDS_PER_LOG_UNIT})",
    )
    value_counts = aggregate(
        banded,
        [*band_key, "_value"],
        _rows="count(*)",
        **{alias: F.sum(to_column(expr)) for alias, expr in sums.items()},
    )
    histogram = aggregate(
        value_counts, band_key, **{alias: F.sum(alias) for alias in ["_rows", *sums]}
    )

    group_window = Window.partitionBy(*by)
    contains_median = "2 * _through >= _size AND 2 * (_through - _rows) <= _size"
    median_bands = (
        histogram.select(
            *band_key,
            "_rows",
            F.sum("_rows").over(group_window.orderBy("_band")).alias("_through"),
            F.sum("_rows").over(group_window).alias("_size"),
            *(F.sum(alias).over(group_window).alias(alias) for alias in sums),
        )
        .filter(contains_median)
        .selectExpr(*band_key, "_size", "_through - _rows AS _before", *sums)
    )
    band_running_count = F.sum("_rows").over(
        Window.partitionBy(*band_key).orderBy("_value")
    )
    middle_values = (
        join_group_summary(value_counts.drop(*sums), median_bands, band_key, "inner")
        .withColumn("_through", col("_before") + band_running_count)
        .filter(contains_median)
    )
    totals = {alias: F.max(alias) for alias in sums}
    return aggregate(middle_values, by, **totals, **{name: "avg(_value)"})
