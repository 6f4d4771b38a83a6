"""Helpers for small array columns. They operate within a row and require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    element_at,
    equal_null,
    expr,
    get,
    isnotnull,
    size,
    sort_array,
    transform,
)

from tallybridge.functions.arithmetic import Expr, to_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression inside a lambda is otherwise re-evaluated for every array element.
    """
    return get(transform(array(value), body), 0)


def array_median(values: Expr) -> Column:
    """Return the median of a non-empty array of doubles."""

    def median_of_sorted(sorted_values: Column) -> Column:
        mid = ceil(size(sorted_values) / 2).cast("int")
        return (element_at(sorted_values, mid) + element_at(sorted_values, -mid)) / 2

    return let(sort_array(to_column(values)), median_of_sorted)


def last_per_key(array_col: str, key: str) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last entry for each non-null key."""
    by_key = expr(
        f"sort_array(transform({array_col}, (e, i) -> (e.{key} AS key, i AS place)))"
    )

    def keep_last(pairs: Column) -> Column:
        def is_last(pair: Column, index: Column) -> Column:
            pair_key = pair["key"]
            return isnotnull(pair_key) & ~equal_null(
                pair_key, get(pairs, index + 1)["key"]
            )

        return transform(
            F.filter(pairs, is_last), lambda pair: get(array_col, pair["place"])
        )

    return let(by_key, keep_last)
