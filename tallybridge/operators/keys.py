"""Validation of primary and foreign key constraints, which Spark does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, when

from tallybridge.errors import KeyViolationError
from tallybridge.operators.groups import Keys, aggregate, join_group_summary


def find_key_violations(
    df: DataFrame, key: Keys, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``violation``.

    The rules are ``null_key``, ``duplicate_key`` (with the number of rows sharing the key in
    ``key_rows``) and ``unknown_<name>`` for each entry in ``parents``. Each parent is a
    single-column DataFrame of the distinct values allowed in the same-named column of ``df``.
    """
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
    duplicate_keys = aggregate(df.filter(key_not_null), key, _rows="count(*)").filter(
        "_rows > 1"
    )
    joined = join_group_summary(df, duplicate_keys, key)
    rules = {"null_key": f"NOT ({key_not_null})", "duplicate_key": "_rows IS NOT NULL"}
    for name, parent in (parents or {}).items():
        (column,) = parent.columns
        joined = joined.join(
            parent.selectExpr(column, f"true AS _has_{name}"), column, "left"
        )
        rules[f"unknown_{name}"] = f"{column} IS NOT NULL AND _has_{name} IS NULL"

    violated_rules = array(
        *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    return (
        joined.filter(" OR ".join(f"({condition})" for condition in rules.values()))
        .withColumn("violation", explode(array_compact(violated_rules)))
        .selectExpr(
            *df.columns,
            "violation",
            "if(violation = 'duplicate_key', _rows, NULL) AS key_rows",
        )
    )


def require_no_violations(violations: DataFrame, by: Keys = ()) -> None:
    """Raise ``KeyViolationError`` with per-rule counts if ``find_key_violations`` returned rows."""
    if counts := violations.groupBy(*by, "violation").count().collect():
        messages = (
            ": ".join([*group_values, f"{count} x {rule}"])
            for *group_values, rule, count in sorted(counts)
        )
        raise KeyViolationError("; ".join(messages))
