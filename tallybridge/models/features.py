"""Weekly unit-level features shared by several models."""

from pyspark.sql import DataFrame

from tallybridge.operators.groups import with_columns

# Gaps are quantised to multiples of 1/4096, so floating-point sums are exact in any order.
_QUANTISATION_STEPS = 4096


def with_plan_gaps(latest: DataFrame) -> DataFrame:
    """Add ``volume_gap`` and ``rate_gap``, computed as ``actual / plan - 1`` for active weeks.

    Values are clipped to [-1, 1] so that one data entry error cannot dominate a unit's mean.
    """

    def gap_sql(metric: str) -> str:
        relative_gap = f"double(actual_{metric}) / plan_{metric} - 1"
        is_valid = f"active_flag AND plan_{metric} > 0 AND actual_{metric} IS NOT NULL"
        return f"if({is_valid}, rint({_QUANTISATION_STEPS} * least(greatest({relative_gap}, -1), 1)) / {_QUANTISATION_STEPS}, NULL)"

    return with_columns(latest, volume_gap=gap_sql("volume"), rate_gap=gap_sql("rate"))


def trailing_mean_sql(column: str, as_of: int, weeks: int | None = None) -> str:
    """Return SQL for the mean of ``column`` through week ``as_of``, which is null without data.

    If ``weeks`` is given, only that many trailing weeks are included.
    """
    lookback_filter = "" if weeks is None else f" AND week_num > {as_of - weeks:d}"
    return f"avg({column}) FILTER (WHERE week_num <= {as_of:d}{lookback_filter})"
