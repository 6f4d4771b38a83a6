"""Annual time series operators: year-over-year changes, CAGR, pivots and forecasts.

A series is a group of rows with the same ``by`` keys and one row per ``fiscal_year``. A series may
have gaps. The prior year is always ``fiscal_year - 1``, never an earlier year across a gap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, isnull, lag, when

from tallybridge.errors import SettingError
from tallybridge.functions.arithmetic import (
    Number,
    compound_growth_pct,
    decimal_lit,
    rounded_percent,
)
from tallybridge.operators.groups import Keys, aggregate, with_columns, cross_join_cases


def with_prior_values(series: DataFrame, by: Keys, *measures: str) -> DataFrame:
    """Add ``prior_<measure>`` for each measure and an ``is_first`` flag for a series' first row."""
    year_window = Window.partitionBy(*by).orderBy("fiscal_year")
    lagged_year = lag("fiscal_year").over(year_window)
    is_consecutive = lagged_year == expr("fiscal_year - 1")
    prior_cols = {
        f"prior_{name}": when(is_consecutive, lag(name).over(year_window))
        for name in measures
    }
    return with_columns(series, is_first=isnull(lagged_year), **prior_cols)


def net_adds(series: DataFrame, measure: str, name: str = "net_adds") -> DataFrame:
    """Add the change from the prior year to the output of ``with_prior_values``."""
    return series.withColumn(name, expr(f"{measure} - prior_{measure}"))


def yoy_growth(series: DataFrame, measure: str, name: str) -> DataFrame:
    """Add year-over-year percentage growth (1 decimal) to the output of ``with_prior_values``."""
    prior_col = f"prior_{measure}"
    return series.withColumn(
        name, rounded_percent(f"{measure} - {prior_col}", prior_col, 1)
    )


def threshold_flag(
    series: DataFrame, measure: str, threshold: Number, name: str
) -> DataFrame:
    """Add a boolean column indicating whether the measure is at or above the threshold."""
    return series.withColumn(name, col(measure) >= decimal_lit(threshold))


def get_series_endpoints(series: DataFrame, by: Keys, measure: str) -> DataFrame:
    """Return each series' first and latest non-null values and their years.

    ``prior_value`` is the value for the year before the latest.
    """
    return aggregate(
        with_prior_values(series.filter(isnotnull(measure)), by, measure),
        by,
        first_year="min(fiscal_year)",
        latest_year="max(fiscal_year)",
        first_value=f"min_by({measure}, fiscal_year)",
        latest_value=f"max_by({measure}, fiscal_year)",
        prior_value=f"max_by(prior_{measure}, fiscal_year)",
    )


def with_cagr(
    df: DataFrame, first_col: str, last_col: str, years: str | int
) -> DataFrame:
    """Add ``cagr_pct``, the compound annual growth rate between two columns ``years`` apart."""
    return df.withColumn(
        "cagr_pct", compound_growth_pct(first_col, last_col, str(years))
    )


def with_endpoint_change(
    df: DataFrame, first_col: str, last_col: str, name: str
) -> DataFrame:
    """Add the change between two columns and its ``direction``; zero change counts as positive."""
    change_expr = f"{last_col} - {first_col}"
    direction_expr = f"CASE WHEN {change_expr} >= 0 THEN 'positive' WHEN {change_expr} < 0 THEN 'negative' END"
    return with_columns(df, **{name: change_expr}, direction=direction_expr)


def year_column_name(year: int) -> str:
    """Return the column name that ``pivot_by_year`` uses for a year."""
    return f"fy{year:d}"


def pivot_by_year(
    series: DataFrame, by: Keys, measure: str, years: Sequence[int]
) -> DataFrame:
    """Pivot a measure to one row per series and one column per year.

    Series with no rows in ``years`` are omitted. Duplicate rows are counted once.
    """
    year_exprs = {
        year_column_name(year): f"max(if(fiscal_year = {year}, {measure}, NULL))"
        for year in years
    }
    return aggregate(
        series.filter(col("fiscal_year").isin(list(years))), by, **year_exprs
    )


def forecast_scenarios(
    base: DataFrame, scenarios: DataFrame, horizon: int, *measures: str
) -> DataFrame:
    """Compound each row's measures from its ``base_year`` at each scenario's annual ``growth``."""
    if horizon < 1:
        raise SettingError("a forecast looks at least one year ahead")
    forecast_df = cross_join_cases(base, scenarios).selectExpr(
        "*", f"explode(sequence(base_year + 1, base_year + {horizon:d})) AS fiscal_year"
    )
    growth_factor = "pow(1 + growth, fiscal_year - base_year)"
    return with_columns(
        forecast_df, **{name: f"{name} * {growth_factor}" for name in measures}
    )
