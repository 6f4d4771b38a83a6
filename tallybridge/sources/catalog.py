"""Register tables as temporary views and run ad hoc SQL queries against them."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallybridge.errors import SqlStatementError
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_table, list_tables


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_folder(spark: SparkSession, folder: str) -> None:
    """Register a directory's input tables and published tables as temporary views."""
    store = Store(spark, folder)
    register_tables(
        {name: read_table(spark, folder, name) for name in list_tables(spark, folder)}
    )
    register_tables({name: store.read(name) for name in store.table_names()})


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query with ``:name`` parameters. Values are bound, never interpolated.

    The SQL is wrapped in parentheses, where only a query parses, so DDL and DML are rejected.
    """
    try:
        return spark.sql(
            f"({query.rstrip().rstrip(';')}\n)", args=dict(parameters or {})
        )
    except AnalysisException as error:
        raise SqlStatementError(error.getMessage() or str(error)) from error
