"""DataFrame helpers for job inputs and outputs: casting, repartitioning and materialization."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tallybridge.session import run_concurrently, new_work_dir
from tallybridge.sources.schemas import SCHEMAS


def table_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a set of assumptions. A type mismatch raises an error."""
    arrow_table = pa.Table.from_pylist(
        [dict(row) for row in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def conform_to_schema(
    df: DataFrame, table_name: str, /, **expressions: str
) -> DataFrame:
    """Map and cast the columns of ``df`` to a table's declared schema.

    ``expressions`` gives the SQL for each declared column that ``df`` does not have by that name.
    """
    columns = [
        expr(expressions.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in SCHEMAS[table_name]
    ]
    return df.select(columns)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that explodes each row into many.

    Spark sizes tasks by input bytes, so that step would otherwise run with too little parallelism.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding off for decimals, which rarely repeat."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in _decimal_columns(df)
    }
    return df.write.format("parquet").options(**encoding_options)


def materialize(*dfs: DataFrame) -> list[DataFrame]:
    """Write frequently reused DataFrames to the shared work directory and read them back.

    This truncates their lineage and, unlike caching, survives executor loss.
    """
    spark = dfs[0].sparkSession

    def write_and_reload(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "intermediate")
        parquet_writer(df).save(path)
        return spark.read.schema(df.schema).parquet(path)

    return list(run_concurrently(spark, write_and_reload, dfs).values())


def to_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles.

    This is the last step of a report: all earlier sums and rounding use decimal arithmetic.
    """
    decimal_columns = _decimal_columns(df)
    return df.selectExpr(
        *(
            f"double(`{name}`) AS `{name}`" if name in decimal_columns else f"`{name}`"
            for name in columns or df.columns
        )
    )


def sort_within_partitions(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort each partition by ``sort_columns`` without a shuffle, ignoring missing columns."""
    existing_columns = [name for name in sort_columns if name in df.columns]
    return df.sortWithinPartitions(existing_columns) if existing_columns else df


def _decimal_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
