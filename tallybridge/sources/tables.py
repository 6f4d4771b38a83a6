"""Readers for the input tables.

An input directory holds each table as ``<name>.parquet``, either a file or a directory of files.
A job's output directory also works as input, so a downstream job can report on the tables that an
upstream job loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybridge.session import run_concurrently
from tallybridge.sources.folders import Folder
from tallybridge.sources.schemas import SCHEMAS, validate_schema
from tallybridge.sources.store import Store


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a plain input directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_input_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether a table exists at its ``table_path``, as opposed to in a job's store."""
    return Folder(spark, data_dir).has(f"{table_name}.parquet")


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the declared tables that exist in a directory."""
    published_tables = Store(spark, data_dir).table_names()
    return [
        name
        for name in SCHEMAS
        if name in published_tables or is_input_table(spark, data_dir, name)
    ]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[table_name])
    if is_input_table(spark, data_dir, table_name):
        return reader.parquet(table_path(data_dir, table_name))
    return reader.parquet(*Store(spark, data_dir).paths(table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables with their declared schemas."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_validated_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables after validating each stored schema against the declared one."""

    def read_stored_schema(table_name: str) -> StructType:
        if is_input_table(spark, data_dir, table_name):
            return spark.read.parquet(table_path(data_dir, table_name)).schema
        return Store(spark, data_dir).read(table_name).schema

    for table_name, schema in run_concurrently(
        spark, read_stored_schema, table_names
    ).items():
        validate_schema(table_name, schema)
    return read_tables(spark, data_dir, *table_names)
