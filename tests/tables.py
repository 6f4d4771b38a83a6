"""Helpers for building small input tables in tests."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from tallybridge.sources.frames import to_report
from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.tables import table_path

Record = Mapping[str, Any]

_report_ids = count(1)


def make_arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing fields become null, and numbers in decimal columns are converted to ``Decimal``.
    """
    schema = SCHEMAS[table]
    return pa.Table.from_pylist(
        [_coerce_value(row, schema) for row in records], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, table: str, records: Iterable[Record]) -> DataFrame:
    """Build a DataFrame from records using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write each input table to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, records in tables.items():
        pq.write_table(make_arrow_table(table, records), table_path(folder, table))
    return str(folder)


def write_inbox_file(inbox: Path, table: str, records: Iterable[Record]) -> None:
    """Write records to a new, sequentially numbered Parquet file in the inbox directory."""
    inbox.mkdir(parents=True, exist_ok=True)
    filename = f"arrival-{len(list(inbox.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table, records), inbox / filename)


def make_records(fields: str, *rows: tuple) -> list[dict[str, Any]]:
    """Build records from space-separated field names and tuples. ``company_id`` defaults to 1."""
    return [
        {"company_id": 1} | dict(zip(fields.split(), row, strict=True)) for row in rows
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals cast to floats."""
    rows = map(tuple, to_report(df, *columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def report(
    unit_id: str,
    week_num: int,
    plan_volume: float = 100,
    actual_volume: float = 100,
    actual_rate: float = 2,
    **overrides: Any,
) -> dict[str, Any]:
    """Build a valid weekly report record with a unique ID.

    Defaults to network 1, a plan rate of 2, and a ``reported_at`` just after the week ends.
    """
    week_start = date(2025, 1, 6) + timedelta(weeks=week_num - 1)
    defaults = {
        "report_id": next(_report_ids),
        "network_id": 1,
        "unit_id": unit_id,
        "region": "East",
        "week_start": week_start,
        "week_num": week_num,
        "plan_volume": plan_volume,
        "plan_rate": 2,
        "plan_cost": round(plan_volume * 2, 2),
        "actual_volume": actual_volume,
        "actual_rate": actual_rate,
        "actual_cost": round(actual_volume * actual_rate, 2),
        "active_flag": True,
        "reported_at": datetime(2025, 1, 6) + timedelta(weeks=week_num),
    }
    return defaults | overrides


def _coerce_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    return Decimal(str(value)) if isinstance(data_type, DecimalType) else value
