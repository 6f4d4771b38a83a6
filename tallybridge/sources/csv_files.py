"""Lossless CSV reading and writing.

Files have a header and follow RFC 4180. Null is an empty field and an empty string is ``""``.
Multiline CSV is not splittable in Spark, so large tables are written as many files with a capped
row count.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    initcap,
    lit,
    lower,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, the reader defaults to NUL and strips that character from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame to a new directory. Booleans are written as ``True`` or ``False``."""
    formatted_booleans = {
        field.name: initcap(df[field.name].cast("string"))
        for field in df.schema
        if isinstance(field.dataType, BooleanType)
    }
    df.withColumns(formatted_booleans).write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with an explicit schema. A mismatched header or malformed row fails the job.

    Booleans may be ``True``, ``False``, ``1`` or ``0``. The ``required`` columns must not be null.
    """
    # Spark's CSV parser rejects 1 and 0 as booleans, and silently drops commas and excess digits
    # from decimals. Both types are therefore read as strings and cast here.
    strict_fields = [
        field
        for field in schema
        if isinstance(field.dataType, BooleanType | DecimalType)
    ]
    raw_fields = [
        StructField(f.name, StringType()) if f in strict_fields else f for f in schema
    ]
    reader = spark.read.schema(StructType(raw_fields)).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # With the default nullValue, "", a quoted empty string would be read as null.
        nullValue=uuid.uuid4().hex,
    )
    typed_df = reader.csv(path).withColumns(
        {field.name: _cast_field(field) for field in strict_fields}
    )
    return typed_df.withColumns(
        {
            name: coalesce(name, raise_error(f"a line has no {name}"))
            for name in required
        }
    )


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        max_scale_type = DecimalType(38, 38 - data_type.precision + data_type.scale)
        is_valid = raw_value.try_cast(data_type) == raw_value.try_cast(max_scale_type)
    else:
        is_valid = lower(raw_value).isin("true", "false", "1", "0")
    error_message = concat(
        lit(f"{field.name} does not fit {data_type.simpleString()}: "), raw_value
    )
    return coalesce(
        when(is_valid, raw_value.try_cast(data_type)),
        when(raw_value.isNotNull(), raise_error(error_message)),
    )
