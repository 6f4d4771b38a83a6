"""Helpers for running NumPy code over texts in Spark tasks, in chunks of bounded size.

Texts are never split, so task memory scales with ``CHUNK_BYTES`` or the longest text, if larger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallybridge.llm.arrays import chunk_slices

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**16

_RESULT_BYTES = 2**20


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the ``schema`` columns as arrays or lists."""
    return _map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_group_batches(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but pass ``func`` tables of complete groups, sorted by ``key``.

    The caller must keep groups small. Groups are batched because the overhead of one call per
    group would exceed the cost of processing it.
    """

    def process_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(keys.searchsorted(keys[-1])):
                yield from func(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending))

    return _map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_complete_groups, schema
    )


def map_texts(
    df: DataFrame, func: Callable[[list[str], pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Call ``func(texts, rows)`` on each chunk of ``df``, treating null ``text`` as empty."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for chunk in chunk_by_bytes(batch["text"]):
            yield func(decode_utf8(batch["text"][chunk]), batch[chunk])

    return map_batches(df.withColumn("text", text_bytes()), process_chunks, schema)


def make_text_column(func: Callable[[list[str]], Sequence], return_type: str) -> Column:
    """Build a column from ``func``, which returns one value per ``text``. Nulls count as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def from_text(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(decode_utf8(texts[chunk])), arrow_type)
            for chunk in chunk_by_bytes(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return from_text(text_bytes())


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def chunk_by_bytes(
    values: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split a binary column into chunks of about ``chunk_bytes`` each."""
    return chunk_slices(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def decode_utf8(values: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode binary values as UTF-8, using replacement characters for invalid bytes."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def buffer_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer non-empty batches, flushing on reaching ``target_bytes`` and at the end of input."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(list(columns), schema=output_schema)
            for columns in func(batches)
        )
        return map(pa.concat_batches, buffer_batches(results, _RESULT_BYTES))

    return df.mapInArrow(process_partition, schema)
