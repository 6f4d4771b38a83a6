"""File stream sources and exactly-once micro-batch writes to a store."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybridge.errors import SettingError
from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.store import MAX_PARTITIONS, Revision, Store
from tallybridge.sources.tables import read_validated_tables

MAX_BATCH_BYTES = 2**34
REPLAY_BATCHES = 3

_MAX_ROWS_PER_FILE = 2_000_000
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def read_inbox_stream(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    Every new file is treated as new rows, so the directory must be append-only.
    """
    return _read_file_stream(spark, str(inbox_dir), SCHEMAS[table], MAX_BATCH_BYTES)


def replay_table(
    data_dir: str,
    table: str,
    store: Store,
    *columns: str,
    batches: int = REPLAY_BATCHES,
    allow_rewrites: bool = False,
) -> DataFrame:
    """Replay a stored table, or a subset of its columns, as a stream for a backfill.

    Files not yet ingested are staged as small files in the target store. They are streamed in
    ``batches`` micro-batches, or more if needed to keep each within ``MAX_BATCH_BYTES``. If an
    ingested file has since been modified or deleted, its rows could be double-counted, so
    ``SettingError`` is raised unless ``allow_rewrites`` is set.
    """
    (source_df,) = read_validated_tables(store.spark, data_dir, table)
    columns = columns or source_df.columns
    df = source_df.select(
        *columns, *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
    )
    staging = Store(store.spark, store.folder / f"replayed/{table}")
    _ingest_new_files(table, df, Revision(staging), batches, allow_rewrites)

    # Allow 20% headroom so that files of slightly uneven size can still fill a batch.
    batch_bytes = min(1.2 * staging.folder.size_of("rows") / batches, MAX_BATCH_BYTES)
    schema = staging.read("rows").schema
    staged_df = _read_file_stream(
        store.spark, staging.folder / "rows/*", schema, math.ceil(batch_bytes)
    )
    # Ignore orphaned files from any ingestion that was interrupted before it was published.
    return staged_df.filter(col("intake").isin(staging.applied_batches())).select(
        *columns
    )


def follow(
    query_name: str,
    stream_df: DataFrame,
    store: Store,
    update_fn: Callable[[Revision, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that applies ``update_fn`` to each micro-batch exactly once.

    ``every`` is the trigger interval; without it, the query stops after processing all available
    data. For an aggregation, each batch contains only the updated groups.

    A batch's tables and ID are published atomically. If the job stops before Spark commits the
    batch, Spark replays it and it is skipped. The checkpoint is kept in the store's directory
    because the two are only valid together.
    """
    checkpoint = f"_checkpoints/{query_name}"
    if store.streamed_batches(query_name) and not store.folder.has(checkpoint):
        raise SettingError(
            f"{store.folder / checkpoint} is gone; start over in a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = Revision(store)
        # This merges no partitions. It hides a sort order that stops Spark caching a micro-batch.
        batch_df = batch_df.coalesce(MAX_PARTITIONS).persist()
        try:
            # Spark's state only advances if the batch is fully computed, even when it is skipped.
            batch_df.write.format("noop").mode("append").save()
            if batch_id >= revision.streams.get(query_name, 0):
                update_fn(revision, batch_df)
                revision.streams[query_name] = batch_id + 1
                revision.publish()
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=store.folder / checkpoint)


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _ingest_new_files(
    table: str, df: DataFrame, revision: Revision, batches: int, allow_rewrites: bool
) -> None:
    """Stage rows from new files in the ``rows`` table and record those files in ``files``."""
    ingestion_id = uuid.uuid4().hex
    files_df = df.select(*_FILE_METADATA_COLUMNS).distinct()
    df = df.withColumn("intake", lit(ingestion_id))
    if revision.batches:
        ingested_files_df = revision.read("files")
        columns_match = (
            revision.read("rows").columns == df.drop(*_FILE_METADATA_COLUMNS).columns
        )
        if not columns_match or not (
            allow_rewrites or ingested_files_df.subtract(files_df).isEmpty()
        ):
            raise SettingError(
                f"{table} was replayed here with other content; use a new folder"
            )
        files_df = files_df.subtract(ingested_files_df)
        (min_mtime_micros,) = files_df.selectExpr(
            "unix_micros(min(file_modification_time))"
        ).first()
        if min_mtime_micros is None:
            return
        recent_df = df.filter(
            f"file_modification_time >= timestamp_micros({min_mtime_micros})"
        )
        df = recent_df.join(ingested_files_df, list(_FILE_METADATA_COLUMNS), "anti")
    rows_per_file = min(math.ceil(df.count() / batches), _MAX_ROWS_PER_FILE)
    revision.write("rows", df.drop(*_FILE_METADATA_COLUMNS), rows_per_file)
    revision.append("files", files_df)
    revision.publish(ingestion_id)
