"""A versioned table store with atomic multi-table commits.

Every write goes to a new subdirectory. A job then publishes all its writes by adding one small
manifest to ``_revisions`` that lists the current subdirectories. An interrupted job therefore
changes nothing, a rerun replaces earlier results atomically, and no file is ever overwritten or
deleted. A store supports one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import StructType

from tallybridge.errors import SchemaMismatchError, SettingError
from tallybridge.functions.arithmetic import Expr, to_column
from tallybridge.operators.groups import reduce_by_range_partition
from tallybridge.session import run_concurrently, new_work_dir
from tallybridge.sources.csv_files import read_csv, write_csv
from tallybridge.sources.folders import Folder
from tallybridge.sources.frames import parquet_writer, table_from_records

# Partitions are periods or hash buckets. Exceeding this limit indicates a wrong partition column.
MAX_PARTITIONS = 100_000
# When appends leave a partition with more directories than this, the small ones are compacted.
MAX_PIECES = 32

_PARTITION_COLUMN = "part"
_MANAGED_DIR_PATTERN = re.compile(rf"r\d+-[0-9a-f]{{12}}|{_PARTITION_COLUMN}=.*")


@dataclass(frozen=True)
class Partitions:
    """A set of table partitions: the SQL partition expression and its values as strings."""

    by: str
    names: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, by: str) -> "Partitions":
        """Return the distinct partitions that the rows of ``df`` belong to."""
        partition_rows = (
            _with_partition_column(df, by)
            .select(_PARTITION_COLUMN)
            .distinct()
            .take(MAX_PARTITIONS + 1)
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(f"more than {MAX_PARTITIONS} partitions by {by}")
        return cls(by, sorted(name for (name,) in partition_rows))


# The single partition of an unpartitioned table.
UNPARTITIONED = Partitions("'all'", ["all"])


@dataclass
class _TableEntry:
    """A table's manifest entry. ``parts`` maps each partition to its subdirectories."""

    file_format: str
    schema: dict
    partitioned_by: str
    parts: dict[str, list[str]]
    key: list[str] = field(default_factory=list)


class Store:
    """The published tables in one output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def for_job(cls, spark: SparkSession, output_dir: str | None, job: str) -> "Store":
        """Open the store in ``output_dir``, defaulting to a new one in the shared work directory."""
        return cls(spark, output_dir or new_work_dir(spark, job))

    def table_names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(Revision(self).tables)

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later revisions do not affect the DataFrame."""
        return Revision(self).read(name)

    def paths(self, name: str) -> list[str]:
        """Return the directories that hold a table's current files, for external readers."""
        return [self.folder / path for path in Revision(self).paths(name)]

    def applied_batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return Revision(self).batches

    def streamed_batches(self, stream_name: str) -> int:
        """Return the number of micro-batches committed for a stream."""
        return Revision(self).streams.get(stream_name, 0)

    def superseded(self) -> list[str]:
        """List directories no current table references. They can be deleted while no job runs."""
        revision = Revision(self)
        referenced_paths = {
            path for name in revision.tables for path in revision.paths(name)
        }
        parent_dirs = {path.rpartition("/")[0] for path in referenced_paths}
        top_level_dirs = {
            path.partition("/")[0] for path in referenced_paths
        } | revision.tables.keys()
        managed_paths = {
            f"{parent}/{child}"
            for parent in parent_dirs | top_level_dirs
            for child in self.folder.names_in(parent)
            if _MANAGED_DIR_PATTERN.fullmatch(child)
        }
        return [
            self.folder / path
            for path in sorted(managed_paths - referenced_paths - parent_dirs)
        ]

    @contextmanager
    def revise(self) -> Iterator["Revision"]:
        """Yield a new revision and publish it on exit, unless the block raises."""
        revision = Revision(self)
        yield revision
        revision.publish()

    def apply_once(
        self, batch_name: str, update: Callable[["Revision"], object]
    ) -> None:
        """Apply and publish an update idempotently, skipping it if the batch is already applied."""
        revision = Revision(self)
        if batch_name not in revision.batches:
            update(revision)
            revision.publish(batch_name)


class Revision:
    """A pending commit to the store. DataFrames returned by writes read from the written files."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self._folder = store.folder
        self.number = _next_revision_number(self._folder)
        manifest = {"batches": [], "tables": {}}
        if self.number > 1:
            manifest = json.loads(
                self._folder.read_text(_revision_path(self.number - 1))
            )
        self.batches: list[str] = manifest["batches"]
        self.streams: dict[str, int] = manifest.get("streams", {})
        self.tables = {
            name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
        }

    def paths(self, name: str, partitions: Partitions = UNPARTITIONED) -> list[str]:
        """Return the subdirectories of a table, or of the given partitions."""
        if name not in self.tables:
            raise SettingError(f"{self._folder.path} has no table {name}")
        paths_by_partition = self.tables[name].parts
        selected_partitions = (
            paths_by_partition if partitions is UNPARTITIONED else partitions.names
        )
        return [
            path
            for partition in selected_partitions
            for path in paths_by_partition.get(partition, [])
        ]

    def read(self, name: str, partitions: Partitions = UNPARTITIONED) -> DataFrame:
        """Read a table, or the given partitions, including this revision's uncommitted writes."""
        df = self._load(name, self.paths(name, partitions))
        if not (key := self.tables[name].key):
            return df
        return _get_latest_records(df, key).filter("_live").drop("_revision", "_live")

    def write(self, name: str, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Overwrite a table with Parquet files, optionally capped at ``rows_per_file`` rows each."""
        path = self._new_path(name)
        parquet_writer(df).save(self._folder / path, maxRecordsPerFile=rows_per_file)
        return self._record_whole(name, df, [path])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with CSV files."""
        path = self._new_path(name)
        write_csv(df, self._folder / path)
        return self._record_whole(name, df, [path], "csv")

    def write_partitioned(
        self, name: str, df: DataFrame, partitions: Partitions
    ) -> DataFrame:
        """Overwrite a table with one subdirectory per partition. Intended for few partitions."""
        written_paths = self._save(
            name, _with_partition_column(df, partitions.by), partitions
        )
        paths_by_partition = {
            partition: [path] for partition, path in written_paths.items()
        }
        self.tables[name] = _TableEntry(
            "parquet", df.schema.jsonValue(), partitions.by, paths_by_partition
        )
        return self.read(name)

    def route(self, df: DataFrame, tables: Partitions) -> None:
        """Overwrite several tables in one pass: each partition of ``df`` becomes a table."""
        written_paths = self._save(
            "routed", _with_partition_column(df, tables.by), tables
        )
        for name in tables.names:
            self._record_whole(
                name, df, [written_paths[name]] if name in written_paths else []
            )

    def append(
        self, name: str, df: DataFrame, partitions: Partitions = UNPARTITIONED
    ) -> DataFrame:
        """Append rows to a table, or to the given partitions, and return the appended rows."""
        appended_df = self._change(name, df, partitions, emptied=[])
        for partition, paths in self.tables[name].parts.items():
            if len(paths) > MAX_PIECES:
                self._gather(name, Partitions(partitions.by, [partition]), paths)
        return appended_df

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        key: Sequence[str],
        partitions: Partitions = UNPARTITIONED,
        live: Expr = "true",
    ) -> None:
        """Upsert rows by ``key``. Rows for which ``live`` is not true act as tombstones.

        Updates are appended and merged on read: ``read`` takes the row with the highest
        ``_revision`` for each key.
        """
        metadata_columns = {"_revision": lit(self.number), "_live": to_column(live)}
        self.append(name, updates_df.withColumns(metadata_columns), partitions)
        self.tables[name].key = list(key)

    def replace(self, name: str, df: DataFrame, partitions: Partitions) -> DataFrame:
        """Overwrite the given partitions with ``df``, leaving the others untouched.

        A listed partition for which ``df`` has no rows becomes empty.
        """
        return self._change(name, df, partitions, emptied=partitions.names)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        partitions: Partitions,
        combine: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Merge new rows into their partitions.

        ``combine`` receives the union of stored and new rows and returns the rows to keep for each
        ``key``, which defaults to all columns. Put the partition column first in the key so that a
        single shuffle both co-locates each key's rows and determines the file layout.
        """
        if name in self.tables:
            rows = self.read(name, partitions).select(rows.columns).unionByName(rows)
        merged_df = reduce_by_range_partition(rows, key or rows.columns, combine)
        return self._change(
            name, merged_df, partitions, emptied=partitions.names, laid_out=True
        )

    def publish(self, batch_name: str | None = None) -> None:
        """Commit this revision. Fails if another job has published since it was opened."""
        batches = self.batches if batch_name is None else [*self.batches, batch_name]
        manifest = {"batches": batches, "streams": self.streams, "tables": self.tables}
        self._folder.create_text(
            _revision_path(self.number), json.dumps(manifest, default=asdict)
        )

    def _new_path(self, name: str) -> str:
        return f"{name}/r{self.number:06d}-{uuid.uuid4().hex[:12]}"

    def _record_whole(
        self, name: str, df: DataFrame, paths: list[str], file_format: str = "parquet"
    ) -> DataFrame:
        paths_by_partition = dict.fromkeys(UNPARTITIONED.names, paths)
        self.tables[name] = _TableEntry(
            file_format, df.schema.jsonValue(), UNPARTITIONED.by, paths_by_partition
        )
        return self._load(name, paths)

    def _change(
        self,
        name: str,
        df: DataFrame,
        partitions: Partitions,
        emptied: Sequence[str],
        laid_out: bool = False,
    ) -> DataFrame:
        schema = df.schema.jsonValue()
        entry = self.tables.get(name, _TableEntry("parquet", schema, partitions.by, {}))
        stored_schema = StructType.fromJson(entry.schema).simpleString()
        if (entry.partitioned_by, stored_schema) != (
            partitions.by,
            df.schema.simpleString(),
        ):
            raise SchemaMismatchError(
                f"{name} is stored as {stored_schema} by {entry.partitioned_by}"
            )
        output_df = _with_partition_column(df, partitions.by)
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        if not laid_out:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        written_paths = self._save(name, output_df, partitions)
        for partition in emptied:
            entry.parts.pop(partition, None)
        for partition, path in written_paths.items():
            entry.parts.setdefault(partition, []).append(path)
        self.tables[name] = entry
        return self._load(name, list(written_paths.values()))

    def _gather(self, name: str, partition: Partitions, pieces: list[str]) -> None:
        """Compact the smallest directories, stopping at the first larger than their total size."""
        sizes = {path: self._folder.size_of(path) for path in pieces}
        small_paths: list[str] = []
        for path in sorted(pieces, key=sizes.get):
            if len(small_paths) < 2 or sizes[path] <= sum(map(sizes.get, small_paths)):
                small_paths.append(path)
        compacted_df = _get_latest_records(
            self._load(name, small_paths), self.tables[name].key
        )
        written_paths = self._save(
            name,
            _with_partition_column(compacted_df, partition.by).hint("rebalance"),
            partition,
        )
        pieces[:] = [
            *(path for path in pieces if path not in small_paths),
            *written_paths.values(),
        ]

    def _save(self, name: str, df: DataFrame, partitions: Partitions) -> dict[str, str]:
        """Write Parquet files to a new subdirectory and return the path of each partition."""
        path = self._new_path(name)
        parquet_writer(df).save(self._folder / path, partitionBy=_PARTITION_COLUMN)
        written_paths = {
            unquote(
                partition_dir.removeprefix(f"{_PARTITION_COLUMN}=")
            ): f"{path}/{partition_dir}"
            for partition_dir in self._folder.names_in(path)
        }
        if unexpected_partitions := written_paths.keys() - set(partitions.names):
            raise ValueError(
                f"{name} has rows for unlisted partitions: {sorted(unexpected_partitions)}"
            )
        return written_paths

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        entry = self.tables[name]
        full_paths = [self._folder / path for path in paths]
        schema = StructType.fromJson(entry.schema)
        if not full_paths:
            return table_from_records(self.spark, [], schema)
        if entry.file_format == "csv":
            return read_csv(self.spark, full_paths, schema)
        return self.spark.read.schema(schema).parquet(*full_paths)


def _revision_path(number: int) -> str:
    return f"_revisions/{number:010d}.json"


def _next_revision_number(folder: Folder) -> int:
    """Find the next revision number by exponential search.

    Revision numbers are contiguous, so a few existence checks replace a full directory listing.
    """

    def is_unused(number: int) -> bool:
        return not folder.has(_revision_path(number))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    if not key:
        return df
    version_rank = row_number().over(
        Window.partitionBy(*key).orderBy(desc("_revision"))
    )
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _with_partition_column(df: DataFrame, by: str) -> DataFrame:
    return df.withColumn(_PARTITION_COLUMN, expr(f"coalesce(string({by}), 'null')"))
