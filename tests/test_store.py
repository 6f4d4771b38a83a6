"""Tests for the store: atomic commits, partition-level writes and immutable data files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallybridge.errors import SchemaMismatchError
from tallybridge.sources import store as store_module
from tallybridge.sources.store import UNPARTITIONED, Partitions, Revision, Store
from tests.tables import values

ID_BUCKET_EXPR = "id div 10"


def collect_ids(df: DataFrame) -> list[int]:
    return [key for (key,) in values(df, "id")]


def test_failed_revision_leaves_store_unchanged(spark, store):
    with store.revise() as revision:
        revision.write("a", spark.range(1))
    with pytest.raises(InterruptedError), store.revise() as revision:
        revision.write_all({"a": spark.range(5), "b": spark.range(5)})
        raise InterruptedError
    assert (store.table_names(), collect_ids(store.read("a"))) == (["a"], [0])


def test_finds_latest_of_many_revisions(store):
    for number in range(1, 20):
        assert Revision(store).number == number
        store.apply_once(str(number), lambda revision: None)
    assert store.applied_batches() == [str(number) for number in range(1, 20)]


def test_applied_batch_is_still_skipped_after_thousands_of_batches(store):
    with store.revise() as revision:
        revision.batches += map(str, range(2500))
    store.apply_once("later", lambda revision: None)
    store.apply_once("0", lambda revision: pytest.fail("applied again"))


def test_overwrite_replaces_table_without_deleting_files(spark, store, output_dir):
    unmanaged_file = Path(output_dir) / "a" / "theirs.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with store.revise() as revision:
        previous_df = revision.write("a", spark.range(1))
    previous_paths = store.paths("a")
    with store.revise() as revision:
        revision.write("a", spark.range(7, 9))
    assert (collect_ids(store.read("a")), collect_ids(previous_df)) == ([7, 8], [0])
    assert store.superseded() == previous_paths
    assert unmanaged_file.read_text() == "keep"


def test_merge_rewrites_only_affected_partitions(spark, store):
    def merge(df):
        with store.revise() as revision:
            return revision.merge(
                "a", df, Partitions.of(df, ID_BUCKET_EXPR), DataFrame.distinct
            )

    merge(spark.range(8, 12))
    unaffected_path, affected_path = store.paths("a")
    assert collect_ids(merge(spark.range(11, 13))) == [10, 11, 12]
    assert collect_ids(store.read("a")) == [8, 9, 10, 11, 12]
    assert unaffected_path in store.paths("a") and store.superseded() == [affected_path]


def test_replace_rejects_rows_outside_listed_partitions(spark, store):
    with pytest.raises(ValueError, match="unlisted"), store.revise() as revision:
        revision.replace("a", spark.range(20), Partitions(ID_BUCKET_EXPR, ["0"]))


def test_append_rejects_mismatched_partitioning_or_schema(spark, store):
    df = spark.range(3)
    first_partition = Partitions(ID_BUCKET_EXPR, ["0"])
    with store.revise() as revision:
        revision.append("a", df, first_partition)
        with pytest.raises(SchemaMismatchError):
            revision.append("a", df)
        with pytest.raises(SchemaMismatchError):
            revision.append("a", df.selectExpr("double(id) AS id"), first_partition)


@pytest.mark.parametrize(
    "partitions", [UNPARTITIONED, Partitions(ID_BUCKET_EXPR, ["0"])]
)
def test_repeated_appends_are_compacted(spark, store, monkeypatch, partitions):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    for key in range(4):
        with store.revise() as revision:
            assert collect_ids(
                revision.append("a", spark.range(key, key + 1), partitions)
            ) == [key]
    assert collect_ids(store.read("a")) == [0, 1, 2, 3] and len(store.paths("a")) == 2


def test_compaction_skips_large_segment_and_preserves_updates_and_tombstones(
    spark, store, monkeypatch
):
    def upsert(df: DataFrame, value: int) -> None:
        with store.revise() as revision:
            revision.upsert(
                "a", df.selectExpr("id", f"{value} AS v"), ["id"], live="v > 0"
            )

    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    upsert(spark.range(50_000), 1)
    (large_segment_path,) = store.paths("a")
    for key, value in [(0, 2), (1, 0), (0, 3)]:
        upsert(spark.range(key, key + 1), value)
    assert values(store.read("a").filter("id < 3")) == [(0, 3), (2, 1)]
    assert len(store.paths("a")) == 2 and large_segment_path in store.paths("a")


def test_apply_once_is_idempotent(spark, store):
    for batch_id in ("one", "two", "one"):
        store.apply_once(
            batch_id, lambda revision: revision.append("a", spark.range(1))
        )
    assert (collect_ids(store.read("a")), store.applied_batches()) == (
        [0, 0],
        ["one", "two"],
    )


def test_second_concurrent_writer_fails_to_commit(spark, store):
    first_revision = Revision(store)
    second_revision = Revision(store)
    first_revision.publish("first")
    with pytest.raises(FileExistsError):
        second_revision.publish("second")
    assert store.applied_batches() == ["first"]


def test_handles_special_characters_in_paths_and_partition_values(spark, tmp_path):
    store = Store(spark, f"file://{tmp_path}/month end")
    df = spark.range(3).selectExpr("id", "array('a/b', 'c d:e', NULL)[id] AS label")
    with store.revise() as revision:
        revision.replace("a", df, Partitions.of(df, "label"))
    assert values(store.read("a")) == values(df)
