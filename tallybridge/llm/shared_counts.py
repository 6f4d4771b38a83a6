"""Compute exact corpus-wide hash counts and return them to the blocks that contain each hash.

One row per hash would cost far more than the hash itself, so hashes are batched into *requests*.
A request is one row with a sender's sorted hashes for one shard of the hash range, plus their
counts. Requests for a shard are summed across up to ``fan_in`` senders. With more senders, the
partial sums are batched again over finer shards, as in a tree aggregation, and the totals are
propagated back down the same tree.

This keeps requests well filled and groups small at any scale. It also limits skew: even the most
frequent hash appears in a group once per sender rather than once per occurrence.
"""

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallybridge.llm.arrays import mark_run_starts, unique_with_inverse

COUNT_REQUEST_SCHEMA = "sender long, shard long, hashes binary, counts binary"

_COUNT_RESPONSE_SCHEMA = "sender long, shard long, counts binary"


def initial_shard_count(n_senders: int, fan_in: int) -> int:
    """Return the number of shards per sender, which is also the branching factor at every level."""
    levels = max(math.ceil(math.log(n_senders, fan_in)), 1)
    return math.ceil(n_senders ** (1 / levels))


def build_count_requests(
    sender: int, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Partition sorted, distinct hashes and their rows of ``counts`` into one request per shard."""
    shards = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shard_starts = np.flatnonzero(mark_run_starts(shards))
    deltas = (
        np.diff(shard_hashes, prepend=np.uint64(0))
        for shard_hashes in np.split(hashes, shard_starts[1:])
    )
    return pa.table(
        {
            "sender": np.full(len(shard_starts), sender),
            "shard": shards[shard_starts].view(np.int64),
            "hashes": list(map(_compress_int64, deltas)),
            "counts": list(map(_compress_int64, np.split(counts, shard_starts[1:]))),
        }
    )


def aggregate_corpus_counts(
    requests: DataFrame, n_senders: int, branching_factor: int, n_shards: int = 1
) -> DataFrame:
    """Return one response per request with the total counts of its hashes. Sender IDs are 0-based."""
    n_shards *= branching_factor

    def aggregate_partial(group: pa.Table) -> pa.Table:
        return build_count_requests(
            group["relay"][0].as_py(),
            *_MergedRequests(group).sums(),
            n_shards * branching_factor,
        )

    def aggregate_final(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        return merged.answers(merged.sums()[1])

    def propagate_totals(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(group).answers(unpack_count_responses(responses))

    group_keys = ["relay", "shard"]
    grouped_requests = (
        requests.selectExpr("*", f"sender div {branching_factor} AS relay")
        .repartition(*group_keys)
        .groupBy(*group_keys)
    )
    if n_senders <= branching_factor:
        return grouped_requests.applyInArrow(aggregate_final, _COUNT_RESPONSE_SCHEMA)
    partial_sums = grouped_requests.applyInArrow(
        aggregate_partial, COUNT_REQUEST_SCHEMA
    )
    totals = aggregate_corpus_counts(
        partial_sums,
        math.ceil(n_senders / branching_factor),
        branching_factor,
        n_shards,
    ).selectExpr("*", f"shard div {branching_factor} AS coarser")
    grouped_totals = totals.groupBy("sender", "coarser")
    return grouped_requests.cogroup(grouped_totals).applyInArrow(
        propagate_totals, _COUNT_RESPONSE_SCHEMA
    )


def unpack_count_responses(responses: pa.Table) -> np.ndarray:
    """Decode one sender's responses into a flat array of totals, in the order of its hashes."""
    return np.concatenate(
        list(map(_decompress_int64, responses.sort_by("shard")["counts"].to_pylist()))
    )


class _MergedRequests:
    """The requests in one group, indexed by their distinct hashes."""

    def __init__(self, group: pa.Table):
        self._group = group
        request_hashes = [
            _decompress_int64(deltas).view(np.uint64).cumsum()
            for deltas in group["hashes"].to_pylist()
        ]
        self._cuts = np.cumsum([len(hashes) for hashes in request_hashes])[:-1]
        self._hashes, self._places = unique_with_inverse(np.concatenate(request_hashes))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.concatenate(
            list(map(_decompress_int64, self._group["counts"].to_pylist()))
        )
        columns = counts.reshape(len(self._places), -1).T
        sums = np.column_stack(
            [np.bincount(self._places, column) for column in columns]
        )
        return self._hashes, sums.astype(np.int64)

    def answers(self, totals: np.ndarray) -> pa.Table:
        request_totals = np.split(
            totals.reshape(len(self._hashes), -1)[self._places], self._cuts
        )
        request_keys = self._group.select(["sender", "shard"])
        return request_keys.append_column(
            "counts", pa.array(list(map(_compress_int64, request_totals)))
        )


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, split into byte planes so that small values take almost no space."""
    return zstandard.compress(values.ravel().view(np.uint8).reshape(-1, 8).T.ravel(), 1)


def _decompress_int64(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.ravel().view(np.int64)
