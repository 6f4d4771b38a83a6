"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Pieces are placed, longest first, in the open sequence with the least remaining capacity that fits
them. If none fits, a new sequence is opened at the length with the lowest cost per token. Finally,
each sequence is shrunk to the cheapest length that holds its contents.

Pieces of equal length are interchangeable, so the plan is computed once from the length histogram,
whose size is independent of the corpus. Spark then ranks the pieces of each length and assigns each
a slot. The result matches a single sequential pass over all pieces, regardless of partitioning.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from tallybridge.errors import SettingError
from tallybridge.llm.arrays import sizes_to_offsets
from tallybridge.llm.documents import expand_duplicates, stored
from tallybridge.llm.tasks import map_batches
from tallybridge.operators.groups import aggregate

# Cost by sequence length: fixed overhead, a linear per-token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 256 + length + length**2 / 16384 for length in (512, 1024, 2048, 4096, 8192)
}

_SLOT_SCHEMA = (
    "sequence_id long, position int, sequence_length int, sequence_tokens int"
)


class SequenceBatch(NamedTuple):
    """A run of consecutive sequences with the same layout."""

    room: int
    first: int
    count: int
    used: int


class Placement(NamedTuple):
    """An assignment of equal-length pieces, ``each`` per sequence, starting at sequence ``first``."""

    pieces: int
    first: int
    each: int
    position: int


@dataclass(frozen=True)
class PackingPlan:
    """Placements in descending piece length, and the sequence batches with their final lengths."""

    placements: list[Placement]
    batches: list[SequenceBatch]
    lengths: list[int]


def pack_sequences(
    doc_sizes: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Pack a table of ``doc_id`` and ``n_tokens`` into sequences, assigning every token a position.

    ``costs`` maps each allowed length to its cost. Only documents over the maximum length are split,
    into full-length pieces and a remainder. The output has one row per piece: ``doc_id``, ``piece``,
    ``token_start``, ``n_tokens``, ``sequence_id``, ``position``, ``sequence_length`` and
    ``sequence_tokens``. Indices are 0-based. A document with a null, zero or negative size gets one
    empty piece and no sequence. Every row is packed, including those with null or duplicate ids.
    ``key_cols`` can specify other integer columns in place of ``doc_id``.
    """
    split_docs = _split_into_pieces(doc_sizes, key_cols, max_sequence_length(costs))
    pieces = stored(aggregate(split_docs, split_docs.columns, copies="count(*)"))
    length_counts = aggregate(pieces, ["n_tokens"], pieces="sum(copies)")
    histogram = {row.n_tokens: row.pieces for row in length_counts.collect()}
    plan = plan_sequences(histogram, costs)

    counts = np.array([histogram.get(length, 0) for length in range(max(costs) + 1)])
    n_longer = counts.sum() - counts.cumsum()
    placement_sizes, first_ids, per_sequence, start_positions = np.array(
        [*plan.placements, Placement(0, 0, 1, 0)]
    ).T
    _, batch_first_ids, _, used_tokens = np.array(
        [SequenceBatch(0, 0, 0, 0), *plan.batches]
    ).T
    placement_offsets = sizes_to_offsets(placement_sizes[:-1])
    lengths = np.array([0, *plan.lengths])

    def assign_slots(batch: pa.RecordBatch) -> Iterator[list]:
        n_tokens = batch["n_tokens"].to_numpy()
        global_rank = n_longer[n_tokens] + batch["rank"].to_numpy()
        placement_idx = np.searchsorted(placement_offsets, global_rank, "right") - 1
        sequence_offset, slot_idx = np.divmod(
            global_rank - placement_offsets[placement_idx], per_sequence[placement_idx]
        )
        sequence_id = first_ids[placement_idx] + sequence_offset
        batch_idx = np.searchsorted(batch_first_ids, sequence_id, "right") - 1
        slots = (
            sequence_id,
            start_positions[placement_idx] + slot_idx * n_tokens,
            lengths[batch_idx],
            used_tokens[batch_idx],
        )
        yield [
            *batch.columns[:-1],
            *(pa.array(column, mask=n_tokens == 0) for column in slots),
        ]

    schema = f"{split_docs.schema.toNullable().toDDL()}, {_SLOT_SCHEMA}"
    return map_batches(_rank_pieces(pieces, key_cols, counts), assign_slots, schema)


def max_sequence_length(costs: Mapping[int, float]) -> int:
    """Validate ``costs`` and return the longest allowed length, at which documents are split."""
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise SettingError(
            "sequences need at least one positive length, each with a positive cost"
        )
    return max(costs)


def plan_sequences(
    histogram: Mapping[int, int], costs: Mapping[int, float]
) -> PackingPlan:
    """Run best-fit decreasing on a histogram of piece lengths. Ties go to the earlier sequence.

    Each length adds at most two batches, so the work is bounded by the maximum sequence length.
    """
    batches: list[SequenceBatch] = []
    placements, n_sequences = [], 0
    for length in sorted(filter(None, histogram), reverse=True):
        remaining = histogram[length]
        while remaining:
            if (best_fit_idx := bisect_left(batches, (length,))) < len(batches):
                batch = batches.pop(best_fit_idx)
            else:
                candidate_sizes = (size for size in sorted(costs) if size >= length)
                size = min(candidate_sizes, key=lambda size: costs[size] / size)
                batch = SequenceBatch(
                    size, n_sequences, -(-remaining // (size // length)), 0
                )
                n_sequences += batch.count
            per_sequence = batch.room // length
            n_pieces = min(remaining, per_sequence * batch.count)
            placements.append(
                Placement(n_pieces, batch.first, per_sequence, batch.used)
            )
            for sub_batch in _split_batch(batch, length, per_sequence, n_pieces):
                insort(batches, sub_batch)
            remaining -= n_pieces

    batches.sort(key=lambda batch: batch.first)
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    lengths = [
        next(size for size in sizes_by_cost if size >= batch.used) for batch in batches
    ]
    return PackingPlan(placements, batches, lengths)


def _split_batch(
    batch: SequenceBatch, length: int, per_sequence: int, n_pieces: int
) -> Iterator[SequenceBatch]:
    """Split a batch into the sequences that received ``per_sequence`` pieces, the remainder, or none."""
    n_full, remainder = divmod(n_pieces, per_sequence)
    first_id = batch.first
    n_partial = min(remainder, 1)
    for count, n_added in (
        (n_full, per_sequence),
        (n_partial, remainder),
        (batch.count - n_full - n_partial, 0),
    ):
        if count:
            yield SequenceBatch(
                batch.room - n_added * length,
                first_id,
                count,
                batch.used + n_added * length,
            )
            first_id += count


def _split_into_pieces(
    doc_sizes: DataFrame, key_cols: Sequence[str], max_length: int
) -> DataFrame:
    key_exprs = (f"bigint({name}) AS {name}" for name in key_cols)
    totals = doc_sizes.selectExpr(*key_exprs, "greatest(bigint(n_tokens), 0) AS total")
    last_piece = f"int(greatest(total - 1, 0) div {max_length})"
    return totals.selectExpr(
        "*", f"explode(sequence(0, {last_piece})) AS piece"
    ).selectExpr(
        *key_cols,
        "piece",
        f"piece * {max_length}L AS token_start",
        f"int(least(total - piece * {max_length}L, {max_length})) AS n_tokens",
    )


def _rank_pieces(
    pieces: DataFrame, key_cols: Sequence[str], counts: np.ndarray
) -> DataFrame:
    """Rank the pieces of each length from 0, expanding each piece into ``copies`` rows.

    To avoid skew, a length with n pieces is salted into about sqrt(n) groups of about sqrt(n) pieces.
    This bounds both the size of each group and the number of groups that a single task sorts.
    """
    group_counts_csv = ", ".join(str(isqrt(count) + 1) for count in counts.tolist())
    n_groups = expr(f"from_json('[{group_counts_csv}]', 'array<long>')[n_tokens]")
    salted = pieces.withColumn("salt", pmod(xxhash64(*key_cols, "piece"), n_groups))
    group_cols = ["n_tokens", "salt"]
    cumulative_size = F.sum("size").over(Window.partitionBy("n_tokens").orderBy("salt"))
    group_sizes = aggregate(salted, group_cols, size="sum(copies)")
    group_offsets = group_sizes.withColumn("before", cumulative_size - col("size"))
    cumulative_copies = F.sum("copies").over(
        Window.partitionBy(*group_cols).orderBy(*key_cols, "piece")
    )
    first_rank = (col("before") + cumulative_copies - col("copies")).alias("lowest")
    expanded = expand_duplicates(
        salted.join(group_offsets, group_cols).select(*pieces.columns, first_rank)
    )
    return expanded.selectExpr("* EXCEPT (lowest, copy)", "lowest + copy AS rank")
