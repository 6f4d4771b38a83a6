"""Tests for packing against reference best-fit decreasing, and token counts against the tokenizer."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallybridge.errors import SettingError
from tallybridge.llm.packing import pack_sequences, plan_sequences
from tallybridge.llm.tokens import count_tokens, build_encoding, read_ranks
from tests.llm.corpus import documents, sort_rows, edge_case_rows, table

COST_BY_LENGTH = {8: 12.0, 16: 18.0, 32: 40.0}


def reference_packing(
    lengths: list[int], costs: dict[int, float]
) -> list[tuple[int, list[int]]]:
    bins = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [bin_ for bin_ in bins if bin_[0] - sum(bin_[1]) >= length]
        if not candidate_bins:
            _, size = min(
                (cost / size, size) for size, cost in costs.items() if size >= length
            )
            bins.append((size, []))
            candidate_bins = bins[-1:]
        min(candidate_bins, key=lambda bin_: bin_[0] - sum(bin_[1]))[1].append(length)
    return [
        (
            min(
                (cost, size)
                for size, cost in costs.items()
                if size >= sum(chunk_lengths)
            )[1],
            chunk_lengths,
        )
        for _, chunk_lengths in bins
    ]


def run_packing(spark, rows, costs=COST_BY_LENGTH):
    return pack_sequences(
        table(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64()), costs
    )


def sequences(chunks) -> list[tuple[int, list[int]]]:
    by_sequence_id = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        assert chunk.position == sum(
            previous.n_tokens for previous in by_sequence_id[chunk.sequence_id]
        )
        by_sequence_id[chunk.sequence_id].append(chunk)
    for sequence in by_sequence_id.values():
        assert {chunk.sequence_tokens for chunk in sequence} == {
            sum(chunk.n_tokens for chunk in sequence)
        }
    ordered_sequences = (by_sequence_id[i] for i in range(len(by_sequence_id)))
    return [
        (sequence[0].sequence_length, [chunk.n_tokens for chunk in sequence])
        for sequence in ordered_sequences
    ]


def test_picks_cheapest_length_per_token_and_downsizes_last_sequence(spark):
    chunks = run_packing(spark, enumerate([20, 11, 9, 7, 3])).collect()
    assert sequences(chunks) == [(32, [20, 11]), (16, [9, 7]), (8, [3])]


def test_matches_reference_packing_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 32) for _ in range(1200)] + [5] * 600
    assert sequences(
        run_packing(spark, enumerate(lengths)).collect()
    ) == reference_packing(lengths, COST_BY_LENGTH)


def test_packs_every_copy_of_a_heavily_duplicated_row(spark):
    rng = random.Random(2)
    rows = [(doc_id, rng.randint(1, 32)) for doc_id in range(600)] + [(None, 5)] * 300
    chunks = run_packing(spark, rows).collect()
    assert sort_rows((chunk.doc_id, chunk.n_tokens) for chunk in chunks) == sort_rows(
        rows
    )
    assert sequences(chunks) == reference_packing(
        [length for _, length in rows], COST_BY_LENGTH
    )


@given(
    st.lists(st.integers(1, 32), max_size=60), st.lists(st.integers(1, 50), min_size=3)
)
def test_plan_matches_reference_packing(lengths, cost_values):
    costs = dict(zip(COST_BY_LENGTH, cost_values))
    plan = plan_sequences(Counter(lengths), costs)
    planned = [
        (length, batch.used)
        for batch, length in zip(plan.batches, plan.lengths)
        for _ in range(batch.count)
    ]
    assert planned == [
        (size, sum(chunk_lengths))
        for size, chunk_lengths in reference_packing(lengths, costs)
    ]


def test_plan_size_is_bounded_for_trillions_of_chunks():
    plan = plan_sequences(
        {length: 10**11 + length for length in range(1, 33)}, COST_BY_LENGTH
    )
    assert len(plan.batches) <= 2 * 32


def test_handles_oversized_empty_null_id_and_duplicate_rows(spark):
    rows = [(1, 70), (2, 64), (3, 0), (4, None), (5, -1), (None, 4), (6, 4), (6, 4)]
    chunks = run_packing(spark, rows).collect()
    assert sort_rows(chunk[:4] for chunk in chunks) == sort_rows(
        [(1, 0, 0, 32), (1, 1, 32, 32), (1, 2, 64, 6), (2, 0, 0, 32), (2, 1, 32, 32)]
        + [
            (3, 0, 0, 0),
            (4, 0, 0, 0),
            (5, 0, 0, 0),
            (None, 0, 0, 4),
            (6, 0, 0, 4),
            (6, 0, 0, 4),
        ]
    )
    assert {chunk[4:] for chunk in chunks if not chunk.n_tokens} == {(None,) * 4}
    packed = sequences(chunk for chunk in chunks if chunk.n_tokens)
    assert packed == [(32, [32])] * 4 + [(16, [6, 4, 4]), (8, [4])]


def test_token_counts_match_tokenizer_on_full_text(spark):
    rows = [
        *edge_case_rows(),
        (1, "<|endoftext|> is ordinary text"),
        (2, " " * 2_000_000 + "end"),
    ]
    encode = build_encoding(read_ranks()).encode_ordinary
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    assert sort_rows(count_tokens(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(count_tokens(documents(spark, []))).collect() == []


def test_rejects_non_positive_sequence_lengths(spark):
    with pytest.raises(SettingError):
        run_packing(spark, [], {0: 1.0})
