"""Round-trip tests for token sequence packing."""

import random

from tallybridge.llm.sequences import build_token_sequences
from tallybridge.llm.tokens import build_encoding, read_ranks
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_sentence

COST_BY_LENGTH = {64: 80.0, 256: 280.0}


def test_packing_preserves_all_tokens_in_order(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_sentence(rng, rng.randint(1, 150))) for doc_id in range(100)
    ]
    rows += [
        *edge_case_rows(),
        (None, "one"),
        (None, "two"),
        *[(7, "Said again.")] * 50,
    ]
    chunks = []
    for row in build_token_sequences(documents(spark, rows), COST_BY_LENGTH).collect():
        assert row.sequence_length == min(
            size for size in COST_BY_LENGTH if size >= len(row.tokens)
        )
        slices = map(slice, row.positions, [*row.positions[1:], None])
        chunks += zip(
            row.doc_ids,
            row.token_starts,
            (row.tokens[chunk_slice] for chunk_slice in slices),
        )

    encode = build_encoding(read_ranks()).encode_ordinary
    assert sort_rows(chunks) == sort_rows(
        (doc_id, start, tokens[start : start + 256])
        for doc_id, tokens in ((doc_id, encode(text or "")) for doc_id, text in rows)
        for start in range(0, len(tokens), 256)
    )


def test_null_and_empty_texts_produce_no_sequences(spark):
    assert build_token_sequences(documents(spark, [(1, None), (2, "")])).collect() == []
