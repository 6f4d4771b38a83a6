"""Tests for word tokenization, word hashing and the underlying array utilities."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallybridge.llm.arrays import unique_with_inverse, chunk_slices
from tallybridge.llm.words import CharacterBatch


def test_words_hash_case_insensitively_and_do_not_cross_texts():
    texts = ["Été—x1 漢字", "", "éTÉ?! \U0001f600"]
    words = CharacterBatch(texts).words(symbols=True)
    tokens = [
        "\n".join(texts)[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == ["Été", "—", "x1", "漢", "字", "éTÉ", "?!", "\U0001f600"]
    assert words.per_text.tolist() == [5, 0, 3]
    assert words.hashes[0] == words.hashes[5] and len(set(words.hashes)) == 7
    assert CharacterBatch(texts).words().per_text.tolist() == [4, 0, 1]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(2**64 - 9, 2**64 - 1)))
def test_unique_with_inverse_reconstructs_input(values):
    distinct, inverse = unique_with_inverse(np.array(values, np.uint64))
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse].tolist() == values
    )


@given(st.lists(st.integers(1, 30)))
def test_chunks_partition_input_and_exceed_limit_by_at_most_one_element(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_slices(np.array(sizes, int), 20)
    ]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) < 20 for chunk in chunks)
