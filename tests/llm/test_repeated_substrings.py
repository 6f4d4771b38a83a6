"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallybridge.errors import SettingError
from tallybridge.llm.queries import read_input, substring_removals
from tallybridge.llm.repeated_substrings import dedup_substrings
from tallybridge.llm.suffixes import split_by_minimizer, find_tied_suffixes
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    random_sentence,
    words,
)

TWO_SYMBOL_BYTES = st.lists(st.sampled_from(b"\0a"), min_size=1, max_size=120).map(
    bytes
)


def brute_force_windows(rows, depth: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = (
        text[pos : pos + depth]
        for _, text in texts
        for pos in range(len(text) - depth + 1)
    )
    counts, results = Counter(windows), []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for pos in range(len(text) - depth + 1):
            if counts[text[pos : pos + depth]] > 1:
                mask[pos : pos + depth] = b"x" * depth
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduped_bytes))
    return results


def brute_force_passages(rows, n_words: int) -> list[list[tuple]]:
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(n_words))))
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for tokens, ngrams in zip(tokenized_docs, ngrams_by_doc):
        mask = bytearray(len(tokens))
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[pos : pos + n_words] = b"x" * n_words
        results.append([run.span() for run in re.finditer(b"x+", mask)])
    return results


def run_deduplication(spark, rows, *args) -> list[tuple]:
    results = dedup_substrings(documents(spark, rows), *args).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in results
    )


@given(TWO_SYMBOL_BYTES, st.integers(1, 20))
def test_tied_suffixes_match_duplicate_windows(data, depth):
    starts = np.arange(len(data) - depth + 1)
    counts = Counter(data[pos : pos + depth] for pos in starts)
    tied = find_tied_suffixes(data, starts, np.zeros(len(starts), int), depth)
    assert sorted(tied) == [
        pos for pos in starts if counts[data[pos : pos + depth]] > 1
    ]


@given(TWO_SYMBOL_BYTES, st.integers(1, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_minimizer(text, depth):
    key_by_window, window_starts = {}, []
    for runs in split_by_minimizer(text, depth):
        for minimizer, offset, start, end in runs:
            for pos in range(start, end - depth + 1):
                key = minimizer, start + offset - pos
                assert key_by_window.setdefault(text[pos : pos + depth], key) == key
                window_starts.append(pos)
    assert window_starts == list(range(len(text) - depth + 1))


@pytest.mark.parametrize("max_bucket", [1024, 3])
def test_skewed_buckets_match_brute_force(spark, max_bucket):
    rng = random.Random(1)
    long_passage = random_sentence(rng, 14)
    short_passage = random_sentence(rng, 5)
    texts = [
        f"{random_sentence(rng)}{passage}{random_sentence(rng)}"
        for passage in [long_passage, short_passage] * 30
    ]
    texts += (
        [random_text(rng, 1)] * 20
        + [random_text(rng) for _ in range(10)]
        + ["ha " * 90, "x" * 46]
    )
    texts += ["".join(rng.choices("aé", [9, 1], k=120)) for _ in range(40)]
    rows = list(enumerate(texts))
    assert run_deduplication(spark, rows, 45, max_bucket) == sort_rows(
        brute_force_windows(rows, 45)
    )


def test_matches_require_min_length_and_do_not_cross_documents(spark):
    rows = [(1, "abcde"), (2, "xabcdex"), (3, "bcd"), (4, "ex"), (5, "abcd")]
    assert run_deduplication(spark, rows, 5) == [
        (1, 5, [(0, 5)], b""),
        (2, 7, [(1, 6)], b"xx"),
        (3, 3, [], b"bcd"),
        (4, 2, [], b"ex"),
        (5, 4, [], b"abcd"),
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows()
    rows += [(None, rows[3][1][60_000:140_000]), (1, "z" * 100_000)]
    assert run_deduplication(spark, rows, 60) == sort_rows(
        brute_force_windows(rows, 60)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []


def test_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    rng = random.Random(2)
    over_limit = words(rng, 51)
    at_limit = words(rng, 50)
    texts = [
        " ".join(over_limit),
        "\n".join(["A", *over_limit, "B"]),
        " ".join([*at_limit, "C"]),
        " ".join(at_limit),
    ]
    documents(spark, enumerate([*texts, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = substring_removals(spark, str(tmp_path))
    actual = report.select("doc_id", "n_removed", "n_repeated_words").collect()
    assert sort_rows(actual) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_passage_detection_preserves_removals_with_skew_and_edge_cases(spark):
    rng = random.Random(3)
    long_passage = random_sentence(rng, 8)
    short_passage = random_sentence(rng, 7)
    texts = [
        f"{random_sentence(rng)} {passage} {random_sentence(rng)}"
        for passage in [long_passage, short_passage] * 60
    ]
    rows = [*enumerate([*texts, "ha " * 9, "x" * 200]), *edge_case_rows()]
    actual = dedup_substrings(documents(spark, rows), 90, 3, passage_words=8).collect()
    expected = zip(brute_force_windows(rows, 90), brute_force_passages(rows, 8))
    assert sort_rows(
        (
            *row[:2],
            list(map(tuple, row.spans)),
            row.kept,
            list(map(tuple, row.passages)),
        )
        for row in actual
    ) == sort_rows((*removal, passages) for removal, passages in expected)


@pytest.mark.parametrize("passage_words", [0, 8193])
def test_rejects_out_of_range_passage_words(spark, passage_words):
    with pytest.raises(SettingError):
        dedup_substrings(documents(spark, []), passage_words=passage_words)


def test_removal_report_matches_brute_force_on_sample_data(spark, small_dir):
    rows = read_input(spark, small_dir, "documents").select("doc_id", "text").collect()
    repeated_word_counts = [
        sum(end - start for start, end in runs)
        for runs in brute_force_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
            n_words,
        )
        for (doc_id, size, spans, deduped_bytes), n_words in zip(
            brute_force_windows(rows, 400), repeated_word_counts
        )
    ]
    actual = substring_removals(spark, small_dir).drop("spans").collect()
    assert sort_rows(actual) == sort_rows(expected)
