"""Tests for spaced-seed matching against a brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tallybridge.errors import SettingError
from tallybridge.llm import decontamination
from tallybridge.llm.decontamination import (
    MatchParams,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, table, words

BENCHMARK_TOKENS = [f"w{i}" for i in range(20)]


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def changed(tokens: list[str], *positions: int) -> str:
    return " ".join(
        "other" if i in positions else token for i, token in enumerate(tokens)
    )


def brute_force_contamination(docs, items) -> list[tuple]:
    overlaps = []
    for doc_id, text in docs:
        doc_tokens = text.split()
        for item_id, item_tokens in (
            (item_id, passage.split()) for item_id, passage in items
        ):
            for offset in range(-len(item_tokens), len(doc_tokens)):
                low, high = max(0, -offset), min(
                    len(item_tokens), len(doc_tokens) - offset
                )
                mismatches = [
                    doc_tokens[i + offset] != item_tokens[i] for i in range(low, high)
                ]
                covered = bytearray(len(mismatches))
                for start in range(len(mismatches) - 12):
                    if sum(mismatches[start : start + 13]) <= 2:
                        covered[start : start + 13] = b"x" * 13
                for start, end in (run.span() for run in re.finditer(b"x+", covered)):
                    span = low + start + offset, low + start, end - start
                    overlaps.append(
                        (doc_id, item_id, *span, sum(mismatches[start:end]))
                    )
    return overlaps


@pytest.mark.parametrize(
    ("bloom_bits", "max_bucket"), [(2**27, 128), (64, 128), (64, 1), (64, 0)]
)
def test_overlaps_match_brute_force_across_bloom_filter_and_bucket_sizes(
    spark, monkeypatch, bloom_bits, max_bucket
):
    monkeypatch.setattr(decontamination, "_MAX_BLOOM_BITS", bloom_bits)
    rng = random.Random(2)
    passages = [words(rng, rng.randint(13, 50)) for _ in range(5)] + [["ha", "ho"] * 9]
    docs = []
    for doc_id in range(120):
        passage = rng.choice(passages)[rng.randint(0, 4) :]
        mutated = changed(passage, *rng.sample(range(len(passage)), rng.randint(0, 9)))
        prefix, suffix = (words(rng, rng.choice([0, 1, 15])) for _ in range(2))
        docs.append((doc_id, " ".join([*prefix, mutated, *suffix])))
    items = list(enumerate(map(" ".join, passages)))
    matching = MatchParams(max_bucket=max_bucket)
    overlaps = find_benchmark_overlaps(
        documents(spark, docs), benchmark(spark, items), matching
    ).collect()
    assert 40 < len({row.doc_id for row in overlaps}) < 120
    assert sort_rows(row[:6] for row in overlaps) == sort_rows(
        brute_force_contamination(docs, items)
    )


def test_window_matches_with_any_two_substitutions_but_not_three(spark):
    position_pairs = [(i, j) for i in range(13) for j in range(i)]
    window = BENCHMARK_TOKENS[:13]
    docs = [
        *enumerate(changed(window, *pair) for pair in position_pairs),
        (-1, changed(window, 0, 1, 2)),
    ]
    clean_df = drop_contaminated(
        documents(spark, docs), benchmark(spark, [(1, changed(BENCHMARK_TOKENS))])
    )
    assert [row.doc_id for row in clean_df.collect()] == [-1]


@pytest.mark.parametrize("matching", [MatchParams(), MatchParams(max_bucket=0)])
def test_ignores_case_and_punctuation_and_matches_short_items_in_full(spark, matching):
    short_item = "a b c d e f g h"
    items = [
        (1, changed(BENCHMARK_TOKENS)),
        (1, changed(BENCHMARK_TOKENS)),
        (None, short_item),
        (3, "too short"),
        (4, None),
    ]
    uppercase_doc = (None, "So: " + "!\n".join(BENCHMARK_TOKENS).upper())
    docs = [
        uppercase_doc,
        uppercase_doc,
        (2, f"x {short_item}"),
        (3, "a b c d e f g x too short"),
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, docs), benchmark(spark, items), matching
    ).collect()
    assert sort_rows(overlaps) == [
        (2, None, 1, 0, 8, 0, 1.0),
        (3, 3, 8, 0, 2, 0, 1.0),
        (3, None, 0, 0, 8, 1, 1.0),
        (None, 1, 1, 0, 20, 0, 1.0),
    ]


@pytest.mark.parametrize("matching", [MatchParams(), MatchParams(max_bucket=0)])
def test_short_items_match_in_full_and_allow_one_substitution_from_seven_words(
    spark, matching
):
    items = [(20, changed(BENCHMARK_TOKENS))]
    docs = []
    expected = []
    for length in range(1, 13):
        item_tokens = [f"i{length}w{i}" for i in range(length)]
        items.append((length, changed(item_tokens)))
        docs.append((-length, changed(item_tokens[:-1])))
        for positions in (
            combo for n in range(3) for combo in combinations(range(length), n)
        ):
            doc_id = len(docs)
            prefix_len, suffix_len = doc_id % 3, doc_id % 2
            docs.append(
                (
                    doc_id,
                    "so " * prefix_len
                    + changed(item_tokens, *positions)
                    + " on" * suffix_len,
                )
            )
            if len(positions) <= (length >= 7):
                expected.append(
                    (doc_id, length, prefix_len, 0, length, len(positions), 1.0)
                )
    input_dfs = documents(spark, docs), benchmark(spark, items)
    assert sorted(find_benchmark_overlaps(*input_dfs, matching).collect()) == expected
    clean_ids = {
        row.doc_id for row in drop_contaminated(*input_dfs, matching).collect()
    }
    assert clean_ids == dict(docs).keys() - {row[0] for row in expected}


def test_preserves_clean_rows_that_share_an_id_with_a_contaminated_row(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (None, changed(BENCHMARK_TOKENS)),
            (9004, changed(BENCHMARK_TOKENS)),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, changed(BENCHMARK_TOKENS)), (2, "")])
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        edge_case_rows()
    )


def test_reports_each_duplicate_item_once_for_a_heavily_duplicated_row(spark):
    items_df = benchmark(
        spark, [(item_id, changed(BENCHMARK_TOKENS)) for item_id in range(2000)]
    )
    overlaps = find_benchmark_overlaps(
        documents(spark, [(7, changed(BENCHMARK_TOKENS, 9))] * 2000), items_df
    ).collect()
    assert sorted(overlaps) == [
        (7, item_id, 0, 0, 20, 1, 1.0) for item_id in range(2000)
    ]


def test_phrase_shared_by_many_items_drops_only_documents_with_enough_overlap(spark):
    def pad_phrase(phrase: list[str], tag: str) -> str:
        return " ".join([f"{tag}a {tag}b {tag}c", *phrase, f"{tag}x {tag}y {tag}z"])

    items_df = benchmark(
        spark, [(n, pad_phrase(BENCHMARK_TOKENS[:11], f"item{n}")) for n in range(1000)]
    )
    docs_df = documents(
        spark,
        [
            (n, pad_phrase(BENCHMARK_TOKENS[: 9 + n % 3], f"doc{n}"))
            for n in range(3000)
        ],
    )
    clean_rows = drop_contaminated(docs_df, items_df).select("doc_id").collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        n for n in range(3000) if n % 3 < 2
    ]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, changed(BENCHMARK_TOKENS))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert (
        find_benchmark_overlaps(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(SettingError, match="would miss"):
        MatchParams(masks=["111111"])
