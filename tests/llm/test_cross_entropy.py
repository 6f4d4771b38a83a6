"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tallybridge.llm.cross_entropy import SmoothingParams, cross_entropy_difference
from tallybridge.llm.queries import likeness_to_good_text, read_input
from tests.llm.corpus import documents, sort_rows, edge_case_rows


def extract_ngrams(text: str, order: int) -> list[tuple[str, ...]]:
    tokens = ["<s>"] * (order - 1) + text.lower().split() + ["</s>"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def model(
    texts: list[str], vocabulary: set[str], target_size: int, smoothing: SmoothingParams
):
    ngrams = [
        ngram for text in texts for ngram in extract_ngrams(text, smoothing.order)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in ngrams for start in range(smoothing.order)
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in ngrams for start in range(smoothing.order)
    )
    weight = target_size / len(ngrams)
    prior = smoothing.prior

    def probability(ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (weight * ngram_counts[ngram] + 1) / (target_size + len(vocabulary))
        lower_order_prob = probability(ngram[1:])
        return (weight * ngram_counts[ngram] + prior * lower_order_prob) / (
            weight * context_counts[ngram[:-1]] + prior
        )

    assert sum(
        probability((*ngrams[1][:-1], token)) for token in vocabulary
    ) == pytest.approx(1)
    return probability


@pytest.mark.parametrize(
    ("order", "sizes"), [(1, (100, 512)), (2, (2**20, 512)), (3, (40, 3))]
)
def test_losses_match_reference_models(spark, order, sizes):
    rng = random.Random(order)
    smoothing = SmoothingParams(order, prior=3.0)
    tokens = ["a", "A", "b", "c", "été", "42", "?!", "."]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 25))) for _ in range(30)]
    texts += ["only here", *["a b a b"] * 15]
    vocabulary = {ngram[0] for text in texts for ngram in extract_ngrams(text, 1)}
    docs_df = documents(spark, enumerate(texts))
    result = cross_entropy_difference(
        docs_df, expr("doc_id % 3 = 0"), smoothing, *sizes
    ).collect()
    assert sorted(row.doc_id for row in result) == list(range(len(texts)))
    for row in result:
        other_docs = {
            doc_id: text for doc_id, text in enumerate(texts) if doc_id != row.doc_id
        }
        target_texts = [text for doc_id, text in other_docs.items() if doc_id % 3 == 0]
        target_size, doc_ngrams = sum(
            len(extract_ngrams(text, 1)) for text in target_texts
        ), extract_ngrams(texts[row.doc_id], order)
        models = [
            model(corpus, vocabulary, target_size, smoothing)
            for corpus in (target_texts, other_docs.values())
        ]
        losses = [
            -sum(math.log2(prob_fn(ngram)) for ngram in doc_ngrams) / len(doc_ngrams)
            for prob_fn in models
        ]
        assert row[1:] == pytest.approx(
            (len(doc_ngrams), *losses, losses[0] - losses[1])
        )


def test_duplicate_rows_score_the_same_as_copies_with_unique_ids(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 12))) for _ in range(20)]
    rows = [
        *enumerate(texts),
        *[(20, "a b c")] * 50,
        *[(21, "e e d")] * 9,
        *[(23, None)] * 4,
    ]
    unique_id_rows = [(100 * i + doc_id, text) for i, (doc_id, text) in enumerate(rows)]

    def compute_scores(docs: list[tuple]) -> list[tuple]:
        is_target = expr("doc_id % 2 = 0")
        result = cross_entropy_difference(
            documents(spark, docs), is_target, block_tokens=60
        ).collect()
        return sorted((row.doc_id % 100, *row[1:]) for row in result)

    assert compute_scores(rows) == [
        pytest.approx(row) for row in compute_scores(unique_id_rows)
    ]


def test_edge_case_rows_get_finite_scores(spark):
    docs_df = documents(spark, edge_case_rows())
    result = cross_entropy_difference(docs_df, expr("doc_id > 9003")).collect()
    assert sort_rows(row[:1] for row in result) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert all(math.isfinite(row.score) for row in result)
    token_counts = {row.doc_id: row.n_tokens for row in result}
    assert [token_counts[doc_id] for doc_id in range(9000, 9004)] == [
        1,
        1,
        1,
        7000 * 20 + 1,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "alone")], [(1, "a b"), (2, "a c")]])
def test_scores_are_zero_without_target_documents(spark, rows):
    result = cross_entropy_difference(documents(spark, rows), lit(False)).collect()
    assert [row.score for row in result] == [0] * len(rows)


def test_low_quality_text_has_higher_cross_entropy_difference(spark, large_dir):
    labels_df = read_input(spark, large_dir, "labels")
    scored_pdf = (
        likeness_to_good_text(spark, large_dir).join(labels_df, "doc_id").toPandas()
    )
    low_quality, high_quality = (
        scored_pdf.score[scored_pdf.quality == label].to_numpy() for label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() > 0.85
