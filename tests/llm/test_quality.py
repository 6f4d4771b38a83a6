"""Tests for text features, boosted tree inference, and the quality model's held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallybridge.llm.boosting import BoostingParams, fit_boosted_trees
from tallybridge.llm.documents import sample_labelled_docs
from tallybridge.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_features,
)
from tallybridge.llm.queries import quality_scores, read_input, training_labels
from tests.llm.corpus import documents, sort_rows, edge_case_rows, table


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_text_features_match_hand_computed_values():
    features = compute_text_features(["", "Go go, 42!\n\ngo GO, 42!", "x"])
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        {
            "characters": 22,
            "spaces": 6 / 22,
            "digits": 4 / 22,
            "capitals": 3 / 22,
            "stops": 0,
            "pauses": 2 / 22,
            "other_symbols": 2 / 22,
            "words": 6,
            "word_length": 2,
            "short_words": 1,
            "long_words": 0,
            "distinct_words": 2 / 6,
            "commonest_word": 4 / 6,
            "word_entropy": (4 * math.log(6 / 4) + 2 * math.log(6 / 2)) / 6,
            "echoed_words": 2 / 6,
            "distinct_pairs": 3 / 6,
            "lines": 2,
            "line_length": 10,
            "short_lines": 1,
            "punctuated_lines": 1,
            "repeated_lines": 1 / 2,
        }
    )
    assert not any(values[0] for values in features.values())


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(1).random((3000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:2500], targets[:2500], BoostingParams(trees=120, depth=3)
    )
    scores = model.probabilities(features[2500:])
    assert ((scores > 0.5) == targets[2500:]).mean() > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    for row, score in zip(features[2500:2520], scores):
        logit = model.base_logit + sum(get_leaf_value(tree, row) for tree in range(120))
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_fits_and_scores_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    label_rows = [(9000, 0), (9001, 0), (9002, 0), (9003, 1), (9004, 1), (9005, 1)]
    label_rows += [(None, 1), (9003, None)]
    scored = score_quality(
        docs, fit_quality_model(docs, labels(spark, label_rows))
    ).collect()
    assert sort_rows(row[:1] for row in scored) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    predictions = {row.doc_id: row[1:] for row in scored}
    assert predictions[9000] == predictions[9001] and (
        predictions[9001][1],
        predictions[9003][1],
    ) == (0, 1)


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, [(1, "a")]), model).collect() == [(1, 0.5, 0)]
    assert score_quality(documents(spark, []), model).collect() == []


def test_sample_size_is_capped_with_duplicate_doc_ids(spark):
    docs = documents(spark, [(i % 20, str(i)) for i in range(100)])
    labels_df = labels(spark, [(i % 40, 1) for i in range(80)])
    assert sample_labelled_docs(docs, labels_df, "quality", 7).count() == 7


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_input(spark, medium_dir, "labels")
    scored = quality_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    train_ids = {row.doc_id for row in training_labels(spark, medium_dir).collect()}
    for row in scored:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        assert row.held_out == (row.doc_id not in train_ids)
    assert (
        np.mean([row.predicted == row.quality for row in scored if row.held_out]) > 0.95
    )
