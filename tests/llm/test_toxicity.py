"""Tests for the toxicity model's predictions on unseen documents and sentence-level attribution."""

import random

import pyarrow as pa
import pytest

from tallybridge.llm.queries import read_input, toxicity_scores
from tallybridge.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    random_sentence,
    table,
)

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ("xwarth", "quux", "yech")


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def random_toxic_sentence(rng: random.Random) -> str:
    return f"{random_sentence(rng, 4)[:-1]} {rng.choice(TOXIC_WORDS)} bé"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            f"{random_text(rng)} {random_toxic_sentence(rng)}! " * (doc_id % 5 == 0)
            + random_text(rng),
        )
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9004, 0),
        (9004, 0),
        (123456, 1),
        (1, 7),
    ]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows()),
        labels(spark, label_rows + edge_case_labels),
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(4)
    toxic_sentences = [random_toxic_sentence(rng) for _ in range(20)]
    texts = [
        f"{random_text(rng)} {sentence}. {random_text(rng)}"
        for sentence in toxic_sentences
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        (span,) = row.offending
        assert (
            texts[row.doc_id][span.start - 1 :][: span.length]
            == toxic_sentences[row.doc_id]
        )
        assert (row.predicted, row.n_sentences) == (1, 17)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_toxicity(
        documents(spark, [(1, "Quux! Fine.\nyech")]), model
    ).collect()
    first_score, second_score = (span.score for span in row.offending)
    assert 1 - row.score == pytest.approx(
        (1 - model.leak) * (1 - first_score) * (1 - second_score)
    )


def test_keeps_long_clean_text_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(
        spark,
        [*edge_case_rows(7000), (None, random_text(random.Random(5), 7000) + " Yech.")],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        edge_case_rows(7000)
    )


def test_score_equals_leak_probability_without_sentences(spark, model):
    scored = score_toxicity(
        documents(spark, [(1, None), (None, ""), (1, " ?! ")]), model
    ).collect()
    assert [row[1:] for row in scored] == [(pytest.approx(model.leak), 0, 0, [])] * 3


def test_drops_nothing_without_training_data(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert drop_toxic(documents(spark, [(1, "Quux.")]), untrained_model).count() == 1
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_leak_probability_equals_base_rate_without_features(spark):
    docs = documents(spark, [(doc_id, None) for doc_id in range(10)])
    baseline_model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 2)) for n in range(10)])
    )
    assert baseline_model.leak == pytest.approx(0.2, abs=0.001)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_heavily_duplicated_toxic_text_does_not_mask_other_toxic_words(spark, ending):
    rng = random.Random(6)
    # Synthetic toxic text. Each of its words and stems occurs 600,000 times across the duplicates.
    toxic_text = "Zzgrxxvk jjwqqxzp! " * 4000
    rows = [
        (n, f"{random_toxic_sentence(rng)}! " * (n % 15 == 0) + random_text(rng))
        for n in range(300)
    ]
    rows += [(n, toxic_text + ending.format(n)) for n in range(300, 450)]
    label_rows = [(n, int(n % 15 == 0 or n >= 300)) for n in range(450)]
    fitted_model = fit_toxicity_model(documents(spark, rows), labels(spark, label_rows))
    eval_texts = [
        *(f"{random_text(rng)} {word}." for word in TOXIC_WORDS),
        toxic_text,
        random_text(rng),
    ]
    scored = score_toxicity(
        documents(spark, enumerate(eval_texts)), fitted_model
    ).collect()
    assert [row.predicted for row in sorted(scored)] == [1, 1, 1, 1, 0]


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = read_input(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    metric_exprs = (
        f"sum(predicted * toxic) / sum({denominator})"
        for denominator in ("toxic", "predicted")
    )
    recall, precision = held_out_df.selectExpr(*metric_exprs).first()
    assert recall > 0.9 and precision > 0.9
