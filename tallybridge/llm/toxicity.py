"""Document- and sentence-level toxicity detection, trained on document labels only.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any sentence
is. Its score is the noisy-OR ``1 - (1 - leak) * product(1 - sentence score)``. A sentence's score
is a logistic function of its summed feature weights, rescaled to zero when it has no features, so
length alone never makes a text toxic. The leak term covers labels that no sentence explains.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, log

from tallybridge.llm.arrays import to_list_array, mark_run_starts, flatten_list_array
from tallybridge.llm.documents import sample_labelled_docs, stored
from tallybridge.llm.tasks import (
    chunk_by_bytes,
    decode_utf8,
    map_batches,
    map_texts,
    text_bytes,
    make_text_column,
)
from tallybridge.llm.words import SPACE, CharacterBatch, WordBatch
from tallybridge.operators.groups import aggregate, with_columns

THRESHOLD = 0.3

# A feature (or cue) is the hash of a whole word, or of a prefix that its inflected forms share.
_STEM_LENGTHS = (3, 5, 7)
_FEATURE_HASH_BITS = 41
_PREFILTER_SIZE = 2**18
_BASELINE_LOGIT = -2.0
_TRAINING_STEPS = 300
_RESULT_TYPE = (
    "struct<score: double, n_sentences: int, "
    "offending: array<struct<start: int, length: int, score: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the probability that a text with none is toxic."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 20_000,
    sparsity: float = 1.5,
) -> ToxicityModel:
    """Fit a sentence-level model on at most ``max_examples`` labelled documents.

    Identical texts are deduplicated into one example with their mean label, so duplicates cannot
    dominate training. Spark ranks all words and stems by association with the label, and the top
    ``max_features`` are fitted jointly, regardless of frequency. The driver collects each distinct
    sentence's features and document IDs, which scale with the sample rather than the corpus.
    ``sparsity`` is the L1 penalty. Without toxic examples, every score is near zero.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_examples)
    examples = stored(
        aggregate(
            sample,
            ["text"],
            doc_id="min(doc_id)",
            toxic="avg(label)",
            marks="sum(label)",
        )
    )
    bags = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    targets = bags["toxic"].to_numpy()
    if (targets == 1).all() or not targets.any():
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), targets.sum() / (len(targets) + 1)
        )
    features = _select_candidate_features(examples, float(targets.mean()), max_features)
    sentences = _deduplicate_sentences(examples, features)
    weights, leak = _maximise_likelihood(
        targets,
        bag=np.searchsorted(
            bags["doc_id"].to_numpy(), flatten_list_array(sentences["holders"])
        ),
        held=pc.list_parent_indices(sentences["holders"]).to_numpy(),
        sentence=pc.list_parent_indices(sentences["cues"]).to_numpy(),
        cue=flatten_list_array(sentences["cues"]),
        n_cues=len(features),
        sparsity=sparsity,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_sentences`` and ``offending`` for each row.

    ``offending`` lists the sentences that reach the threshold individually, or the highest-scoring
    ones if only the whole document does. Their ``start`` (1-based) and ``length`` can be passed to
    SQL ``substring``. Null or empty text has no sentences and scores ``model.leak``. IDs may be
    null or duplicated.
    """
    result_col = make_text_column(
        lambda texts: _score_texts(texts, model, threshold), _RESULT_TYPE
    )
    return docs.select("doc_id", result_col.alias("found")).select(
        "doc_id",
        "found.score",
        (col("found.score") >= threshold).cast("int").alias("predicted"),
        "found.n_sentences",
        "found.offending",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and without a shuffle."""
    result_col = make_text_column(
        lambda texts: _score_texts(texts, model, threshold), _RESULT_TYPE
    )
    return docs.filter(result_col["score"] < threshold)


def _extract_word_features(
    characters: CharacterBatch, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes for all words and their stems."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(words.ends - words.starts >= length))
        starts = words.starts[word_indices[-1]]
        hashes.append(~characters.hashes(starts, starts + length))
    features = np.concatenate(hashes) >> np.uint64(64 - _FEATURE_HASH_BITS)
    return np.concatenate(word_indices), features.view(np.int64)


class _Sentences:
    """Sentence segmentation of a batch of texts.

    A sentence ends at a line break, a CJK terminator, or one of ``.!?`` followed by whitespace.
    """

    def __init__(self, texts: list[str]):
        self._characters = characters = CharacterBatch(texts)
        self._words = words = characters.words()
        is_terminator = characters.among("\n。！？")
        is_terminator[:-1] |= characters.among(".!?")[:-1] & (
            characters.kinds[1:] == SPACE
        )
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[0] = is_start[
            np.searchsorted(words.starts, np.flatnonzero(is_terminator))
        ] = True
        boundaries = np.flatnonzero(is_start)
        self._of_word = is_start[:-1].cumsum() - 1
        self.texts = words.texts[boundaries[:-1]]
        self.starts = words.starts[boundaries[:-1]] - characters.offsets[self.texts] + 1
        self.lengths = words.ends[boundaries[1:] - 1] - words.starts[boundaries[:-1]]

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches against sorted ``features``."""
        word_idx, hashes = _extract_word_features(self._characters, self._words)
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[features & (_PREFILTER_SIZE - 1)] = True
        candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
        feature_idx = np.minimum(
            np.searchsorted(features, hashes[candidates]), len(features) - 1
        )
        pairs = (self._of_word[word_idx[candidates]] * len(features) + feature_idx)[
            features[feature_idx] == hashes[candidates]
        ]
        return np.divmod(np.unique(pairs), max(len(features), 1))


def _select_candidate_features(
    examples: DataFrame, base_rate: float, max_features: int
) -> np.ndarray:
    """Select the features most strongly associated with toxic documents, ranked by a G-test."""
    texts = examples.withColumn("text", text_bytes())
    partial_counts = map_batches(
        texts,
        _aggregate_feature_counts,
        "cue long, docs long, toxic double, marks long",
    )
    totals = aggregate(
        partial_counts,
        ["cue"],
        docs="sum(docs)",
        toxic="sum(toxic)",
        marks="sum(marks)",
    )
    toxic_rate = col("toxic") / col("docs")
    clean_term = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    toxic_term = toxic_rate * log(toxic_rate / base_rate)
    scored = with_columns(totals, evidence=col("docs") * (toxic_term + clean_term))
    meets_min_odds_ratio = toxic_rate >= 2 * base_rate / (1 + base_rate)
    top_features = (
        scored.filter(meets_min_odds_ratio & expr("marks >= 2"))
        .orderBy(desc("evidence"), "cue")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(top_features["cue"].to_numpy())


def _deduplicate_sentences(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Deduplicate sentences by feature set, listing each occurrence's document ID in ``holders``.

    Near-duplicate documents share most sentences, so they add few rows. Row order is deterministic.
    """

    def extract_sentence_features(texts: list[str], rows: pa.RecordBatch) -> list:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.find(features)
        matched, sizes = np.unique(sentence_idx, return_counts=True)
        return [
            rows["doc_id"].take(sentences.texts[matched]),
            to_list_array(feature_idx.astype(np.int32), sizes),
        ]

    sentence_features = map_texts(
        examples, extract_sentence_features, "doc_id long, cues array<int>"
    )
    deduplicated = aggregate(
        sentence_features, ["cues"], holders="sort_array(collect_list(doc_id))"
    )
    return with_columns(deduplicated, order="xxhash64(cues)").toArrow().sort_by("order")


def _aggregate_feature_counts(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield each feature's example count and its sums of ``toxic`` and ``marks``, per chunk."""
    text_bits = 63 - _FEATURE_HASH_BITS
    for examples in (
        batch[row_slice] for row_slice in chunk_by_bytes(batch["text"], 2**text_bits)
    ):
        chunk_pairs = []
        for chunk in chunk_by_bytes(examples["text"]):
            characters = CharacterBatch(decode_utf8(examples["text"][chunk]))
            words = characters.words()
            word_idx, features = _extract_word_features(characters, words)
            chunk_pairs.append(
                features << text_bits | chunk.start + words.texts[word_idx]
            )
        pairs = np.sort(np.concatenate(chunk_pairs))
        pairs = pairs[mark_run_starts(pairs)]
        example_idx = pairs & (2**text_bits - 1)
        run_starts = np.flatnonzero(mark_run_starts(pairs >> text_bits))
        labels = (examples[name].to_numpy()[example_idx] for name in ("toxic", "marks"))
        sums = (np.add.reduceat(values, run_starts) for values in labels)
        yield [
            pairs[run_starts] >> text_bits,
            np.diff(run_starts, append=len(pairs)),
            *sums,
        ]


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Convert sentence weight sums to hazards, ``-log(1 - score)``, which add under noisy-OR."""
    return np.logaddexp(0, _BASELINE_LOGIT + weight_sums) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


def _maximise_likelihood(
    targets: np.ndarray,
    bag: np.ndarray,
    held: np.ndarray,
    sentence: np.ndarray,
    cue: np.ndarray,
    n_cues: int,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak by Rprop on the document-level log loss.

    ``bag`` and ``held`` are parallel arrays of (document, sentence) index pairs. ``sentence`` and
    ``cue`` are parallel arrays of (sentence, feature) index pairs.
    """
    params = np.append(np.zeros(n_cues), np.log(-np.log1p(-targets.mean())))
    lower_bounds = np.append(np.zeros(n_cues), -np.log(10 * len(targets)))
    step_sizes = np.full(n_cues + 1, 0.01)
    last_direction = np.zeros(n_cues + 1)
    for _ in range(_TRAINING_STEPS):
        weights = params[:-1]
        leak_hazard = np.exp(params[-1])
        weight_sums = np.bincount(sentence, weights[cue])
        hazard = leak_hazard + np.bincount(
            bag, _hazard(weight_sums)[held], len(targets)
        )
        bag_grad = targets * np.exp(-hazard) / np.expm1(-hazard) + (1 - targets)
        sentence_grad = np.bincount(held, bag_grad[bag]) / (
            1 + np.exp(-_BASELINE_LOGIT - weight_sums)
        )
        weight_grad = np.bincount(cue, sentence_grad[sentence], n_cues) + sparsity
        direction = np.sign(np.append(weight_grad, bag_grad.sum()))
        step_sizes = np.clip(
            step_sizes * np.where(direction == last_direction, 1.2, 0.5), 1e-5, 0.2
        )
        params = np.maximum(params - direction * step_sizes, lower_bounds)
        last_direction = direction
    return params[:-1], float(-np.expm1(-np.exp(params[-1])))


def _score_texts(
    texts: list[str], model: ToxicityModel, threshold: float
) -> pa.StructArray:
    sentences = _Sentences(texts)
    text_idx = sentences.texts
    sentence_idx, feature_idx = sentences.find(model.cues)
    hazards = _hazard(
        np.bincount(sentence_idx, model.weights[feature_idx], len(text_idx))
    )
    scores = 1 - (1 - model.leak) * np.exp(-np.bincount(text_idx, hazards, len(texts)))

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, sentence_scores)
    cutoffs = np.where(
        (scores >= threshold) & (max_scores > 0),
        np.minimum(max_scores, threshold),
        np.inf,
    )
    is_offending = sentence_scores >= cutoffs[text_idx]
    spans = pa.StructArray.from_arrays(
        [
            sentences.starts[is_offending],
            sentences.lengths[is_offending],
            sentence_scores[is_offending],
        ],
        ["start", "length", "score"],
    )
    offending = to_list_array(
        spans, np.bincount(text_idx[is_offending], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [scores, np.bincount(text_idx, minlength=len(texts)), offending],
        ["score", "n_sentences", "offending"],
    )
