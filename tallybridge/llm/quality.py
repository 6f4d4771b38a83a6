"""Document quality scoring with gradient-boosted trees over document-level text features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybridge.llm.arrays import (
    combine_hashes,
    mark_run_starts,
    flatten_list_array,
    matrix_to_list_array,
)
from tallybridge.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from tallybridge.llm.documents import sample_labelled_docs
from tallybridge.llm.tasks import make_text_column
from tallybridge.llm.words import DIGIT, SPACE, SYMBOL, UPPER, CharacterBatch

THRESHOLD = 0.7

_HASH_BITS = 43


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 100_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a boosted tree model on at most ``max_examples`` labelled documents.

    Only features are collected to the driver, not the text. If there are no usable labels, the
    model scores every document 0.5.
    """
    features_col = make_text_column(
        lambda texts: matrix_to_list_array(_build_feature_matrix(texts)),
        "array<double>",
    )
    examples = sample_labelled_docs(docs, labels, label_col, max_examples)
    table = (
        examples.select("doc_id", "label", features_col.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_list_array(table["row"]).reshape(
        len(table), len(compute_text_features([""]))
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), boosting_params)


def score_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 for good quality) per input row.

    Null text is scored as an empty string. IDs may be null or duplicated. No shuffle is required.
    """
    score = make_text_column(
        lambda texts: model.probabilities(_build_feature_matrix(texts)), "double"
    )
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def compute_text_features(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute language-agnostic length, composition and repetition features for each text.

    Ratios with a zero denominator are 0.
    """
    characters = CharacterBatch(texts)
    return (
        _character_features(characters)
        | _word_features(characters)
        | _line_features(characters)
    )


def _build_feature_matrix(texts: list[str]) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def _character_features(characters: CharacterBatch) -> dict[str, np.ndarray]:
    text_lengths = np.diff(characters.offsets) - 1

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        mask[characters.offsets[1:] - 1] = False
        counts = np.add.reduceat(mask, characters.offsets[:-1], dtype=np.int32)
        return counts / np.maximum(text_lengths, 1)

    is_terminator = characters.among(".?。")
    is_separator = characters.among(",;:，")
    return {
        "characters": text_lengths,
        "spaces": char_ratio(characters.kinds == SPACE),
        "digits": char_ratio(characters.kinds == DIGIT),
        "capitals": char_ratio(characters.kinds == UPPER),
        "stops": char_ratio(is_terminator),
        "pauses": char_ratio(is_separator),
        "other_symbols": char_ratio(
            (characters.kinds == SYMBOL) & ~is_terminator & ~is_separator
        ),
    }


def _word_features(characters: CharacterBatch) -> dict[str, np.ndarray]:
    words = characters.words()
    word_counts = np.maximum(words.per_text, 1)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(word_counts)) / word_counts

    lengths = words.ends - words.starts
    bigram_ends = np.flatnonzero(~mark_run_starts(words.texts))
    left_hashes = words.hashes[bigram_ends - 1]
    right_hashes = words.hashes[bigram_ends]
    term_text_indices, term_counts = _count_hashes_per_text(words.texts, words.hashes)
    max_term_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    return {
        "words": words.per_text,
        "word_length": mean_per_word(words.texts, lengths),
        "short_words": mean_per_word(words.texts[lengths <= 3]),
        "long_words": mean_per_word(words.texts[lengths >= 15]),
        "distinct_words": mean_per_word(term_text_indices),
        "commonest_word": max_term_counts / word_counts,
        "word_entropy": mean_per_word(
            term_text_indices,
            term_counts * np.log(word_counts[term_text_indices] / term_counts),
        ),
        "echoed_words": mean_per_word(
            words.texts[bigram_ends[left_hashes == right_hashes]]
        ),
        "distinct_pairs": mean_per_word(
            _count_hashes_per_text(
                words.texts[bigram_ends], combine_hashes(left_hashes, right_hashes)
            )[0]
        ),
    }


def _line_features(characters: CharacterBatch) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(characters.among("\n"))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_text_indices = characters.text_at(starts)
    line_counts = np.bincount(line_text_indices, minlength=len(characters.offsets) - 1)

    def mean_per_line(text_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, weights, len(line_counts)) / np.maximum(
            line_counts, 1
        )

    hash_text_indices, hash_counts = _count_hashes_per_text(
        line_text_indices, characters.hashes(starts, ends)
    )
    return {
        "lines": line_counts,
        "line_length": mean_per_line(line_text_indices, ends - starts),
        "short_lines": mean_per_line(line_text_indices, ends - starts < 30),
        "punctuated_lines": mean_per_line(
            line_text_indices, characters.kinds[ends - 1] == SYMBOL
        ),
        "repeated_lines": mean_per_line(hash_text_indices, hash_counts - 1),
    }


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    packed_keys, counts = np.unique(
        text_indices << _HASH_BITS | truncated_hashes, return_counts=True
    )
    return packed_keys >> _HASH_BITS, counts
