"""Score documents by the cross-entropy difference between a target and a background n-gram model.

The target model is trained on the selected documents and the background model on all documents.
They share the same vocabulary, order and smoothing, and the background counts are scaled to the
target's size. A token's two losses therefore differ only because of the texts' content, and a
document's score is the mean difference (Moore and Lewis, ACL 2010). Scoring is leave-one-out: a
document's own n-grams are excluded from both models, so being in the target gives it no advantage.

Neither model is pruned or broadcast. Documents are hash-partitioned into blocks, and each block
sends its local n-gram counts and receives the corpus-wide counts (see ``shared_counts``). Duplicate
rows are collapsed into one row, weighted by the number of copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tallybridge.errors import SettingError
from tallybridge.llm import shared_counts
from tallybridge.llm.arrays import combine_hashes, unique_with_inverse, sizes_to_offsets
from tallybridge.llm.documents import collapse_duplicates, expand_duplicates
from tallybridge.llm.tasks import (
    arrow_schema,
    chunk_by_bytes,
    decode_utf8,
    map_batches,
    text_bytes,
)
from tallybridge.llm.words import CharacterBatch
from tallybridge.operators.groups import aggregate

# Marks the start of a text (BOS), and is appended as a token of its own at the end (EOS).
_BOUNDARY_TOKEN = np.uint64(1)

_SCORE_SCHEMA = "doc_id long, copies long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class SmoothingParams:
    """N-gram order and Dirichlet smoothing prior.

    An n-gram's probability is ``(count + prior * p_lower) / (history_count + prior)``, where
    ``p_lower`` is the probability under the next lower order. Unigrams use add-one smoothing.
    """

    order: int = 2
    prior: float = 200.0

    def __post_init__(self):
        if self.order < 1 or self.prior <= 0:
            raise SettingError("the order and the prior must be positive")


@dataclass(frozen=True)
class _CorpusSizes:
    vocabulary: int
    target: int
    background: int


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    smoothing: SmoothingParams = SmoothingParams(),
    block_tokens: int = 2**20,
    fan_in: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both mean losses in bits and ``score`` for each input row.

    The score is ``target_loss - background_loss``; lower means more similar to the rows where
    ``in_target`` is true. Tokens are case-insensitive words, runs of symbols, and an end-of-text
    token, which is the only token in a null or empty text. Every row is counted regardless of its
    id. With an empty target, both models are uniform and all scores are 0. ``block_tokens`` and
    ``fan_in`` control task size and do not affect the result.
    """
    corpus = _prepare_corpus(docs, in_target)
    totals = (
        _build_vocabulary(corpus)
        .selectExpr("count(*)", "sum(target)", "sum(background)")
        .first()
    )
    sizes = _CorpusSizes(*(total or 0 for total in totals))
    n_blocks = sizes.background // block_tokens + 1
    n_shards = shared_counts.initial_shard_count(n_blocks, fan_in)
    schema = arrow_schema(_SCORE_SCHEMA)

    def count_ngrams(texts: pa.Table) -> pa.Table:
        local_counts = _NgramBlock(texts, smoothing.order).counts()
        return shared_counts.build_count_requests(
            texts["block"][0].as_py(), *local_counts, n_shards
        )

    def score_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(texts, smoothing.order)
        losses = block.losses(
            shared_counts.unpack_count_responses(responses), sizes, smoothing.prior
        )
        return pa.table(
            [texts["doc_id"], texts["copies"], block.per_text, *losses], schema=schema
        )

    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = (
        collapse_duplicates(corpus)
        .withColumn("block", block_id)
        .repartition("block")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(count_ngrams, shared_counts.COUNT_REQUEST_SCHEMA)
    responses = shared_counts.aggregate_corpus_counts(
        requests, n_blocks, n_shards
    ).groupBy("sender")
    losses = expand_duplicates(
        blocks.cogroup(responses).applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return losses.selectExpr(
        "* EXCEPT (copy)", "target_loss - background_loss AS score"
    )


def _prepare_corpus(docs: DataFrame, in_target: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(in_target, lit(False)).alias("in_target"),
        text_bytes().alias("text"),
    )


def _build_vocabulary(corpus: DataFrame) -> DataFrame:
    """Return each distinct token with its target and background counts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in chunk_by_bytes(batch["text"], 2**23):
            tokens, n_tokens = _hash_tokens(batch["text"][chunk])
            in_target = np.repeat(batch["in_target"][chunk], n_tokens)
            vocab, counts = np.unique(tokens, return_counts=True)
            target_counts = np.diff(
                np.sort(tokens[in_target]).searchsorted(vocab), append=in_target.sum()
            )
            yield [vocab.view(np.int64), target_counts, counts]

    counts = map_batches(
        corpus, count_batch, "token long, target long, background long"
    )
    return aggregate(
        counts, ["token"], target="sum(target)", background="sum(background)"
    )


def _hash_tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    tokens, n_tokens = [], []
    for chunk in chunk_by_bytes(texts):
        words = CharacterBatch(decode_utf8(texts[chunk])).words(symbols=True)
        tokens.append(np.insert(words.hashes, words.per_text.cumsum(), _BOUNDARY_TOKEN))
        n_tokens.append(words.per_text + 1)
    return np.concatenate(tokens), np.concatenate(n_tokens)


class _NgramBlock:
    """A block's distinct n-grams, sorted by hash, with an index of those ending at each token."""

    def __init__(self, texts: pa.Table, order: int):
        tokens, self.per_text = _hash_tokens(texts["text"])
        self._firsts = sizes_to_offsets(self.per_text)[:-1]
        self._text = np.repeat(np.arange(len(texts)), self.per_text)
        self._in_target = texts["in_target"].to_numpy()[self._text]
        self._copies = texts["copies"].to_numpy()
        hashes = [tokens]
        for _ in range(1, order):
            histories = np.roll(hashes[-1], 1)
            histories[self._firsts] = len(hashes) + 1
            hashes.append(combine_hashes(histories, tokens))
        self._grams, inverse = unique_with_inverse(np.concatenate(hashes))
        self._gram_at = inverse.reshape(order, -1)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes and their target and background counts within this block."""
        occurrences = self._gram_at[:, self._in_target], self._gram_at
        counts = [
            np.bincount(ids.ravel(), minlength=len(self._grams)) for ids in occurrences
        ]
        duplicated = np.flatnonzero((self._copies > 1)[self._text])
        extra_copies = self._copies[self._text[duplicated]] - 1
        for ids in self._gram_at[:, duplicated]:
            np.add.at(counts[0], ids, extra_copies * self._in_target[duplicated])
            np.add.at(counts[1], ids, extra_copies)
        return self._grams, np.column_stack(counts)

    def losses(
        self, totals: np.ndarray, sizes: _CorpusSizes, prior: float
    ) -> Iterator[np.ndarray]:
        """Yield each text's mean leave-one-out loss under the target, then the background model."""
        doc_counts = [(ids, self._uses_in_own_text(ids)) for ids in self._gram_at]
        doc_size = self.per_text[self._text]
        target_size = sizes.target - doc_size * self._in_target
        scale = target_size / np.maximum(sizes.background - doc_size, 1)
        target, background = totals.reshape(-1, 2).T
        for model, in_model, weight in (
            (target, self._in_target, 1),
            (background, 1, scale),
        ):
            counts = [
                weight * (model[ids] - doc_count * in_model)
                for ids, doc_count in doc_counts
            ]
            probability = (counts[0] + 1) / (target_size + sizes.vocabulary)
            for lower_order, higher_order in zip(counts, counts[1:]):
                # Every text has one start and one end, so the BOS count equals the EOS count.
                history_counts = np.roll(lower_order, 1)
                history_counts[self._firsts] = counts[0][
                    self._firsts + self.per_text - 1
                ]
                probability = (higher_order + prior * probability) / (
                    history_counts + prior
                )
            yield -np.add.reduceat(np.log2(probability), self._firsts) / self.per_text

    def _uses_in_own_text(self, ngram_ids: np.ndarray) -> np.ndarray:
        _, pair_ids = unique_with_inverse(self._text * len(self._grams) + ngram_ids)
        return np.bincount(pair_ids)[pair_ids]
