"""Build training-ready token sequences from the layout computed by ``packing``."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybridge.llm.arrays import to_list_array, enumerate_lists
from tallybridge.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    collapse_duplicates,
    expand_duplicates,
    stored,
)
from tallybridge.llm.packing import SEQUENCE_COSTS, max_sequence_length, pack_sequences
from tallybridge.llm.tasks import arrow_schema, chunk_by_bytes, decode_utf8, text_bytes
from tallybridge.llm.tokens import build_encoding, read_ranks
from tallybridge.operators.groups import aggregate, join_group_summary

_PIECE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, copies long, n_tokens long, piece int, tokens array<int>"
)


def build_token_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Return ``sequence_id``, ``sequence_length`` and unpadded ``tokens`` for each packed sequence.

    Three parallel arrays describe the document pieces in a sequence: ``positions`` (offsets in the
    sequence, where attention should reset), ``doc_ids``, and ``token_starts`` (offsets in the
    source documents). Null or empty texts contribute no tokens. IDs may be null or duplicated.
    Duplicate rows are tokenised once but packed once per occurrence.
    """
    distinct_docs = collapse_duplicates(select_keyed_text(docs))
    pieces = stored(
        _tokenize_into_pieces(
            distinct_docs, max_sequence_length(costs), read_ranks(vocabulary)
        )
    )
    token_counts = expand_duplicates(
        pieces.filter("piece = 0").select(*DOC_KEY, "n_tokens", "copies")
    )
    piece_tokens = pieces.select(*DOC_KEY, "piece", "tokens")
    packed_pieces = join_group_summary(
        pack_sequences(token_counts, costs, DOC_KEY),
        piece_tokens,
        [*DOC_KEY, "piece"],
        "inner",
    )
    sorted_pieces_sql = (
        "sort_array(collect_list(struct(position, doc_id, token_start, tokens)))"
    )
    return aggregate(
        packed_pieces, ["sequence_id", "sequence_length"], held=sorted_pieces_sql
    ).selectExpr(
        "sequence_id",
        "sequence_length",
        "flatten(held.tokens) AS tokens",
        "held.position AS positions",
        "held.doc_id AS doc_ids",
        "held.token_start AS token_starts",
    )


def _tokenize_into_pieces(
    texts: DataFrame, max_length: int, ranks: dict[bytes, int]
) -> DataFrame:
    """Tokenise each text and split its ``tokens`` into pieces of at most ``max_length``.

    ``n_tokens`` is the token count of the whole text, not of the piece.
    """
    output_schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoding(ranks).encode_to_numpy
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_by_bytes(batch["text"])
        ):
            tokens = list(map(encode, decode_utf8(rows["text"])))
            token_counts = np.array(list(map(len, tokens)))
            text_indices, piece_indices = enumerate_lists(
                -(-token_counts // max_length)
            )
            piece_sizes = np.minimum(
                token_counts[text_indices] - piece_indices * max_length, max_length
            )
            doc_columns = (
                rows[name].take(text_indices) for name in (*DOC_KEY, "copies")
            )
            piece_tokens = to_list_array(np.concatenate(tokens), piece_sizes)
            yield pa.record_batch(
                [*doc_columns, token_counts[text_indices], piece_indices, piece_tokens],
                schema=output_schema,
            )

    return texts.withColumn("text", text_bytes()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )
