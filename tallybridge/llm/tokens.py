"""Per-document token counting with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tallybridge.errors import SettingError
from tallybridge.llm.tasks import chunk_by_bytes, decode_utf8, text_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern applied before BPE merges. Whitespace is matched at most 65,536
# characters at a time, since a run of a million overflows the tokenizer's stack.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a ``.tiktoken`` file (default: the multilingual one in ``TOKENIZER_DIR``)."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise SettingError(
                f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_VOCABULARY}"
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer from BPE ranks. Special tokens are encoded as ordinary text."""
    return tiktoken.Encoding(
        "corpus", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. Null or empty text has 0 tokens.

    The vocabulary file is read on the driver, so executors do not need a copy.
    """
    ranks = read_ranks(vocabulary_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_encoding(ranks).encode_to_numpy
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                counts = [
                    len(encode(text)) for text in decode_utf8(batch["text"][chunk])
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "n_tokens": counts}
                )

    texts = docs.select(docs["doc_id"].cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(count_partition_tokens, "doc_id long, n_tokens long")
