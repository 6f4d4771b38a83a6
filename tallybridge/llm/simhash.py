"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, then
by the pigeonhole principle one segment is equal and the next (wrapping around) differs in at most
one bit. A bucket key combines one segment with a codeword index of the next. Each fingerprint is
indexed under its nearest codewords and probes all nearby ones. This finds every true match, while
an unrelated pair collides with a probability of about 1 in 2^29. Candidate pairs are then verified
by their exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, shiftleft

from tallybridge.errors import SettingError
from tallybridge.llm.components import connected_components
from tallybridge.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_results,
    select_keyed_text,
    stored,
)
from tallybridge.llm.golay import INDEX_BITS, WORD_BITS, nearest_codeword_indices
from tallybridge.llm.tasks import map_batches, text_bytes
from tallybridge.operators.groups import aggregate, join_group_summary

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, where edges link
    fingerprints within Hamming distance ``max_distance``. Null and blank texts have fingerprint
    zero and are linked like any other. Rows with a null ID are linked too, but ``component_id`` is
    null only if every ID in the component is null.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each ``group_near_duplicates`` group, unchanged.

    Ties on ID are broken by text hash. If rows match on both, an arbitrary one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    is_leader_sql = "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    doc_stats = aggregate(
        members, DOC_KEY, leads=f"bool_or({is_leader_sql})", rows="count(*)"
    )
    duplicate_keys = stored(doc_stats.filter("NOT leads OR rows > 1"))
    unique_docs = join_doc_results(docs, duplicate_keys, "left_anti")
    if (duplicate_leader_keys := duplicate_keys.filter("leads")).isEmpty():
        return unique_docs
    duplicate_leader_docs = join_doc_results(docs, duplicate_leader_keys, "left_semi")
    return unique_docs.union(duplicate_leader_docs.dropDuplicates(["doc_id", "text"]))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the document key and 64-bit SimHash ``fingerprint`` of each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    if shingle_words < 1:
        raise SettingError("a shingle has at least one word")

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield [batch["doc_id"], batch["text_hash"], fingerprints]

    texts = select_keyed_text(docs).withColumn("text", text_bytes())
    return map_batches(texts, process_batch, f"{DOC_KEY_SCHEMA}, fingerprint long")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    Buckets with more than ``max_bucket_size`` indexed fingerprints skip pairwise comparison.
    Fingerprints that probe these skewed buckets are linked through their midpoints instead, which
    preserves connectivity.
    """
    if not 0 <= max_distance <= 2:
        raise SettingError("three segments guarantee distances from 0 to 2 bits")
    schema = "key long, fingerprint long"
    index_entries = map_batches(
        distinct_fingerprints, partial(_generate_bucket_keys, indices=1), schema
    ).toDF("key", "other")
    probes = map_batches(
        distinct_fingerprints, partial(_generate_bucket_keys, indices=6), schema
    )

    bucket_sizes = aggregate(index_entries, ["key"], size="count(*)")
    skewed_keys = stored(
        bucket_sizes.filter(col("size") > max_bucket_size).select("key")
    )
    buckets = index_entries.join(skewed_keys, "key", "left_anti").unionByName(
        skewed_keys, allowMissingColumns=True
    )
    match_predicate = (
        f"other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance:d}"
    )
    matches = stored(
        probes.join(buckets, "key")
        .filter(f"other IS NULL OR {match_predicate}")
        .drop("key")
    )

    skewed_fingerprints = (
        matches.filter("other IS NULL").select("fingerprint").distinct()
    )
    verified_edges = matches.filter("other IS NOT NULL").toDF("a", "b")
    return verified_edges.union(
        _build_midpoint_edges(skewed_fingerprints, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return the ``compute_fingerprints`` rows with the document key of each group's ``leader``.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    min_doc_key_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
    distinct_fingerprints = stored(
        aggregate(fingerprints, ["fingerprint"], first=min_doc_key_sql)
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = stored(distinct_fingerprints.join(components, "fingerprint"))
    leaders = join_group_summary(
        members, aggregate(members, ["component"], leader="min(first)"), ["component"]
    )
    by_fingerprint = distinct_fingerprints.join(
        leaders.select("fingerprint", "leader"), "fingerprint", "left"
    )
    resolved_leaders = by_fingerprint.selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return join_group_summary(fingerprints, resolved_leaders, ["fingerprint"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _generate_bucket_keys(batch: pa.RecordBatch, indices: int) -> Iterator[list]:
    """Yield each fingerprint's bucket keys, using the first ``indices`` nearby codewords per segment."""
    fingerprints = batch["fingerprint"].to_numpy()
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in _SEGMENTS]
    for segment_index, fuzzy_segment in enumerate(segments):
        codeword_indices = nearest_codeword_indices(fuzzy_segment)[:, :indices]
        rows, columns = np.nonzero(
            (codeword_indices != codeword_indices[:, :1]) | (np.arange(indices) == 0)
        )
        exact_prefix = segment_index << WORD_BITS | segments[segment_index - 1][rows]
        yield [
            exact_prefix << INDEX_BITS | codeword_indices[rows, columns],
            fingerprints[rows],
        ]


def _build_midpoint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Link near-duplicate fingerprints in linear time, however densely they are clustered.

    Any two fingerprints within ``max_distance`` have a midpoint in Hamming space. Fingerprints that
    join on the same midpoint are within ``max_distance`` of each other, so linking each to the
    smallest of them is enough.
    """

    def expand_neighbours(radius: int) -> DataFrame:
        flip_masks = [
            lit(0),
            *(shiftleft(lit(1).cast("long"), bit) for bit in range(64 * radius)),
        ]
        exploded = distinct_fingerprints.select(
            "fingerprint", explode(array(*flip_masks)).alias("flip")
        )
        return exploded.selectExpr("fingerprint ^ flip AS midpoint", "fingerprint")

    min_by_midpoint = aggregate(
        expand_neighbours(max_distance // 2), ["midpoint"], b="min(fingerprint)"
    )
    matches = expand_neighbours(max_distance - max_distance // 2).join(
        min_by_midpoint, "midpoint"
    )
    return matches.selectExpr("fingerprint AS a", "b").filter("a <> b")
