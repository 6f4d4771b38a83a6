"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted only by their first ``depth`` bytes, called their window. Suffixes still tied at
that depth are exactly the duplicate windows. The sort starts at the most significant digit and
prunes a suffix as soon as it is the only one in its group:

1. The leading digit is the window's minimizer, or anchor (see ``suffixes``). Hundreds of adjacent
   suffixes share an anchor, so they are shuffled as a single row, a *segment* (or stretch). Text
   with no shared anchor is filtered out before any of its suffixes are shuffled.
2. Spark splits buckets that are too large for one task, using progressively longer parts of their
   windows as the key.
3. Each task finishes sorting its buckets by comparing the raw bytes, eight at a time.

Hashes are used only for bucketing. Window equality is always checked on the bytes.

A duplicate passage of many short words can be shorter than a window. To report these passages, the
same sort also runs on a second *encoding* of each text, in which every word is replaced by a
four-byte checksum. The ``reading`` column identifies the encoding.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import isqrt
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    size,
    when,
)

from tallybridge.errors import SettingError
from tallybridge.llm.arrays import (
    mark_run_starts,
    enumerate_lists,
    flatten_list_array,
    sizes_to_offsets,
    chunk_slices,
)
from tallybridge.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_results,
    select_keyed_text,
    stored,
)
from tallybridge.llm.suffixes import split_by_minimizer, merge_spans, find_tied_suffixes
from tallybridge.llm.tasks import (
    chunk_by_bytes,
    map_batches,
    map_group_batches,
    text_bytes,
)
from tallybridge.operators.groups import aggregate, join_group_summary, with_columns

MIN_MATCH_BYTES = 400
MIN_PASSAGE_WORDS = 51

_MAX_WINDOW_BYTES = 2**15
_WORD_BYTES = 4
_BYTES_PER_SORT = 2**19
_SEGMENT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, starts array<int>, bucket long, lead int, bytes binary, copies long, "
    "crowded boolean, reading string"
)
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, starts array<int>, skip int, length int"


class _TextEncoding(NamedTuple):
    """A fixed-width text encoding: the encode function, bytes per symbol and symbols per window."""

    spell: Callable[[bytes], bytes]
    width: int
    symbols: int

    @property
    def depth(self) -> int:
        return self.width * self.symbols


def dedup_substrings(
    docs: DataFrame,
    depth: int = MIN_MATCH_BYTES,
    max_bucket_size: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``depth`` bytes that occurs more than once.

    Duplicates are detected on the original input, within and across documents, and all occurrences
    are removed. Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` as
    0-based byte offsets, and the ``kept`` bytes, which may start or end mid-character. Null text is
    treated as empty. IDs may be null or duplicated, and a duplicate row counts as another
    occurrence of its text. ``max_bucket_size`` limits the number of segments that one task must
    sort together; it does not affect the result.

    If ``passage_words`` is set, a ``passages`` column is appended. It holds the maximal spans, as
    0-based word offsets, covered by duplicate sequences of that many words. These passages are
    only reported, not removed. Words are split on ASCII whitespace and compared by CRC-32.
    """
    if not 1 <= depth <= _MAX_WINDOW_BYTES:
        raise SettingError(f"the depth is from 1 to {_MAX_WINDOW_BYTES} bytes")
    encodings = {"spans": _TextEncoding(bytes, 1, depth)}
    if passage_words is not None:
        if not 1 <= passage_words <= _MAX_WINDOW_BYTES // _WORD_BYTES:
            raise SettingError(
                f"a passage has from 1 to {_MAX_WINDOW_BYTES // _WORD_BYTES} words"
            )
        encodings["passages"] = _TextEncoding(
            _word_checksums, _WORD_BYTES, passage_words
        )

    boundaries = stored(
        _cuts(_find_repeats(docs, encodings, max_bucket_size), encodings)
    )
    joined = join_doc_results(docs.select("doc_id", "text"), boundaries, "left").select(
        "doc.doc_id",
        text_bytes().alias("bytes"),
        *(coalesce(name, array()).alias(name) for name in encodings),
    )
    text_to_dedup = when(size("spans") > 0, col("bytes"))
    spans, *passages = map(_boundaries_to_spans, encodings)
    return joined.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        spans,
        coalesce(
            arrow_udf(_remove_spans, "binary")(text_to_dedup, "spans"), "bytes"
        ).alias("kept"),
        *passages,
    )


def _word_checksums(text: bytes) -> bytes:
    return np.fromiter(map(crc32, text.split()), f"<u{_WORD_BYTES}").tobytes()


def _boundaries_to_spans(cuts: str) -> Column:
    """Convert a column of alternating start and end offsets to an array of span structs."""
    spans_sql = f"""transform(filter({cuts}, (cut, n) -> n % 2 = 0),
        (cut, n) -> named_struct('start', cut, 'end', {cuts}[2 * n + 1]))"""
    return expr(spans_sql).alias(cuts)


def _find_repeats(
    docs: DataFrame, encodings: dict[str, _TextEncoding], max_bucket_size: int
) -> DataFrame:
    """Find the duplicate spans for each encoding. All encodings share the same scans of the text."""
    segments = stored(_find_candidate_segments(docs, encodings, max_bucket_size))
    span_dfs = []
    for name, encoding in encodings.items():
        encoding_segments = segments.filter(col("reading") == name).drop("reading")
        span_dfs.append(
            with_columns(
                _find_repeated_spans(
                    encoding_segments, encoding.depth, max_bucket_size
                ),
                reading=lit(name),
            )
        )
    return _union_all(span_dfs)


def _find_repeated_spans(
    stretches: DataFrame, depth: int, max_bucket_size: int
) -> DataFrame:
    """Return duplicate spans of ``length`` bytes, offset by ``skip`` bytes from each of ``starts``."""
    resolved_dfs, sortable_dfs = [], []
    for band_width in (isqrt(depth), 1, None):
        sortable_dfs.append(stretches.filter("NOT crowded"))
        if (skewed_segments := stretches.filter("crowded")).isEmpty():
            break
        duplicate_spans, distinct_segments = _deduplicate_segments(skewed_segments)
        resolved_dfs.append(duplicate_spans)
        if band_width:
            stretches = stored(
                _split_buckets(distinct_segments, depth, band_width, max_bucket_size)
            )
        else:
            sortable_dfs.append(distinct_segments)

    sort_fn = partial(_sort_buckets, depth=depth)
    spans = map_group_batches(_union_all(sortable_dfs), "bucket", sort_fn, _SPAN_SCHEMA)
    return _union_all([spans, *resolved_dfs])


def _find_candidate_segments(
    docs: DataFrame, encodings: dict[str, _TextEncoding], max_bucket_size: int
) -> DataFrame:
    """Return segments whose anchor is not unique. Identical segments within a text share one row."""

    def count_anchors(doc: dict) -> Iterator[tuple]:
        anchor_counts = Counter()
        for encoding in encodings.values():
            for (anchor, _, _), starts in _extract_segments(
                doc["text"], encoding
            ).items():
                anchor_counts[anchor] += min(len(starts), 2)
        return ((doc["text_hash"], *item) for item in anchor_counts.items())

    def emit_segments(doc: dict) -> Iterator[tuple]:
        shared = set(doc["shared"])
        skewed = set(doc["crowded"])
        for name, encoding in encodings.items():
            for (anchor, anchor_offset, data), starts in _extract_segments(
                doc["text"], encoding
            ).items():
                if anchor in shared:
                    key = doc["doc_id"], doc["text_hash"]
                    yield *key, starts, anchor, anchor_offset, data, len(
                        starts
                    ), anchor in skewed, name

    min_length = min(encoding.symbols for encoding in encodings.values())
    texts = (
        select_keyed_text(docs)
        .withColumn("text", text_bytes())
        .filter(length("text") >= min_length)
    )
    anchors = stored(
        _flat_map_texts(texts, count_anchors, "text_hash long, anchor long, uses int")
    )
    shared_anchors = aggregate(anchors, ["anchor"], size="sum(uses)").filter("size > 1")
    anchors_by_text = aggregate(
        join_group_summary(anchors, shared_anchors, ["anchor"], "inner"),
        ["text_hash"],
        shared="collect_set(anchor)",
        crowded=f"collect_set(IF(size > {max_bucket_size:d}, anchor, NULL))",
    )
    return _flat_map_texts(
        join_group_summary(texts, anchors_by_text, ["text_hash"], "inner"),
        emit_segments,
        _SEGMENT_SCHEMA,
    )


def _extract_segments(
    text: bytes, encoding: _TextEncoding
) -> dict[tuple[int, int, bytes], list[int]]:
    """Map each distinct segment, keyed by (anchor, anchor offset, bytes), to its start offsets."""
    starts_by_segment = defaultdict(list)
    encoded = encoding.spell(text)
    for runs in split_by_minimizer(encoded, encoding.depth):
        for anchor, anchor_offset, start, end in runs.tolist():
            starts_by_segment[anchor, anchor_offset, encoded[start:end]].append(start)
    return starts_by_segment


def _flat_map_texts(
    texts: DataFrame, func: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in chunk_by_bytes(batch["text"]):
            if rows := [row for doc in batch[chunk].to_pylist() for row in func(doc)]:
                yield list(zip(*rows))

    return map_batches(texts, process_batch, schema)


def _deduplicate_segments(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of fully duplicated segments, and one row per distinct segment."""
    dedup_keys = ["bucket", "lead", "bytes"]
    distinct_segments = stored(
        aggregate(
            stretches,
            dedup_keys,
            total="sum(copies)",
            place="min(struct(doc_id, text_hash, starts))",
        )
    )
    duplicates = join_group_summary(
        stretches,
        distinct_segments.filter("total > 1").select(*dedup_keys),
        dedup_keys,
        "inner",
    )
    return (
        duplicates.selectExpr(
            *DOC_KEY, "starts", "0 AS skip", "length(bytes) AS length"
        ),
        distinct_segments.selectExpr(
            "place.*", *dedup_keys, "total AS copies", "false AS crowded"
        ),
    )


def _split_buckets(
    stretches: DataFrame, depth: int, band_width: int, max_bucket_size: int
) -> DataFrame:
    """Run one distributed radix pass, rebucketing windows into bands by their anchor offset.

    Each band covers ``band_width`` offsets. Its windows overlap in all but ``band_width - 1``
    bytes, and that overlap is the radix digit.
    """
    min_anchor_offset = f"lead - length(bytes) + {depth}"
    bands = stretches.selectExpr(
        "*",
        f"explode(sequence(int(({min_anchor_offset}) div {band_width}), int(lead div {band_width}))) AS band",
    )
    bands = with_columns(
        bands,
        skip=f"greatest(lead - (band + 1) * {band_width} + 1, 0)",
        end=f"least(lead - band * {band_width} + {depth}, length(bytes))",
        digit=f"substring(bytes, lead - band * {band_width} + 1, {depth - band_width + 1})",
    )
    subsegments = bands.selectExpr(
        *DOC_KEY,
        "transform(starts, start -> start + skip) AS starts",
        "xxhash64(bucket, band, digit) AS bucket",
        "lead - skip AS lead",
        "substring(bytes, skip + 1, end - skip) AS bytes",
        "copies",
    )
    bucket_sizes = aggregate(subsegments, ["bucket"], size="count(*)").filter(
        "size > 1"
    )
    skew_flags = bucket_sizes.selectExpr(
        "bucket", f"size > {max_bucket_size:d} AS crowded"
    )
    return join_group_summary(subsegments, skew_flags, ["bucket"], "inner")


def _sort_buckets(stretches: pa.Table, depth: int) -> Iterator[list]:
    """Finish the sort locally, in chunks of complete buckets, and yield the duplicate spans."""
    bucket_starts = np.flatnonzero(mark_run_starts(stretches["bucket"].to_numpy()))
    bucket_bytes = np.add.reduceat(
        pc.binary_length(stretches["bytes"]).to_numpy(), bucket_starts
    )
    bounds = np.append(bucket_starts, len(stretches))
    for chunk in chunk_slices(bucket_bytes, _BYTES_PER_SORT):
        batch = (
            stretches[bounds[chunk.start] : bounds[chunk.stop]]
            .combine_chunks()
            .to_batches()[0]
        )
        row_indices, window_offsets, n_windows = _find_repeated_windows(batch, depth)
        yield [
            *(batch[name].take(row_indices) for name in (*DOC_KEY, "starts")),
            window_offsets,
            n_windows + depth - 1,
        ]


def _find_repeated_windows(batch: pa.RecordBatch, depth: int) -> tuple[np.ndarray, ...]:
    """Return the row index, first window offset and window count of each run of duplicate windows."""
    ids_by_key: dict[tuple, int] = {}
    segment_keys = zip(
        *(batch[name].to_pylist() for name in ("bucket", "lead", "bytes"))
    )
    row_segment_ids = np.array(
        [ids_by_key.setdefault(key, len(ids_by_key)) for key in segment_keys]
    )
    buckets, anchor_offsets, segments = zip(*ids_by_key)
    offsets = sizes_to_offsets([len(segment) + 1 for segment in segments])

    segment_ids, window_offsets = enumerate_lists(np.diff(offsets) - depth)
    starts = offsets[segment_ids] + window_offsets
    groups = (mark_run_starts(np.array(buckets)).cumsum() * depth + anchor_offsets)[
        segment_ids
    ] - window_offsets
    is_duplicate = np.zeros(offsets[-1], np.int8)
    is_duplicate[
        starts[
            np.bincount(row_segment_ids, batch["copies"].to_numpy())[segment_ids] > 1
        ]
    ] = 1
    is_duplicate[find_tied_suffixes(b"\0".join(segments), starts, groups, depth)] = 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=0)).reshape(-1, 2).T
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    row_indices, local_run_indices = enumerate_lists(
        np.diff(run_offsets)[row_segment_ids]
    )
    run_indices = run_offsets[row_segment_ids[row_indices]] + local_run_indices
    return (
        row_indices,
        run_starts[run_indices] - offsets[row_segment_ids[row_indices]],
        (run_ends - run_starts)[run_indices],
    )


def _cuts(spans: DataFrame, encodings: dict[str, _TextEncoding]) -> DataFrame:
    """Merge each document's spans into alternating start and end offsets, one column per encoding."""

    def merge_boundaries(doc_spans: pa.StructArray, symbol_width: int) -> np.ndarray:
        n_starts = doc_spans.field("starts").value_lengths().to_numpy()
        starts = flatten_list_array(doc_spans.field("starts")) + np.repeat(
            doc_spans.field("skip"), n_starts
        )
        boundaries = merge_spans(
            starts, starts + np.repeat(doc_spans.field("length"), n_starts)
        )
        # A match may partially cover a symbol at either end, so round inwards to whole symbols.
        boundaries[::2] += symbol_width - 1
        return boundaries // symbol_width

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        columns = [batch[name] for name in DOC_KEY]
        for name, encoding in encodings.items():
            columns.append(
                [
                    merge_boundaries(span_list.values, encoding.width)
                    for span_list in batch[name]
                ]
            )
        yield columns

    collect_spans_sql = (
        "collect_set(struct(starts, skip, length)) FILTER (WHERE reading = '{}')"
    )
    spans_by_doc = aggregate(
        spans, DOC_KEY, **{name: collect_spans_sql.format(name) for name in encodings}
    )
    boundary_schema = ", ".join(f"{name} array<int>" for name in encodings)
    return map_batches(
        spans_by_doc, process_batch, f"{DOC_KEY_SCHEMA}, {boundary_schema}"
    )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes | None, boundaries: list[int]) -> bytes | None:
        keep_bounds = [0, *boundaries, None]
        return text and b"".join(
            text[start:end] for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        )

    deduplicated = [
        remove_from_text(text.as_py(), boundaries.as_py())
        for text, boundaries in zip(texts, cuts)
    ]
    return pa.array(deduplicated, pa.binary())


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
