"""Detect benchmark passages in training documents, allowing for a few substituted words.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0
positions. The masks guarantee that at least one seed avoids all substitutions in a window, wherever
they fall. Benchmark and document seeds are joined, and the words around each hit are verified.

A size-capped Bloom filter drops most document seeds before the join. It has no false negatives; a
larger benchmark only increases the false positive rate.

A seed from a common phrase can occur in thousands of items. Hits on these hot seeds skip pairwise
comparison: the surrounding windows are rehashed with masks dense enough that only true matches join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    shiftright,
)

from tallybridge.errors import SettingError
from tallybridge.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    matrix_to_list_array,
    mix64,
)
from tallybridge.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_results,
    select_keyed_text,
    stored,
)
from tallybridge.llm.tasks import map_batches, map_texts
from tallybridge.llm.words import CharacterBatch
from tallybridge.operators.groups import aggregate, join_group_summary, with_columns
from tallybridge.sources.frames import materialize, spread

_BLOOM_SHIFTS = (36, 18, 0)
_BLOOM_BITS_PER_SEED = 256
_MAX_BLOOM_BITS = 2**27
_PAIR_COLUMNS = [
    "doc.doc_id",
    "doc.text_hash",
    "item.text_hash AS item_hash",
    "item.words AS item_words",
]

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchParams:
    """Matching parameters: an overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are case-insensitive runs of letters and digits. An item shorter than the window must match
    in full, with at most one substitution if it has at least ``min_inexact`` words and none otherwise.
    There is no minimum item length, so a single common word matches every document containing it.
    ``max_bucket`` caps the number of pairwise comparisons per hit; it does not affect the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1101111", "110010111")
    max_bucket: int = 128
    min_inexact: int = 7

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise SettingError(
                "a window has at most 31 words, and more than its substitutions"
            )
        if self.min_inexact < 2:
            raise SettingError(
                "an item needs at least two words for one to be substituted"
            )
        seed_positions = [
            {shift + position for position, flag in enumerate(mask) if flag == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                seed and seed.isdisjoint(substituted) for seed in seed_positions
            ):
                raise SettingError(
                    f"every mask would miss a window changed at {substituted}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, length: int) -> int:
        """Return the number of substitutions allowed in a window or shorter item of this length."""
        if length == self.window:
            return self.substitutions
        return min(self.substitutions, int(length >= self.min_inexact))

    def masks_for(self, length: int) -> Sequence[str]:
        """Return the seed masks for a full window, or for the start of a shorter item."""
        if length == self.window:
            return self.masks
        if not self.tolerated(length):
            return ["1" * length]
        # Each mask skips every third word, so one of the three skips the substitution.
        return [
            (pattern * length)[: self.min_inexact] for pattern in ("011", "101", "110")
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return one row per maximal overlap between a document and a benchmark item (``item_id``, ``text``).

    Each row has both ids, ``doc_start`` and ``item_start`` (0-based word offsets), ``n_words``,
    ``n_substituted`` and ``item_share``, the fraction of the item covered. Clean documents, including
    null and empty texts, produce no rows. Null ids stay null, and duplicate rows are reported once.
    """
    alignment_key = [*DOC_KEY, "item_hash", "item_words", "offset"]
    alignment_window = Window.partitionBy(*alignment_key).orderBy("item_start")
    start_delta = col("item_start") - lag("item_start").over(alignment_window)
    # Multiple seeds and duplicate rows produce the same window; distinct() deduplicates map-side first.
    windows = with_columns(
        _find_matching_windows(docs, benchmark, params).distinct(),
        new_words=least(start_delta, col("length")),
        opens=coalesce(start_delta > col("length"), lit(True)),
    )
    overlaps = aggregate(
        with_columns(windows, overlap=count_if("opens").over(alignment_window)),
        [*alignment_key, "overlap"],
        item_start="min(item_start)",
        n_words="int(sum(new_words))",
        n_substituted="int(sum(bit_count(shiftright(differences, length - new_words))))",
    )
    item_ids = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "xxhash64(text) AS item_hash"
    )
    return overlaps.join(item_ids.distinct(), "item_hash").selectExpr(
        "doc_id",
        "item_id",
        "item_start + offset AS doc_start",
        "item_start",
        "n_words",
        "n_substituted",
        "n_words / item_words AS item_share",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return the rows that do not overlap any benchmark item, unchanged."""
    windows = _find_matching_windows(docs, benchmark, params, one_suffices=True)
    return join_doc_results(
        docs, stored(windows.select(*DOC_KEY).distinct()), "left_anti"
    )


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    params: MatchParams,
    one_suffices: bool = False,
) -> DataFrame:
    """Return the verified windows around each seed hit, with substitutions in the ``differences`` bitmask.

    Items are deduplicated by text and identified by ``item_hash``. If ``one_suffices`` is set, a
    window that matches many items through a hot seed is not paired with all of them.
    """
    items = select_keyed_text(
        benchmark.select(lit(None).alias("doc_id"), "text").distinct()
    )
    seeds = _extract_seeds(
        items, params, range(1, params.window + 1), _accept_all_seeds, are_items=True
    )
    item_seeds = stored(with_columns(seeds, length=f"least(words, {params.window})"))
    lengths = [length for (length,) in item_seeds.select("length").distinct().collect()]
    hits = _extract_seeds(
        select_keyed_text(docs),
        params,
        lengths or [params.window],
        _build_bloom_filter(item_seeds),
    )
    bucket_sizes = aggregate(
        item_seeds, ["seed"], size="count(*)", lengths="collect_set(length)"
    )
    hot_seeds = stored(bucket_sizes.filter(col("size") > params.max_bucket))
    if hot_seeds.isEmpty():
        candidates = _verify_hits_pairwise(hits, item_seeds, params)
    else:
        hits = stored(hits)
        hot_candidates = _verify_hits_by_lookup(
            hits.join(
                hot_seeds.selectExpr("seed", "explode(lengths) AS length"), "seed"
            ),
            item_seeds.join(hot_seeds, "seed", "left_semi"),
            params,
            one_suffices,
        )
        other_candidates = _verify_hits_pairwise(
            hits, item_seeds.join(hot_seeds, "seed", "left_anti"), params
        )
        candidates = other_candidates.unionByName(hot_candidates)
    max_substitutions = lit(
        [params.tolerated(length) for length in range(params.window + 1)]
    )
    return candidates.filter(
        bit_count("differences") <= get(max_substitutions, "length")
    )


def _verify_hits_pairwise(
    hits: DataFrame, item_seeds: DataFrame, params: MatchParams
) -> DataFrame:
    """Compare the windows around each hit with those around every item occurrence of its seed."""
    max_lookback = params.reach
    joined = hits.alias("doc").join(item_seeds.alias("item"), "seed")
    compared = joined.selectExpr(
        *_PAIR_COLUMNS,
        "doc.at - item.at AS offset",
        "length",
        f"{_mismatch_bitmask_sql('around', max_lookback + params.window)} AS differing",
        "doc.words - doc.at AS doc_left",
        "item.at",
        f"least({max_lookback}, doc.at, item.at) AS furthest",
    )
    return (
        compared.selectExpr("*", "explode(sequence(0, furthest)) AS back")
        .filter("length - back <= least(doc_left, item_words - at)")
        .selectExpr(
            "* EXCEPT (differing, doc_left, at, furthest, back)",
            "at - back AS item_start",
            f"shiftright(differing, {max_lookback} - back) & (shiftleft(1L, length) - 1) AS differences",
        )
    )


def _verify_hits_by_lookup(
    hits: DataFrame, item_seeds: DataFrame, params: MatchParams, one_suffices: bool
) -> DataFrame:
    """Like ``_verify_hits_pairwise``, but cost scales only with the windows and their true matches."""
    doc_windows, item_windows = materialize(
        _extract_windows(hits, params), _extract_windows(item_seeds, params)
    )
    seed_index = stored(
        _build_full_mask_seeds(item_windows, params, _accept_all_seeds).toDF(
            "seed", "partner"
        )
    )
    probe_seeds = _build_full_mask_seeds(
        doc_windows, params, _build_bloom_filter(seed_index)
    )
    if one_suffices:
        seed_index = aggregate(seed_index, ["seed"], partner="min(partner)")
        item_windows = item_windows.dropDuplicates(["wording"])
    hash_pairs = (
        join_group_summary(probe_seeds, seed_index, ["seed"], "inner")
        .drop("seed")
        .distinct()
    )
    matched_windows = join_group_summary(doc_windows, hash_pairs, ["wording"], "inner")
    joined = matched_windows.alias("doc").join(
        item_windows.alias("item"), expr("partner = item.wording")
    )
    return joined.selectExpr(
        *_PAIR_COLUMNS,
        "doc.start - item.start AS offset",
        "size(item.passage) AS length",
        "item.start AS item_start",
        f"{_mismatch_bitmask_sql('passage', params.window)} AS differences",
    )


def _extract_windows(seeds: DataFrame, params: MatchParams) -> DataFrame:
    """Return each ``length``-word window around a seed as ``passage``, with its hash as ``wording``."""
    windows = (
        seeds.selectExpr(
            "*", f"explode(sequence(0, least({params.reach}, at))) AS back"
        )
        .filter("at - back + length <= words")
        .selectExpr(
            *DOC_KEY,
            "words",
            "at - back AS start",
            f"slice(around, {params.reach + 1} - back, length) AS passage",
        )
    )
    return with_columns(windows.distinct(), wording="xxhash64(passage)")


def _build_full_mask_seeds(
    windows: DataFrame, params: MatchParams, seed_filter: SeedFilter
) -> DataFrame:
    """Hash each distinct passage with every mask that skips exactly the allowed number of substitutions."""

    def hash_passages(batch: pa.RecordBatch) -> Iterator[list]:
        lengths = batch["passage"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            skip_sets = combinations(range(length), params.tolerated(length))
            masks = np.array(
                [[pos not in skipped for pos in range(length)] for skipped in skip_sets]
            )
            rows = batch.filter(lengths == length)
            words = (
                flatten_list_array(rows["passage"]).view(np.uint64).reshape(-1, length)
            )
            seeds = (
                (words @ (masks * _mask_multipliers("1" * length)).T)
                .view(np.int64)
                .ravel()
            )
            accepted = seed_filter(seeds)
            yield [seeds[accepted], rows["wording"].take(accepted // len(masks))]

    passages = spread(windows.select("wording", "passage").distinct(), "wording")
    return map_batches(passages, hash_passages, "seed long, wording long")


def _mismatch_bitmask_sql(words: str, width: int) -> str:
    """Build SQL for a bitmask of the positions where the ``doc`` and ``item`` arrays differ."""
    return " + ".join(
        f"IF(get(doc.{words}, {n}) <> get(item.{words}, {n}), {2**n}L, 0L)"
        for n in range(width)
    )


def _mask_multipliers(mask: str) -> np.ndarray:
    """Return an odd hash multiplier for each mask position. Multipliers are unique across masks."""
    return mix64(32 * int(f"1{mask}", 2) + np.arange(len(mask))) | 1


def _extract_seeds(
    texts: DataFrame,
    params: MatchParams,
    lengths: Sequence[int],
    seed_filter: SeedFilter,
    are_items: bool = False,
) -> DataFrame:
    """Return the seeds that pass the filter, with their position (``at``) and context hashes (``around``).

    Documents are hashed with the masks for all ``lengths``, items only with those for their own length.
    """
    lengths_by_mask: dict[str, list[int]] = {}
    for length in lengths:
        for mask in params.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    max_mask_width = max(map(len, lengths_by_mask))
    mask_multipliers = [_mask_multipliers(mask) for mask in lengths_by_mask]
    context_offsets = np.arange(-params.reach, params.window)

    def hash_texts(text_chunk: list[str], rows: pa.RecordBatch) -> list:
        words = CharacterBatch(text_chunk).words()
        offsets = sizes_to_offsets(words.per_text)
        n_words = len(words.hashes)
        padded = np.pad(words.hashes, (0, max_mask_width))
        seeds, positions = [], []
        for mask, multipliers in zip(lengths_by_mask, mask_multipliers):
            shifts = (shift for shift, flag in enumerate(mask) if flag == "1")
            hashes = sum(
                padded[shift : shift + n_words] * multipliers[shift] for shift in shifts
            ).view(np.int64)
            accepted = seed_filter(hashes)
            if are_items:
                item_idx = words.texts[accepted]
                match_length = np.minimum(words.per_text[item_idx], params.window)
                is_valid_start = (match_length == params.window) | (
                    accepted == offsets[item_idx]
                )
                accepted = accepted[
                    np.isin(match_length, lengths_by_mask[mask]) & is_valid_start
                ]
            positions.append(
                accepted[accepted + len(mask) <= offsets[words.texts[accepted] + 1]]
            )
            seeds.append(hashes[positions[-1]])
        word_idx = np.concatenate(positions)
        text_idx = words.texts[word_idx]
        return [
            *(rows[name].take(text_idx) for name in DOC_KEY),
            np.concatenate(seeds),
            word_idx - offsets[text_idx],
            words.per_text[text_idx],
            matrix_to_list_array(
                padded.view(np.int64).take(
                    word_idx[:, None] + context_offsets, mode="clip"
                )
            ),
        ]

    return map_texts(
        texts,
        hash_texts,
        f"{DOC_KEY_SCHEMA}, seed long, at int, words int, around array<long>",
    )


def _accept_all_seeds(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(item_seeds: DataFrame) -> SeedFilter:
    """Build a Bloom filter function that returns the indices of seeds that may be in ``item_seeds``."""
    n_bits = min(
        _BLOOM_BITS_PER_SEED << item_seeds.count().bit_length(), _MAX_BLOOM_BITS
    )
    bit_indices = array(
        *(shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _BLOOM_SHIFTS)
    )
    cells = item_seeds.select(explode(bit_indices).alias("bit")).selectExpr(
        "int(bit div 64) AS cell", "bit"
    )
    nonzero_cells = aggregate(
        cells, ["cell"], bits="bit_or(shiftleft(1L, int(bit % 64)))"
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        accepted = np.arange(len(seeds))
        for shift in _BLOOM_SHIFTS:
            bit = seeds[accepted] >> shift & (n_bits - 1)
            accepted = accepted[bitset[bit >> 6] >> (bit & 63) & 1 == 1]
        return accepted

    return filter_seeds
