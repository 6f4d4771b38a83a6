"""Tests for Golay keys, SimHash edges and near-duplicate groups against brute-force comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallybridge.llm import components
from tallybridge.llm.components import connected_components
from tallybridge.llm.golay import nearest_codeword_indices
from tallybridge.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, table, words


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(edges) -> set[frozenset]:
    by_node = {}
    for a, b in edges:
        if by_node.setdefault(a, {a}) is not by_node.setdefault(b, {b}):
            by_node[a] |= by_node[b]
            by_node.update(dict.fromkeys(by_node[b], by_node[a]))
    return set(map(frozenset, by_node.values()))


def test_golay_returns_one_or_six_indices_covering_single_bit_flips():
    values = np.random.default_rng(1).integers(2**23, size=50_000)
    indices = nearest_codeword_indices(values)
    assert {len(set(row)) for row in indices.tolist()} == {1, 6}
    assert len(np.unique(indices)) == 4096
    for bit in range(23):
        assert (
            (nearest_codeword_indices(values ^ 1 << bit)[:, :1] == indices)
            .any(axis=1)
            .all()
        )


def test_golay_keys_match_all_pairs_within_hamming_distance_two(spark):
    rng = random.Random(1)
    flip_masks = [
        1 << first | 1 << second for first in range(64) for second in range(first + 1)
    ]
    pairs = [
        (fingerprint := rng.getrandbits(64), fingerprint ^ mask) for mask in flip_masks
    ]
    signed_pairs = np.array(pairs, np.uint64).view(np.int64)
    edges_df = build_fingerprint_edges(
        table(spark, zip(signed_pairs.ravel()), fingerprint=pa.int64())
    )
    assert set(map(frozenset, edges_df.collect())) == set(
        map(frozenset, signed_pairs.tolist())
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 4), (2, 10**6), (1, 4)])
def test_skewed_buckets_preserve_connected_components(spark, distance, max_bucket):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(600)
    }
    fingerprints = np.array(list(cluster), np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    edges = build_fingerprint_edges(fingerprints_df, distance, max_bucket).collect()
    assert reference_components(edges) == reference_components(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_resolves_path_and_star_graphs_with_few_edges_per_task(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 400})
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 400)
    nodes = random.Random(3).sample(range(-(10**6), 10**6), 1000)
    edges = [
        *zip(nodes[:600], nodes[1:601]),
        *((nodes[700], leaf) for leaf in nodes[701:]),
    ]
    edges_df = table(
        spark, [*edges, *edges[:5], (7, 7), (None, 1)], a=pa.int64(), b=pa.int64()
    )
    members = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        *edge_case_rows(),
        (-1, "One\tWORD"),
        (-2, "one\x0bword "),
        (-3, "É"),
        (-4, "é\xa0"),
    ]
    for base_words in (words(rng, 300) for _ in range(4)):
        for _ in range(25):
            base_words[rng.randrange(300)] = "changed"
            rows.append((len(rows), " ".join(base_words)))
    rows += [(1000 + i, rows[-1][1]) for i in range(60)]
    hashes = [reference_simhash(text) for _, text in rows]
    group_by_hash = {
        value: group
        for group in reference_components(brute_force_near_pairs(hashes * 2, 2))
        for value in group
    }
    doc_ids = [doc_id for doc_id, _ in rows]

    def get_min_doc_id(value: int) -> int | None:
        member_ids = (
            doc_id
            for doc_id, other in zip(doc_ids, hashes)
            if other in group_by_hash[value]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in zip(doc_ids, hashes)
    ]
    assert max(map(len, group_by_hash.values())) > 3
    assert sort_rows(
        group_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = edge_case_rows()
    docs = documents(spark, [*rows, (None, rows[6][1] + " "), (1, "a b"), (2, "A  B")])
    deduped_df = drop_near_duplicates(docs)
    expected = [*(rows[i] for i in (0, 3, 4, 6, 7, 9)), (1, "a b")]
    assert deduped_df.columns == docs.columns
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
