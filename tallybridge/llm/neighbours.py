"""Maximum inner product search using randomly rotated one-bit codes.

Each vector is centred, randomly rotated and quantised to one sign bit per dimension, plus two
scalars: one makes the inner product estimate unbiased, the other bounds its error (Gao and Long,
"RaBitQ", SIGMOD 2024). A query estimates inner products using popcounts, and computes exact scores
only for candidates whose upper bound reaches the current top-k threshold.

Queries and the index are joined block by block, so task memory is independent of the size of both.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, size, xxhash64

from tallybridge.errors import SettingError
from tallybridge.llm.arrays import flatten_list_array, matrix_to_list_array
from tallybridge.llm.documents import stored
from tallybridge.llm.tasks import arrow_schema, map_batches
from tallybridge.operators.groups import aggregate, top_k

_QUERY_BITS = 5
_INDEX_SCHEMA = (
    "vec_id long, vector array<double>, code array<long>, scale double, spread double"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Quantiser:
    """The centroid and rotation matrix shared by an index and its queries."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale factor and standard error for a unit query."""
        rotated = (vectors - self.centre) @ self.rotation
        dimensions = len(self.centre)
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        variances = np.maximum(dimensions * scales**2 - squared_norms, 0) / max(
            dimensions - 1, 1
        )
        return _pack_bits(rotated > 0), scales, np.sqrt(variances)

    def estimate(
        self,
        query: np.ndarray,
        codes: np.ndarray,
        scales: np.ndarray,
        std_devs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's estimated inner product with each encoded vector, and its standard error."""
        rotated = query @ self.rotation
        step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - rotated.min()) / step).astype(np.uint8)
        dequantised = rotated.min() + step * levels
        bit_planes = _pack_bits(
            levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
        )
        level_sums = sum(
            _popcount(codes & plane) << bit for bit, plane in enumerate(bit_planes)
        )
        sign_products = (
            2 * (step * level_sums + rotated.min() * _popcount(codes))
            - dequantised.sum()
        )
        std_errors = np.hypot(
            std_devs * np.linalg.norm(query),
            scales * np.linalg.norm(rotated - dequantised),
        )
        return self.centre @ query + scales * sign_products, std_errors


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors and their codes, materialized to shared storage."""

    rows: DataFrame
    quantiser: Quantiser


def build_index(
    embeddings: DataFrame, sample_size: int = 4096, seed: int = 0
) -> VectorIndex:
    """Index a table of ``vec_id`` and ``embedding``, estimating the centroid from ``sample_size`` vectors.

    A row is dropped, from both the index and queries, if its id is null or its vector is null, zero,
    contains a null or non-finite value, or differs from the most common dimensionality. For duplicate
    ids, the vector that sorts first is kept.
    """
    vectors = _filter_valid_vectors(embeddings)
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()["vector"]
    )
    lengths = sample.combine_chunks().value_lengths().to_numpy()
    dimensions = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample_matrix = flatten_list_array(sample.filter(lengths == dimensions)).reshape(
        -1, dimensions
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    quantiser = Quantiser(
        sample_matrix.sum(axis=0) / max(len(sample_matrix), 1), rotation
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        codes, *scalars = quantiser.encode(_to_matrix(batch["vector"]))
        yield [*batch.columns, matrix_to_list_array(codes.view(np.int64)), *scalars]

    encoded = map_batches(
        _deduplicate_vectors(vectors, dimensions), encode_batch, _INDEX_SCHEMA
    )
    return VectorIndex(stored(encoded), quantiser)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.0,
    block_values: int = 2**21,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, with ties broken by the smaller id. A
    query never matches its own id, and returns all other rows if there are fewer than ``k``. A vector
    is reranked if its estimate plus ``confidence`` standard errors could reach the top ``k``. Each
    block holds about ``block_values`` vector components.
    """
    if k < 1:
        raise SettingError("ask for at least one neighbour")
    quantiser = index.quantiser
    result_schema = arrow_schema(_RESULT_SCHEMA)
    dimensions = len(quantiser.centre)
    valid_queries = stored(
        _deduplicate_vectors(_filter_valid_vectors(queries), dimensions)
    )
    n_query_blocks, n_index_blocks = (
        df.count() * dimensions // block_values + 1
        for df in (valid_queries, index.rows)
    )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not query_block or not index_block:
            return result_schema.empty_table()
        results = _search_block(quantiser, query_block, index_block, k, confidence)
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=result_schema
        )

    tile_key = ["query_block", "index_block"]
    left = _replicate_across_blocks(
        valid_queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    right = _replicate_across_blocks(
        index.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    tiles = left.groupBy(*tile_key).cogroup(right.groupBy(*tile_key))
    candidates = tiles.applyInArrow(search_tile, _RESULT_SCHEMA)
    neighbours = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return neighbours.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _search_block(
    quantiser: Quantiser,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> Iterator[list]:
    """Yield each query's top ``k`` within one index block."""
    index_block = index_block.sort_by("vec_id")
    ids, scales, std_devs = (
        index_block[name].to_numpy() for name in ("vec_id", "scale", "spread")
    )
    vectors = _to_matrix(index_block["vector"])
    codes = _to_matrix(index_block["code"]).view(np.uint64)
    for query_id, query in zip(
        query_block["vec_id"].to_numpy(), _to_matrix(query_block["vector"])
    ):
        estimates, std_errors = quantiser.estimate(query, codes, scales, std_devs)
        upper_bounds = estimates + confidence * std_errors
        candidates = np.flatnonzero(ids != query_id)
        top_indices = candidates[:0]
        scores = np.zeros(0)
        batch_size = 16 * k
        while len(candidates):
            order = np.argpartition(
                -upper_bounds[candidates], min(batch_size, len(candidates) - 1)
            )
            reranked = candidates[order[:batch_size]]
            candidates = candidates[order[batch_size:]]
            top_indices = np.append(top_indices, reranked)
            scores = np.append(scores, (vectors[reranked] * query).sum(axis=1))
            keep = np.lexsort((top_indices, -scores))[:k]
            top_indices = top_indices[keep]
            scores = scores[keep]
            # The tolerance keeps exact ties that rounding could push just below the threshold.
            candidates = candidates[
                upper_bounds[candidates] >= scores[-1] - 1e-9 * abs(scores[-1])
            ]
            batch_size *= 2
        yield [np.full(len(top_indices), query_id), ids[top_indices], scores]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(size("vector") == dimensions)
    return aggregate(valid_vectors, ["vec_id"], vector="min(vector)")


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into one block, and replicate it for every block on the other side of the join."""
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    other_blocks = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return df.select("*", block.alias(block_col), other_blocks.alias(other_block_col))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(list_array).reshape(len(list_array), -1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(
        np.uint64
    )


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int32)
