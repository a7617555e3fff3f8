"""Approximate maximum inner product search using randomly rotated binary quantization.

Implements RaBitQ (Gao and Long, 2024). Each vector is mean-centred, randomly rotated and quantized
to its sign bits. These bits and two scalars give an unbiased estimate of any inner product, along
with an error bound. Only vectors whose upper bound reaches the current top scores are rescored
exactly.

Rows are skipped if `vec_id` is null, or if the vector is null, all zeros, or contains a null or
non-finite component. Shorter vectors are zero-padded. Columns other than `vec_id` and `embedding`
are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greentally.llm.arrays import top_k_per_row, concat_ranges
from greentally.llm.text import concat_text_bytes
from greentally.operators.batches import repartition_by_keys

# Per-task limits on the index components, query components and score estimates held in memory.
SHARD_VALUES = 2**22
QUERY_BLOCK_VALUES = 2**21
_ESTIMATES_PER_BATCH = 2**20

_CODES_SCHEMA = (
    "vec_id long, embedding array<double>, code binary, scale double, slack double"
)


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """Binary `codes` for `size` vectors, with the rotation used to encode them.

    For a query q and the signs s of a `code`, `scale` * dot(s, rotated q) estimates the inner
    product of q with (vector - `centre`), with a standard error of at most `slack` * |q|.
    """

    codes: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 0
) -> BinaryQuantizedIndex:
    """Quantize each valid vector to one bit per dimension, using at least `min_bits` bits."""
    vectors = _filter_valid_vectors(vectors)
    dim_stats = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"), F.count("*").alias("rows"))
        .collect()
    )
    size = max((row.rows for row in dim_stats), default=0)
    centre = np.array([row.total / size for row in sorted(dim_stats)])
    num_bits = -(-max(min_bits, len(centre)) // 64) * 64
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
    ).Q.T

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = (_to_matrix(batch["embedding"], len(centre)) - centre) @ rotation
            squared_norms = (rotated**2).sum(axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
            std_error = np.sqrt(
                np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
            )
            code = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
            names = [*batch.schema.names, "code", "scale", "slack"]
            yield pa.record_batch([*batch.columns, code, scale, std_error], names=names)

    return BinaryQuantizedIndex(
        vectors.mapInArrow(encode, _CODES_SCHEMA), size, centre, rotation
    )


def search(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    shard_values: int = SHARD_VALUES,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank`, `vec_id` and exact `score`.

    A vector is pruned only if its estimated score is more than `confidence` standard errors below
    the k-th best. Each query block is paired with each index shard in a task of bounded size, so
    nothing is broadcast.

    Results exclude the query's own `vec_id`, and ties are broken by the smaller id. Duplicate ids
    are merged, keeping the highest score. The result is empty if either input is empty.
    """
    rotation, centre = index.rotation, index.centre
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, -(-index.size * rotation.shape[1] // shard_values))
    num_blocks = max(1, -(-queries.count() * rotation.shape[1] // block_values))

    def group_by_tile(
        rows: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = rows.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_by_keys(replicated, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if shard.num_rows:
            scanner = _Shard(shard, centre, rotation)
            batches = block.to_batches(max(1, _ESTIMATES_PER_BATCH // shard.num_rows))
            results += [
                scanner.nearest(batch, k, confidence) for batch in batches if len(batch)
            ]
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(index.codes, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_tile(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class _Shard:
    """An in-memory index shard scanned by a single task."""

    def __init__(self, rows: pa.Table, centre: np.ndarray, rotation: np.ndarray):
        self.centre, self.rotation = centre, rotation
        self.ids, self.scale, self.slack = (
            rows[name].to_numpy() for name in ("vec_id", "scale", "slack")
        )
        self.vectors = _to_matrix(rows["embedding"].combine_chunks(), len(centre))
        bits = np.unpackbits(concat_text_bytes(rows["code"].combine_chunks())).reshape(
            len(rows), -1
        )
        self.signs = np.where(bits, np.float32(1), np.float32(-1))
        self.repeated_ids = len(self.ids) - len(np.unique(self.ids))

    def nearest(
        self, queries: pa.RecordBatch, k: int, confidence: float
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and exact scores covering each query's top `k` ids."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"], len(self.centre))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        rotated = (vectors / np.where(norms > 0, norms, 1)) @ self.rotation
        estimate = (rotated.astype(np.float32) @ self.signs.T) * self.scale
        upper_bound = (estimate + confidence * self.slack) * norms + (
            vectors @ self.centre
        )[:, None]

        # Fetch one extra candidate because the query may match its own row.
        fetch_k = min(k + 1 + self.repeated_ids, len(self.ids))
        shortlist = np.argpartition(upper_bound, -fetch_k, axis=1)[:, -fetch_k:]
        shortlist_scores = self._exact(
            vectors, np.repeat(np.arange(len(vectors)), fetch_k), shortlist.ravel()
        )
        threshold = shortlist_scores.reshape(-1, fetch_k).min(axis=1, keepdims=True)
        is_candidate = upper_bound >= threshold - 1e-12 * np.abs(threshold)
        np.put_along_axis(is_candidate, shortlist, True, axis=1)

        query_idx, row_idx = np.nonzero(is_candidate & (query_ids[:, None] != self.ids))
        scores = self._exact(vectors, query_idx, row_idx)
        top_idx = top_k_per_row(query_idx, scores, self.ids[row_idx], fetch_k)
        return (
            query_ids[query_idx[top_idx]],
            self.ids[row_idx[top_idx]],
            scores[top_idx],
        )

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product in a fixed summation order so identical vectors tie."""
        chunks = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * queries.shape[1] // _ESTIMATES_PER_BATCH + 1,
        )
        products = (
            queries[query_idx[chunk]] * self.vectors[row_idx[chunk]] for chunk in chunks
        )
        return np.concatenate([product.sum(axis=1) for product in products])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(embedding, lambda value: value != 0)
    valid = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert `vectors` to matrix rows, zero-padded or truncated to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    flat_indices = concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    return matrix[:, :width]
