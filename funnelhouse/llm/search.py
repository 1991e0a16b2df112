"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. A shard's vectors are split into *blocks* of consecutive
ids. Each block stores its vectors as a forward index, along with each term's maximum and minimum.
The minimum gives the upper bound for a negative query weight. A query scans blocks in descending
order of upper bound, and stops once the bound is below its k-th score. The queries in a batch run
in lockstep, so one read of a block's forward index serves all that need it in that step.

Each (query batch, shard) pair is handled by one task, so neither input has to fit on one machine.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.batches import find_run_starts
from funnelhouse.llm.runtime import store
from funnelhouse.scratch import Scratch

_LONG = np.iinfo(np.int64)
# A double represents every integer up to this limit, so sums of products below it are exact.
_MAX_EXACT_DOUBLE_INT = 1 << 53
# Limit on the number of scores computed per step, across all queries.
_MAX_SCORES_PER_STEP = 1 << 21
_RANGES_PER_BUCKET = 64


def quantize_vector(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad integer lists into equal-width matrices whose dtype keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(row_lengths.max()) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    max_magnitudes = (
        max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices
    )
    bound = width * math.prod(max_magnitudes)
    dtype = (
        np.float64
        if bound < _MAX_EXACT_DOUBLE_INT
        else np.int64 if bound < _LONG.max else object
    )
    return [matrix.astype(dtype, copy=False) for matrix in matrices]


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(-_LONG.max, _LONG.max)
    return scores.astype(np.int64, copy=False)


class _TopKResults:
    """Running top-k vector indices and scores per query, best first. Index -1 is an empty slot."""

    def __init__(self, query_count: int, k: int):
        self.places = np.full((query_count, k), -1)
        self.scores = np.full((query_count, k), _LONG.min)

    def would_admit(
        self, query_indices: np.ndarray, vec_indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates that beat their query's k-th result, by score then index."""
        kth_index = self.places[query_indices, -1:]
        kth_score = self.scores[query_indices, -1:]
        return (scores > kth_score) | (
            (scores == kth_score) & (vec_indices < kth_index)
        )

    def admit(
        self, query_indices: np.ndarray, vec_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.places.shape[1]
        changed = np.unique(query_indices)
        query_indices = np.append(np.repeat(changed, k), query_indices)
        vec_indices = np.append(self.places[changed], vec_indices)
        scores = np.append(self.scores[changed], scores)
        order = np.lexsort((vec_indices, ~scores, query_indices))
        best = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.places[changed], self.scores[changed] = vec_indices[best], scores[best]


def _score_query_blocks(
    queries: np.ndarray,
    blocks: np.ndarray,
    query_indices: np.ndarray,
    block_indices: np.ndarray,
) -> np.ndarray:
    """Return one row of scores per (query, block) pair. The pairs must be sorted by block."""
    scores = np.empty((len(block_indices), blocks.shape[1]), queries.dtype)
    for start, stop in pairwise(
        [*find_run_starts(block_indices).tolist(), len(block_indices)]
    ):
        scores[start:stop] = (
            queries.take(query_indices[start:stop], axis=0)
            @ blocks[block_indices[start]].T
        )
    return _as_long(scores)


def search_blocks(
    queries: np.ndarray,
    vectors: np.ndarray,
    excluded_ranges: np.ndarray,
    k: int,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top-k vector indices and scores, and the total number of blocks scored.

    Ties go to the lower index, and indices are padded with -1 if there are fewer than `k` results.
    Each row of `excluded_ranges` is the [start, stop) range of indices to exclude for that query.
    """
    padded = np.pad(vectors, ((0, -len(vectors) % block_size), (0, 0)), "edge")
    blocks = padded.reshape(len(padded) // block_size, block_size, vectors.shape[1])
    pos_weights = np.maximum(queries, 0)
    neg_weights = np.minimum(queries, 0)
    bounds = _as_long(
        pos_weights @ blocks.max(axis=1).T + neg_weights @ blocks.min(axis=1).T
    )
    order = np.argsort(-bounds, axis=1, kind="stable")

    results = _TopKResults(len(queries), k)
    active = np.arange(len(queries))
    offset = 0
    num_scored = 0
    while offset < len(blocks):
        # A block whose bound equals the k-th score may still hold a vector that wins the tie-break.
        active = active[
            bounds[active, order[active, offset]] >= results.scores[active, -1]
        ]
        if not len(active):
            break
        # Start with small steps, since the k-th score rises fastest early on.
        stride = max(
            min(offset // 2, _MAX_SCORES_PER_STEP // (len(active) * block_size)), 1
        )
        next_blocks = order[active, offset : offset + stride]
        should_score = results.would_admit(
            active, next_blocks * block_size, bounds[active[:, None], next_blocks]
        )
        pair_keys = np.sort(
            (next_blocks * len(queries) + active[:, None])[should_score]
        )
        block_indices, query_indices = np.divmod(pair_keys, len(queries))
        offset = offset + stride
        num_scored = num_scored + len(pair_keys)

        scores = _score_query_blocks(queries, blocks, query_indices, block_indices)
        vec_indices = block_indices[:, None] * block_size + np.arange(block_size)
        hits = np.nonzero(results.would_admit(query_indices, vec_indices, scores))
        query_indices = query_indices[hits[0]]
        vec_indices = vec_indices[hits]
        scores = scores[hits]
        is_excluded = (excluded_ranges[query_indices, 0] <= vec_indices) & (
            vec_indices < excluded_ranges[query_indices, 1]
        )
        is_valid = ~is_excluded & (vec_indices < len(vectors))
        results.admit(query_indices[is_valid], vec_indices[is_valid], scores[is_valid])
    return results.places, results.scores, num_scored


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    if not len(batch) or not len(shard):
        empty = np.zeros(0, np.int64)
        return pa.table(dict.fromkeys(("query", "query_id", "vec_id", "score"), empty))
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = batch["vec_id"].to_numpy()
    excluded_ranges = np.transpose(
        [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")]
    )
    queries, vectors = _to_matrices(batch["vector"], shard["vector"])
    vec_indices, scores, _ = search_blocks(
        queries, vectors, excluded_ranges, k, block_size
    )
    rows, ranks = np.nonzero(vec_indices >= 0)
    return pa.table(
        {
            "query": batch["row"].take(rows),
            "query_id": query_ids[rows],
            "vec_id": vec_ids[vec_indices[rows, ranks]],
            "score": scores[rows, ranks],
        }
    )


def _assign_buckets(
    df: DataFrame, bucket_size: int, bucket_col: str, scratch: Scratch
) -> tuple[DataFrame, Column]:
    """Return the valid rows with a bucket id in `bucket_col`, and a column exploding to all ids."""
    valid_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>)"
    ).dropna()
    indexed_df = store(
        valid_df.withColumn("row", F.monotonically_increasing_id()), scratch
    )
    num_buckets = F.lit(indexed_df.count() // bucket_size + 1).cast("long")
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    # Keep adjacent rows in the same bucket, since blocks of similar vectors have tighter bounds.
    range_id = F.expr(f"row div {max(bucket_size // _RANGES_PER_BUCKET, 1)}")
    return (
        indexed_df.withColumn(bucket_col, F.pmod(F.xxhash64(range_id), num_buckets)),
        all_buckets,
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_size: int = 8,
    shard_rows: int = 16_384,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `vector`, an array of integers. A query never matches its own
    `vec_id`, and ties go to the smaller `vec_id`. Rows with a null id or vector are ignored; see
    `quantize_vector` for null components. Shorter vectors are zero-padded, and scores are clamped
    to the range of a long. Neither queries nor candidates are deduplicated. If either input is
    empty, so is the result. `block_size`, `shard_rows` and `batch_queries` do not affect results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    scratch = Scratch(queries.sparkSession)
    batched_df, all_batches = _assign_buckets(queries, batch_queries, "batch", scratch)
    sharded_df, all_shards = _assign_buckets(candidates, shard_rows, "shard", scratch)
    hits_df = (
        batched_df.withColumn("shard", all_shards)
        .groupBy("batch", "shard")
        .cogroup(sharded_df.withColumn("batch", all_batches).groupBy("batch", "shard"))
        .applyInArrow(
            lambda batch, shard: _search_shard(batch, shard, k, block_size),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
