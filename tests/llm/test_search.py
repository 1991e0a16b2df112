import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelhouse.cross_checks import sql_for
from funnelhouse.llm.queries import nearest_vectors
from funnelhouse.llm.search import quantize_vector, search_blocks, top_k
from tests.comparing import assert_matches_sql
from tests.llm.corpus import collect_tuples


def _brute_force_search(rows: list[tuple]) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results, max_int64 = Counter(), 2**63 - 1
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        scores = (
            (sum(map(int.__mul__, query, v)), i) for i, v in valid_rows if i != query_id
        )
        nearest = sorted(
            (-min(max(score, -max_int64), max_int64), i) for score, i in scores
        )[:10]
        results.update(
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(nearest, 1)
        )
    return results


def _search(spark, rows: list[tuple], **sizes) -> Counter:
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    vectors_df = embeddings_df.withColumn("vector", quantize_vector(F.col("embedding")))
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("row", "shard", "batch", "score"), F.lit("extra"))
    )
    result_df = top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, **sizes)
    return Counter(collect_tuples(result_df, "query_id", "rank", "vec_id", "score"))


@pytest.mark.parametrize(
    "sizes", [{}, {"block_size": 3, "shard_rows": 70, "batch_queries": 12}]
)
def test_top_k_matches_brute_force_with_ties_and_edge_cases(spark, sizes):
    rng = Random(0)
    rows = [
        (i, [rng.choice((-0.5, -0.0001, 0.0, 0.25)) for _ in range(4)])
        for i in range(300)
    ]
    rows += [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [1.0]),
    ]
    rows += [
        (440, []),
        (-10, [1.0] * 9),
        (450, [1e12, 1.0]),
        (451, [-1e12]),
        rows[20],
        rows[21],
    ]
    assert _search(spark, rows, **sizes) == _brute_force_search(rows)


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert _search(spark, [(0, [1.0]), (1, [-1.0])]) == {(0, 1, 1, -(1024**2)): 1}
    assert not _search(spark, [(0, [1.0])])
    assert not _search(spark, [])


def test_prunes_most_blocks_when_adjacent_vectors_are_similar():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-1000, 1000, (50, 16)), 80, axis=0)
    vectors = centroids + rng.integers(-30, 30, centroids.shape)
    queries = vectors[::100]
    excluded_ranges = np.zeros((40, 2), int)
    indices, _, blocks_scored = search_blocks(queries, vectors, excluded_ranges, 10, 8)
    assert np.array_equal(
        indices, np.argsort(-queries @ vectors.T, kind="stable")[:, :10]
    )
    assert blocks_scored < 0.05 * len(queries) * len(vectors) / 8


@pytest.mark.parametrize("seed", range(40))
def test_finds_top_k_outside_excluded_ranges_for_any_block_size(seed):
    rng = np.random.default_rng(seed)
    count, dim, k, block_size = rng.integers(1, (200, 6, 15, 20))
    vectors = rng.integers(-2, 3, (count, dim))
    queries = rng.integers(-2, 3, (9, dim))
    excluded_ranges = np.sort(rng.integers(0, count + 1, (len(queries), 2)))
    indices, _, _ = search_blocks(queries, vectors, excluded_ranges, k, block_size)
    for query, (start, stop), actual in zip(queries, excluded_ranges, indices):
        ranked = np.argsort(-vectors @ query, kind="stable")
        allowed = [index for index in ranked if not start <= index < stop]
        assert list(actual) == (allowed + [-1] * k)[:k]


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    result_df = top_k(vectors_df.where("vec_id = 0"), vectors_df).orderBy("rank")
    assert collect_tuples(result_df, "vec_id", "score") == [(2, 2**60 + 1), (1, 2**60)]


def test_prunes_most_blocks_when_vectors_are_identical():
    vectors = np.ones((8000, 4), int)
    indices, _, blocks_scored = search_blocks(
        vectors[:1], vectors, np.array([[0, 1]]), 10, 8
    )
    assert list(indices[0]) == list(range(1, 11)) and blocks_scored < 100


def test_nearest_vectors_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(
        nearest_vectors(spark, str(data_dir)), data_dir, sql_for("nearest_vectors")
    )
