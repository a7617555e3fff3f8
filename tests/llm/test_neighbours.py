import numpy as np
import pytest

from greentally.llm import jobs
from greentally.llm.neighbours import build_index, search
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def recall(results, matrix, query_ids, k):
    hits = 0
    for query_id in query_ids:
        exact_scores = matrix @ matrix[query_id]
        exact_scores[query_id] = -np.inf
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(jobs.read_corpus_table(spark, sample_dir, "embeddings").collect())
    results = jobs.nearest_embeddings(spark, sample_dir).collect()
    matrix = np.array([row.embedding for row in rows])
    assert recall(results, matrix, range(0, len(rows), 20), 20) >= 0.99


def test_recall_across_tiles_with_varying_norms_and_nonzero_mean(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1)) + 3
    df = vectors(spark, enumerate(matrix.tolist()))
    tile_sizes = {"shard_values": 256 * 300, "block_values": 256 * 20}
    results = search(
        build_index(df), df.filter("vec_id < 40"), 10, **tile_sizes
    ).collect()
    assert recall(results, matrix, range(40), 10) >= 0.99


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    matrix = np.random.default_rng(2).normal(size=(2_000, 32))
    index = build_index(vectors(spark, enumerate(matrix.tolist())))
    query = matrix[0] / np.linalg.norm(matrix[0])
    errors = []
    for row in index.codes.collect():
        signs = np.unpackbits(np.frombuffer(row.code, np.uint8)) * 2.0 - 1
        estimate = row.scale * signs @ (query @ index.rotation) + query @ index.centre
        errors.append((estimate - query @ matrix[row.vec_id]) / row.slack)
    assert abs(np.mean(errors)) < 0.1 and np.mean(np.abs(errors) < 3) > 0.99


def test_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, 0.5]),
    ]
    df = with_conflicting_columns(
        vectors(spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0])])
    )
    results = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 5")).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -0.5),
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = vectors(spark, [(n, [0.1, 0.7, 0.3]) for n in range(300)])
    results = search(build_index(df), df.filter("vec_id = 1"), 3).collect()
    assert [row.vec_id for row in sorted(results)] == [0, 2, 3]


def test_empty_index_or_queries_return_no_rows(spark):
    df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert search(build_index(empty_df), df).collect() == []
    assert search(build_index(df), empty_df).collect() == []
