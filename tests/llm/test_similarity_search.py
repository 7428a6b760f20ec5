"""LSH search ranks neighbours by exact score and achieves high recall against an exhaustive search."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, table
from vitrine.llm import queries, similarity_search
from vitrine.llm.similarity_search import measure_recall, nearest_neighbours
from vitrine.llm.stable_hashing import LshTables
from vitrine.session import materialize
from vitrine.sources.tables import read_table_with_inferred_schema

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def exhaustive(vectors, query_ids, k):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist()
        ranked = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in expected}
    ) / len(expected)


def test_buckets_are_probed_in_distance_order():
    tables = LshTables(dimensions=5, largest_norm=1.0, tables=1, probes=20, hashes=4)
    query = np.array([[0.6, 0, 0, -0.8, 0]])
    projection = tables._project(query, np.zeros(1))

    def probe_cost(deltas):
        return sum(
            {0: 0, -1: frac, 1: 1 - frac}[delta] ** 2
            for delta, frac in zip(deltas, projection.ravel() % 1)
        )

    best_perturbations = sorted(product((0, -1, 1), repeat=4), key=probe_cost)[:20]
    expected = [
        tables._keys(projection + deltas).item() for deltas in best_perturbations
    ]
    assert tables.probe_sequence(query).ravel().tolist() == expected


def test_tuned_tables_scan_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(100, 32)), 11, axis=0) + 0.1 * rng.normal(
        size=(1100, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors = points[::11]
    corpus = np.delete(points, slice(None, None, 11), axis=0)
    tables = LshTables(32, 1.0, tables=4, probes=8).tuned(
        query_vectors, np.repeat(np.arange(100), 10), corpus, recall=0.95
    )
    buckets = tables.buckets(corpus)
    assert (
        np.mean(
            [
                np.isin(buckets, probed).any(axis=1)
                for probed in tables.probe_sequence(query_vectors)
            ]
        )
        < 0.03
    )


def test_blocked_search_handles_hot_vector_and_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(similarity_search, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)) * rng.lognormal(size=(600, 1))
    points[::3] = 40
    vectors = dict(enumerate(points.tolist()))
    vectors_df = materialize(table(spark, COLUMNS, vectors.items()))
    queries_df = vectors_df.where("vec_id % 2 = 0")
    neighbours_df = materialize(
        nearest_neighbours(
            vectors_df, queries_df, k=5, tables=3, probes=8, tuning_queries=150
        )
    )
    actual = neighbours_df.collect()
    expected = list(exhaustive(vectors, range(0, 600, 2), 5))
    assert len(actual) == len(expected)
    assert measure_recall(neighbours_df, vectors_df, queries_df, k=5) == pytest.approx(
        compute_recall(actual, expected)
    )
    assert compute_recall(actual, expected) >= 0.9
    assert [row.vec_id for row in sorted(actual) if row.query_id == 6] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_duplicate_vectors_are_pruned_before_shuffle_and_all_get_neighbours(
    spark, written_plans
):
    vectors = {
        vec_id: [2.0, 1.0] if vec_id % 3 else [1.0, 2.0] for vec_id in range(900)
    }
    vectors_df = table(spark, COLUMNS, vectors.items())
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, k=4, recall=1.0, tables=2, probes=2, tuning_queries=20
    )
    assert_rows_equal(neighbours_df, exhaustive(vectors, vectors, 4))
    assert "row_number(), 5, Partial" in written_plans[0]


@pytest.mark.usefixtures("as_if_large")
def test_skips_invalid_rows_and_returns_all_neighbours_when_k_exceeds_row_count(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-2.0, 0.5],
        4: [0.0, 1e-30],
        5: [3.0, 0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    unpadded = {**valid, 5: [3.0]}
    vectors_df = table(
        spark,
        COLUMNS,
        [
            *unpadded.items(),
            *enumerate(invalid, 6),
            (None, [9.0, 9.0]),
            (1, [1.0, 0.0]),
        ],
    )
    colliding_df = vectors_df.withColumns(
        dict.fromkeys(("id", "vector", "score", "rank", "cell"), F.lit("other"))
    )
    assert_rows_equal(
        nearest_neighbours(colliding_df, colliding_df, k=20, tables=2, probes=2),
        exhaustive(valid, valid, 20),
    )


def test_empty_input_returns_no_neighbours(spark):
    assert_rows_equal(
        nearest_neighbours(
            table(spark, COLUMNS, []), table(spark, COLUMNS, [(1, [1.0])]), k=3
        ),
        [],
    )


def test_recall_on_sample_embeddings(spark, large_data):
    vectors = dict(
        read_table_with_inferred_schema(spark, large_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = sorted(queries.embedding_neighbours(spark, large_data).collect())
    expected = list(
        exhaustive(
            vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert compute_recall(actual, expected) >= 0.9
