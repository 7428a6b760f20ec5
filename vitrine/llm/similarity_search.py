"""Approximate maximum inner product search for batches of query vectors, using `LshTables`.

Buckets are hashed into cells. Each query is sent once to every cell containing a bucket it probes. Candidates are
ranked exactly within each cell, and only the per-cell top k are merged. Query-candidate pairs are never
materialized as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    add_library_to_worker_path,
    lengths_to_offsets,
)
from vitrine.llm.frames import column
from vitrine.llm.stable_hashing import LshTables
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize, shuffle_partitions

# Approximate per-task limit on rows, and likewise on queries. Larger cells are split into a grid of such blocks.
BLOCK_ROWS = 16_384

_VECTORS_PER_STEP = 256
_SCORES_PER_STEP = 2 * 1024**2

# Matrix product rounding depends on the shape, so its scores only preselect candidates, with this relative tolerance.
_ROUNDING_MARGIN = 1e-12


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    tables: int = 8,
    probes: int = 48,
    tuning_queries: int = 200,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` rows per query: ``query_id``, ``rank`` (1-based), the row's id and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A row
    with the query's own id is excluded. Every vector is indexed in ``tables`` hash tables, and a query probes ``probes``
    buckets per table. The tables are tuned to reach ``recall`` on at most ``tuning_queries`` queries, whose ground
    truth is computed by exhaustive search. Queries with fewer than ``k`` results fall back to exhaustive search.

    Both inputs must have integer ids. A row or query is dropped if its id is null, or its vector is null, empty, zero
    or has a null or non-finite component. Duplicate ids are resolved by keeping the greatest vector. Shorter
    vectors are zero-padded. If either input is empty, so is the result. Other columns are ignored.
    """
    if min(k, tables, probes, tuning_queries) < 1:
        raise ValueError("k, tables, probes and tuning_queries must be at least 1")
    search = _NeighbourSearch(rows, queries, k, id_col, vector_col)
    results = materialize(
        search.run(search.queries, search.tune(tables, probes, tuning_queries, recall))
    )
    complete_results = results.where(F.size("nearest") == k)
    if complete_results.count() < search.queries.count():
        fallback_queries = materialize(
            search.queries.join(complete_results, "id", "left_anti")
        )
        results = complete_results.union(
            search.run(fallback_queries, search.exhaustive)
        )
    return _to_ranked_rows(results, id_col)


def measure_recall(
    neighbours: DataFrame,
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float | None:
    """Return recall@k: the fraction of the true top ``k`` rows present in ``neighbours``, or None if there are none.

    Every query is compared with every row, so pass a sample of the queries for large tables.
    """
    search = _NeighbourSearch(rows, queries, k, id_col, vector_col)
    ground_truth = _to_ranked_rows(
        search.run(search.queries, search.exhaustive), id_col
    )
    retrieved = neighbours.select("query_id", column(id_col), F.lit(1).alias("listed"))
    return (
        ground_truth.join(retrieved, ["query_id", id_col], "left")
        .select(F.expr("avg(coalesce(listed, 0))"))
        .first()[0]
    )


class _NeighbourSearch:
    """Runs top-k searches over the valid rows and queries, materialized as ``id`` and ``vector``."""

    def __init__(
        self, rows: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str
    ) -> None:
        add_library_to_worker_path(rows.sparkSession)
        self.k = k
        self.rows = materialize(
            _limit_duplicate_vectors(_prepare_vectors(rows, id_col, vector_col), k)
        )
        self.queries = materialize(_prepare_vectors(queries, id_col, vector_col))
        max_norm_expr = (
            "max(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)))"
        )
        self.count, max_row_dim, largest_norm = self.rows.selectExpr(
            "count(*)", "max(size(vector))", max_norm_expr
        ).first()
        (max_query_dim,) = self.queries.selectExpr("max(size(vector))").first()
        self.exhaustive = LshTables(
            max(max_row_dim or 1, max_query_dim or 1), largest_norm or 1.0
        )

    def tune(
        self, tables: int, probes: int, sample_size: int, recall: float
    ) -> LshTables:
        """Tune the tables on a query sample. Collects at most ``sample_size * (k + 1)`` vectors to the driver."""
        sample = materialize(self.queries.orderBy(F.xxhash64("id")).limit(sample_size))
        pairs = self.run(sample, self.exhaustive).selectExpr(
            "id AS owner", "explode(nearest.id) AS id"
        )
        ground_truth = self.rows.join(F.broadcast(materialize(pairs)), "id").toArrow()
        if not len(ground_truth):
            return self.exhaustive
        queries = sample.toArrow().sort_by("id")
        dimensions = self.exhaustive.dimensions
        query_idx = np.searchsorted(
            queries["id"].to_numpy(), ground_truth["owner"].to_numpy()
        )
        untuned = LshTables(dimensions, self.exhaustive.largest_norm, tables, probes)
        return untuned.tuned(
            _to_padded_matrix(queries, dimensions),
            query_idx,
            _to_padded_matrix(ground_truth, dimensions),
            recall,
        )

    def run(self, queries: DataFrame, tables: LshTables) -> DataFrame:
        """Return each query's ``id`` and ``nearest``, its sorted top-k rows as ``loss`` (negated score) and ``id``."""
        k = self.k
        num_cells = 2 * self.count * tables.tables // BLOCK_ROWS + 1
        row_cells = _assign_to_cells(self.rows, tables, num_cells, are_queries=False)
        query_cells = _assign_to_cells(queries, tables, num_cells, are_queries=True)
        assignments = row_cells.select("cell", F.lit(False).alias("visits")).union(
            query_cells.select("cell", F.lit(True))
        )
        block_counts = assignments.groupBy("cell").agg(
            F.expr(f"ceil(count_if(NOT visits) / {BLOCK_ROWS}) AS row_blocks"),
            F.expr(f"ceil(count_if(visits) / {BLOCK_ROWS}) AS query_blocks"),
        )
        skewed_cells = materialize(
            block_counts.where("row_blocks > 1 OR query_blocks > 1")
        )
        schema = OutputSchema(
            "id BIGINT, nearest ARRAY<STRUCT<loss: DOUBLE, id: BIGINT>>"
        )

        def rank_candidates(block_rows: pa.Table, block_queries: pa.Table) -> pa.Table:
            if not len(block_rows) or not len(block_queries):
                return schema.arrow.empty_table()
            return schema.table(
                *_rank_block(block_rows, block_queries, tables.dimensions, k)
            )

        blocks = _group_by_salted_block(
            row_cells, skewed_cells, "row", "query"
        ).cogroup(_group_by_salted_block(query_cells, skewed_cells, "query", "row"))
        # A row matches at most once per table, so the first k * tables entries contain the top k distinct rows.
        merge_expr = f"array_distinct(slice(sort_array(flatten(collect_list(nearest))), 1, {k * tables.tables}))"
        return (
            blocks.applyInArrow(rank_candidates, schema.spark)
            .groupBy("id")
            .agg(F.expr(f"slice({merge_expr}, 1, {k}) AS nearest"))
        )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    if vectors.dtypes[1][1] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, so this also filters out NaN.
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return vectors.where(is_valid).groupBy("id").agg(F.max("vector").alias("vector"))


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` smallest ids per distinct vector. This does not affect search results.

    Ties are broken by the smaller id, so only the first ``k`` duplicates, plus one to replace a self-match, can reach
    the top k. Duplicates are pruned map-side before the shuffle. Without this limit, the block grid of queries and
    rows for a frequent vector would grow quadratically with the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        rows.withColumn("turn", row_number).where(F.col("turn") <= k + 1).drop("turn")
    )


def _to_ranked_rows(results: DataFrame, id_col: str) -> DataFrame:
    exploded = results.select(F.col("id").alias("query_id"), F.posexplode("nearest"))
    ranked = exploded.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id", "0 - col.loss AS score"
    )
    return ranked.withColumnRenamed("id", id_col)


def _assign_to_cells(
    vectors: DataFrame, tables: LshTables, num_cells: int, are_queries: bool
) -> DataFrame:
    """Emit one row per vector and ``cell``, with the ``buckets`` it probes (queries) or is indexed in (rows)."""
    schema = OutputSchema(
        f"cell BIGINT, buckets ARRAY<BIGINT>, id BIGINT, vector {vectors.dtypes[1][1]}"
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _VECTORS_PER_STEP):
                batch = input_batch.slice(start, _VECTORS_PER_STEP)
                matrix = _to_padded_matrix(batch, tables.dimensions)
                keys = (tables.probe_sequence if are_queries else tables.buckets)(
                    matrix
                ).reshape(len(batch), -1)
                pairs = (
                    np.arange(len(batch))[:, None] * num_cells + keys % num_cells
                ).ravel()
                unique_pairs, counts = np.unique(pairs, return_counts=True)
                buckets = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts),
                    keys.ravel()[np.argsort(pairs, kind="stable")],
                )
                yield schema.batch(
                    unique_pairs % num_cells,
                    buckets,
                    *batch.take(unique_pairs // num_cells).columns,
                )

    return vectors.mapInArrow(assign_batches, schema.spark)


def _group_by_salted_block(
    df: DataFrame, skewed_cells: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Group by block, salting one side of each skewed cell and replicating it across the other side's blocks."""
    key_cols = ("cell", "row_block", "query_block")
    num_other_blocks = f"coalesce({other_side}_blocks, 1)"
    blocks = (
        lookup_join(df, skewed_cells, "cell")
        .where(f"{num_other_blocks} > 0")
        .selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, {num_other_blocks} - 1)) AS {other_side}_block",
        )
    )
    # Blocks are small but compute-heavy, so repartition explicitly to stop AQE from coalescing their partitions.
    return blocks.repartition(shuffle_partitions(df.sparkSession), *key_cols).groupBy(
        *key_cols
    )


def _to_padded_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the ``vector`` column to a zero-padded, double-precision matrix."""
    vectors = pa.chunked_array(table["vector"]).combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _rank_block(
    rows: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the ids of the queries that have candidates in a block, and the top ``k`` candidates for each."""
    rows = rows.sort_by("id")
    row_matrix = _to_padded_matrix(rows, dimensions)
    query_matrix = _to_padded_matrix(queries, dimensions)
    query_idx, row_idx = _select_candidates(rows, queries, row_matrix, query_matrix, k)
    losses = np.zeros(len(query_idx))
    for query_component, row_component in zip(
        query_matrix.T.copy(), row_matrix.T.copy()
    ):
        losses -= query_component[query_idx] * row_component[row_idx]
    top_k = np.lexsort((row_idx, losses, query_idx))[_cumcount(query_idx) < k]
    matched_query_idx, counts = np.unique(query_idx[top_k], return_counts=True)
    nearest = pa.StructArray.from_arrays(
        [losses[top_k], rows["id"].to_numpy()[row_idx[top_k]]], ["loss", "id"]
    )
    return queries["id"].to_numpy()[matched_query_idx], pa.ListArray.from_arrays(
        lengths_to_offsets(counts), nearest
    )


def _select_candidates(
    rows: pa.Table,
    queries: pa.Table,
    row_matrix: np.ndarray,
    query_matrix: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (query index, row index) pairs that include each query's top ``k``."""
    row_ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    tolerances = (
        _ROUNDING_MARGIN
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )
    # Minimum candidate score per query, based on the buckets processed so far.
    thresholds = np.full(len(queries), np.finfo(float).min)
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    rows_by_bucket = _index_by_bucket(rows)
    queries_by_bucket = _index_by_bucket(queries)
    for bucket in rows_by_bucket.keys() & queries_by_bucket.keys():
        bucket_rows = rows_by_bucket[bucket]
        num_chunks = (
            len(queries_by_bucket[bucket]) * len(bucket_rows) // _SCORES_PER_STEP + 1
        )
        for query_chunk in np.array_split(queries_by_bucket[bucket], num_chunks):
            scores = query_matrix[query_chunk] @ row_matrix[bucket_rows].T
            scores[query_ids[query_chunk, None] == row_ids[bucket_rows]] = -np.inf
            if len(bucket_rows) >= k:
                kth_best = np.partition(scores, -k, axis=1)[:, -k]
                thresholds[query_chunk] = np.maximum(
                    thresholds[query_chunk], kth_best - tolerances[query_chunk]
                )
            query_pos, row_pos = np.nonzero(scores >= thresholds[query_chunk, None])
            candidates.append(
                (
                    query_chunk[query_pos],
                    bucket_rows[row_pos],
                    scores[query_pos, row_pos],
                )
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    return np.divmod(
        np.unique(
            (query_idx * len(rows) + row_idx)[approx_scores >= thresholds[query_idx]]
        ),
        len(rows),
    )


def _index_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    """Build an inverted index from bucket key to sorted row indices."""
    bucket_lists = table["buckets"].combine_chunks()
    keys = bucket_lists.flatten().to_numpy()
    row_idx = bucket_lists.value_parent_indices().to_numpy()
    buckets, counts = np.unique(keys, return_counts=True)
    return dict(
        zip(
            buckets.tolist(),
            np.split(row_idx[np.argsort(keys, kind="stable")], np.cumsum(counts)[:-1]),
        )
    )


def _cumcount(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts
