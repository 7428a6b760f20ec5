"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints within a small Hamming distance match exactly on some blocks of bits. Each distinct fingerprint is
assigned to one bucket per combination of blocks, so searching only those buckets' trees has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    with_text_features,
    add_library_to_worker_path,
)
from vitrine.llm.bk_trees import BKForest
from vitrine.llm.frames import column
from vitrine.operators.components import connected_components
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize, shuffle_partitions

HASH_SEED = 42
SHARD_NODES = 8192
BROADCAST_NODES = 1_000_000

_SHINGLES_PER_STEP = 65_536
_TARGET_BUCKET_SIZE = 256
_MAX_BUCKETS_PER_FINGERPRINT = 128


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add (or replace) ``fingerprint``, the SimHash of the text, as a signed 64-bit integer.

    The text is lowercased (A-Z) and split on ASCII whitespace. Each shingle of ``shingle_words`` words (all words if
    there are fewer) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of the
    hashes, so ties give 0. Null, empty or blank text has fingerprint 0. Long texts are not truncated.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_text_features(
        docs, text_col, compute_fingerprints, "fingerprint BIGINT"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    Texts with no words share fingerprint 0, which is treated like any other fingerprint.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output. Sharing an id does
    not link documents. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    texts_df = docs.select(
        column(id_col).alias("member"), column(text_col).alias("text")
    )
    members = materialize(with_fingerprints(texts_df, shingle_words).drop("text"))
    grouped = lookup_join(
        members,
        _find_group_representatives(members, max_distance),
        "fingerprint",
        "inner",
    )
    return grouped.select(
        F.col("member").alias(id_col),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    doc_id, text = column(id_col), column(text_col)
    hashes = F.xxhash64(doc_id, F.isnull(doc_id)).alias("id_hash"), F.xxhash64(
        text
    ).alias("text_hash")
    member_key = F.struct(
        F.isnull(doc_id).alias("lacks_id"), doc_id.alias("id"), *hashes
    )
    texts_df = docs.select(member_key.alias("member"), text.alias("text"))
    members = materialize(with_fingerprints(texts_df, shingle_words).drop("text"))
    keys_to_keep = (
        _find_group_representatives(members, max_distance)
        .where("first = leader")
        .select("leader.id_hash", "leader.text_hash")
    )
    # Rows are deduplicated map-side before the shuffle, and the join reuses that partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(keys_to_keep.columns).orderBy("id_hash")
    )
    deduplicated = (
        docs.select(F.struct("*").alias("document"), *hashes)
        .withColumn("turn", row_number)
        .where("turn = 1")
    )
    return deduplicated.join(keys_to_keep, keys_to_keep.columns).select("document.*")


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    The input must be a materialized table of distinct ``fingerprint`` values. Buckets are hashed into cells, and
    each cell's trees are built and searched in one task. Cells larger than `SHARD_NODES` are split into shards, each
    of which also searches the trees of earlier shards. A search emits at most one edge per fingerprint, regardless
    of the number of matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    add_library_to_worker_path(spark)
    count = fingerprints.count()
    masks = _block_masks(max_distance, count)
    num_cells = 2 * count * len(masks) // SHARD_NODES + 1
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    bucketed = bucketed.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    skewed_cells = materialize(
        bucketed.groupBy("cell").count().where(F.col("count") > SHARD_NODES)
    )
    (num_skewed_nodes,) = skewed_cells.select(F.sum("count")).first()
    schema = OutputSchema("a BIGINT, b BIGINT")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        probes = shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        return schema.table(
            *_find_spanning_edges(BKForest.build(*probes), *probes, max_distance)
        )

    if not num_skewed_nodes:
        return _group_by_shard(bucketed.withColumn("shard", F.lit(0))).applyInArrow(
            find_shard_edges, schema.spark
        )
    shard_id = F.coalesce(
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / SHARD_NODES)),
        F.lit(0),
    )
    sharded = lookup_join(bucketed, skewed_cells, "cell").withColumn("shard", shard_id)
    cross_shard_edges = _find_cross_shard_edges(
        sharded.where("count IS NOT NULL"), num_skewed_nodes, max_distance
    )
    return (
        _group_by_shard(sharded)
        .applyInArrow(find_shard_edges, schema.spark)
        .union(cross_shard_edges)
    )


def fingerprint_as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), "big", signed=True
    )


def _find_group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum member (``first``) and its group's minimum (``leader``)."""
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    joined = lookup_join(with_roots, materialize(representatives), "root")
    return materialize(
        joined.select(
            "fingerprint", "first", F.coalesce("leader", "first").alias("leader")
        )
    )


def _block_masks(max_distance: int, count: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    When split into ``max_distance + num_matching`` blocks, they match on at least ``num_matching`` blocks. More
    blocks mean more masks but smaller buckets, so the number of blocks scales with the fingerprint ``count``.
    This does not affect which fingerprints are linked.
    """
    num_matching = 1
    while (
        count
        > _TARGET_BUCKET_SIZE * 2 ** (64 * num_matching / (max_distance + num_matching))
        and math.comb(max_distance + num_matching + 1, num_matching + 1)
        <= _MAX_BUCKETS_PER_FINGERPRINT
    ):
        num_matching += 1
    num_blocks = max_distance + num_matching
    block_bits = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_bits, num_matching)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _group_by_shard(sharded: DataFrame) -> GroupedData:
    """Group by shard, repartitioning explicitly so AQE does not coalesce the small but compute-heavy partitions."""
    df = sharded.select("cell", "shard", "bucket", "fingerprint")
    return df.repartition(shuffle_partitions(df.sparkSession), "cell", "shard").groupBy(
        "cell", "shard"
    )


def _find_cross_shard_edges(
    sharded: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Find edges between shards by building each shard's trees once and joining them to later shards of its cell.

    Uses a broadcast join if the trees total at most `BROADCAST_NODES` nodes, and a sort-merge join otherwise.
    """
    tree_schema = OutputSchema(
        f"cell BIGINT, owner BIGINT, {', '.join(f'{name} ARRAY<BIGINT>' for name in BKForest._fields)}"
    )
    edge_schema = OutputSchema("a BIGINT, b BIGINT")

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = BKForest.build(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        return tree_schema.table(
            [shard["cell"][0]], [shard["shard"][0]], *([field] for field in forest)
        )

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, fingerprints, *forest_fields = (
                    field.values.to_numpy() for field in row
                )
                yield edge_schema.batch(
                    *_find_spanning_edges(
                        BKForest(*forest_fields), buckets, fingerprints, max_distance
                    )
                )

    trees = _group_by_shard(sharded).applyInArrow(build_forest, tree_schema.spark)
    shard_probes = _group_by_shard(sharded.where("shard > 0")).agg(
        F.expr("collect_list(struct(bucket, fingerprint)) AS probes")
    )
    replicated_probes = shard_probes.withColumn(
        "owner", F.expr("explode(sequence(0, shard - 1))")
    )
    joined = replicated_probes.join(
        trees.hint("broadcast" if num_nodes <= BROADCAST_NODES else "merge"),
        ["cell", "owner"],
    )
    return joined.select(
        "probes.bucket", "probes.fingerprint", *BKForest._fields
    ).mapInArrow(search_forests, edge_schema.spark)


def _find_spanning_edges(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search the forest and link each matched fingerprint to the minimum fingerprint in its connected component."""
    distinct, inverse = np.unique(
        np.concatenate([fingerprints, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(distinct))
    for probe_idx, node_idx in forest.search(buckets, fingerprints, max_distance):
        _union_sets(roots, inverse[probe_idx], inverse[len(fingerprints) + node_idx])
    is_non_root = roots != np.arange(len(distinct))
    return distinct[is_non_root], distinct[roots[is_non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so every entry of ``roots`` points to the minimum index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
