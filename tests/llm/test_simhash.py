"""SimHash fingerprints, BK-tree searches and duplicate groups match a brute-force reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    lower_ascii,
    odd_rows,
    generate_prose,
    split_ascii_words,
)
from tests.support import assert_rows_equal, get_physical_plan, table
from vitrine.llm import bk_trees, queries, simhash
from vitrine.session import materialize


def reference_fingerprint(text):
    words = split_ascii_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def near_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def expected_duplicate_groups(rows):
    docs = [(doc_id, reference_fingerprint(text)) for doc_id, text, _, _ in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in docs}
    groups = reference_components(
        distinct_fingerprints, near_pairs(distinct_fingerprints)
    )
    for doc_id, fp in docs:
        yield doc_id, fp, min(
            (n for n, other_fp in docs if other_fp in groups[fp] and n is not None),
            default=None,
        )


def clustered_fingerprints(count):
    """Generate fingerprints that form chains and a dense cluster, with many a few bit flips from an earlier one."""
    rng = Random(3)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    rng.choice(fingerprints) ^ flip_mask,
                    rng.getrandbits(11),
                ]
            )
        )
    return sorted(map(signed, set(fingerprints)))


@pytest.mark.parametrize("radius", [0, 4, 63])
def test_bk_tree_search_returns_same_bucket_nodes_within_radius(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "VISITS_PER_STEP", 500)
    fingerprints = np.array(clustered_fingerprints(300))
    buckets = fingerprints % 3
    forest = bk_trees.BKForest.build(buckets[buckets > 0], fingerprints[buckets > 0])
    probes, nodes = map(
        np.concatenate, zip(*forest.search(buckets, fingerprints, radius))
    )
    is_near = bk_trees.hamming_distance(fingerprints[:, None], fingerprints) <= radius
    expected = fingerprints[
        np.argwhere(is_near & (buckets[:, None] == buckets) & (buckets > 0))
    ]
    assert_rows_equal(
        zip(fingerprints[probes].tolist(), forest.fingerprints[nodes].tolist()),
        expected.tolist(),
    )


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(count):
    rng = Random(count)
    block_masks = simhash._block_masks(4, count)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & block_mask == 0 for block_mask in block_masks)


@pytest.mark.parametrize(
    ("broadcast_nodes", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_sharded_buckets_preserve_components_without_emitting_all_pairs(
    spark, monkeypatch, broadcast_nodes, join
):
    monkeypatch.setattr(simhash, "SHARD_NODES", 100)
    monkeypatch.setattr(simhash, "BROADCAST_NODES", broadcast_nodes)
    fingerprints = clustered_fingerprints(1500)
    edges_df = simhash.find_hamming_edges(
        materialize(table(spark, "fingerprint BIGINT", zip(fingerprints))), 4
    )
    assert any(
        join in line and "owner" in line
        for line in get_physical_plan(edges_df).splitlines()
    )
    edges = set(edges_df.collect())
    all_pairs = near_pairs(fingerprints)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_pairs
    )
    assert len(edges) < len(all_pairs) / 4


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_deduplicate_to_one_intact_row_per_group(odd_docs):
    expected = list(expected_duplicate_groups(odd_rows()))
    assert_rows_equal(
        simhash.near_duplicate_groups(odd_docs),
        [(n, signed(fp), min_id) for n, fp, min_id in expected],
    )
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in deduped_df.select("doc_id", "text").collect()
    ]
    assert_rows_equal(
        actual, {(doc_id, fp) for doc_id, fp, min_id in expected if doc_id == min_id}
    )


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    rng = Random(4)
    original = generate_prose(rng, "north", 5000)
    other = generate_prose(rng, "north", 5000)
    texts = [
        other,
        original,
        original.upper().replace(" ", "\n"),
        *(f"{original} edit {n}" for n in range(9)),
    ]
    docs_df = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df).select("doc_id"), [(0,), (1,)]
    )


def test_empty_input_returns_no_groups(no_docs):
    assert_rows_equal(simhash.near_duplicate_groups(no_docs), [])


def test_sample_document_groups_match_reference(spark, tiny_data, tiny_rows):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in expected_duplicate_groups(tiny_rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, tiny_data), expected)
