"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tastemesh.llm import queries, simhash
from tests.llm import corpus


def compute_reference_simhash(text: str | None) -> int:
    words = corpus.split(corpus.lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_radius(fingerprints, radius: int = 4):
    return (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    )


def brute_force_groups(texts) -> list[tuple]:
    ids = [doc_id for doc_id, _ in texts]
    fingerprints = [compute_reference_simhash(text) for _, text in texts]
    groups = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in zip(ids, fingerprints) if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, fp in docs_with_id if fp in groups[fingerprint]), default=None
            ),
        )
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]


def test_edge_case_rows_match_brute_force(odd, nothing):
    rows = [
        (i, fp % 2**64, group_id)
        for i, fp, group_id in simhash.group_near_duplicates(odd).collect()
    ]
    assert corpus.sort_rows(rows) == corpus.sort_rows(
        brute_force_groups(corpus.make_edge_case_texts())
    )
    assert simhash.group_near_duplicates(nothing).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd, nothing):
    deduplicated = simhash.drop_near_duplicates(odd)
    fingerprints = [
        compute_reference_simhash(text) for _, text in corpus.make_edge_case_texts()
    ]
    groups = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    rows = deduplicated.collect()
    canonical_ids = {
        fp: group_id
        for _, fp, group_id in brute_force_groups(corpus.make_edge_case_texts())
    }
    assert deduplicated.dtypes == odd.dtypes and set(rows) <= set(odd.collect())
    assert (
        len(rows)
        == len({groups[compute_reference_simhash(r.text)] for r in rows})
        == len({*groups.values()})
    )
    assert all(
        row.doc_id == canonical_ids[compute_reference_simhash(row.text)] for row in rows
    )
    assert simhash.drop_near_duplicates(nothing).isEmpty()


@pytest.mark.parametrize("lane_rows", [40, simhash.LANE_ROWS])
def test_edges_preserve_connectivity_of_chains_and_dense_cluster(spark, lane_rows):
    rng = random.Random(1)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(1, 4)) for _ in range(500)
    ]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([4, 4, 4, 5]))
        )
    signed = np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)
    df = corpus.table(spark, [(fp,) for fp in signed.tolist()], "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_near_duplicate_edges(df, 4, lane_rows).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )


@pytest.mark.parametrize(
    "radius, n_lanes", [(0, 1), (4, 1), (4, 10**6), (4, 10**8), (7, 10**4)]
)
def test_fingerprints_within_radius_match_on_at_least_one_band(radius, n_lanes):
    masks = simhash.build_band_masks(radius, n_lanes)
    rng = random.Random(2)
    assert all(2 ** mask.bit_count() >= n_lanes for mask in masks)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not differing_bits & mask for mask in masks)


def test_tiles_with_distant_popcounts_are_skipped():
    fingerprints = np.repeat(
        np.array([0b1, 0b11111, 0b1111111111], np.uint64), simhash.TILE_ROWS
    )
    pairs = (
        np.array(simhash.find_candidate_tile_pairs(fingerprints, fingerprints, 4))
        // simhash.TILE_ROWS
    )
    assert pairs.tolist() == [[0, 0], [0, 1], [1, 0], [1, 1], [2, 2]]


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = [
        (i, f"{fp:016x}", group_id)
        for i, fp, group_id in brute_force_groups(small_texts)
    ]
    assert corpus.collect_sorted_rows(
        queries.simhash_groups(spark, small_dir)
    ) == corpus.sort_rows(expected)
