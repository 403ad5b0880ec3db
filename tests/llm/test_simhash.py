import numpy as np
import pytest
import xxhash

from plyworks.llm import hamming, queries, simhash
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Label each fingerprint with the lowest index in its component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels[next_labels]
    return labels


def brute_force_clusters(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = find_connected_components(fingerprints)
    for (doc_id, _), fingerprint, component in zip(rows, fingerprints, components):
        member_ids = [
            rows[index][0] for index in np.flatnonzero(components == component)
        ]
        yield doc_id, fingerprint, min(
            (i for i in member_ids if i is not None), default=None
        )


def test_query_matches_brute_force(spark, server_logs, table):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in table("documents")]
    )
    assert sort_rows(queries.simhash_groups(spark, server_logs).collect()) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_components_match_brute_force_in_dense_cells(spark, tile_size):
    rng = np.random.default_rng(1)
    dense_values = {int(bits) for bits in rng.integers(0, 2**22, 700)}
    chained_values = {(2**64 - 1) >> shift << shift for shift in range(0, 40, 4)}
    random_values = {int(bits) for bits in rng.integers(0, 2**64, 300, dtype=np.uint64)}
    same_cell_values = {bits & ~hamming.grid_masks(4, 0)[0] for bits in random_values}
    neighbor_values = {bits ^ 0b111100 for bits in same_cell_values}
    values = np.array(
        sorted(
            dense_values
            | chained_values
            | random_values
            | same_cell_values
            | neighbor_values
        ),
        np.uint64,
    )
    signed_values = values.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    labelled_df = hamming.label_components(fingerprints_df, 4, tile_size)
    labels = dict(labelled_df.select("fingerprint", "label").collect())
    expected = find_connected_components(values).tolist()
    label_pairs = set(zip(expected, map(labels.get, signed_values)))
    assert (
        300
        < len(label_pairs)
        == len(set(expected))
        == len(set(labels.values()))
        < len(values) - 500
    )


def test_pivots_lower_bound_hamming_distance_and_prune_most_random_pairs():
    a, b = np.random.default_rng(1).integers(0, 2**64, (2, 20_000), dtype=np.uint64)
    lower_bound = np.abs(hamming.pivot_distances(a) - hamming.pivot_distances(b)).max(
        axis=0
    )
    assert (lower_bound <= np.bitwise_count(a ^ b)).all()
    assert (lower_bound > 4).mean() > 0.999


@pytest.mark.parametrize("count", [10, 10**9, 10**11])
def test_similar_fingerprints_share_a_cell_for_any_corpus_size(count):
    masks = hamming.grid_masks(4, count)
    rng = np.random.default_rng(1)
    for _ in range(500):
        flipped_bits = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    rows = edge_case_rows() + [
        (20, generate_prose(20, 3000)),
        (21, generate_prose(20, 3000).swapcase().lower() + " more"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = list(brute_force_clusters(rows))
    actual = simhash.near_duplicate_groups(docs_df).collect()
    assert sort_rows(
        (doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in actual
    ) == sort_rows(expected)

    deduplicated = simhash.drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert sort_rows([row.doc_id] for row in deduplicated) == sort_rows(
        zip([-9, 1, 5, 6, 10, 11, 12, 20, None])
    )
    assert all(map(has_clashing_columns, deduplicated))


def test_deduplicates_identical_rows_and_handles_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(
            create_documents_df(spark, [(1, "same")] * 3)
        ).count()
        == 1
    )
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).count() == 0
