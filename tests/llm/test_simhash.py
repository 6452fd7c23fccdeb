import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from salelens.llm import pivot_search, queries
from salelens.llm.components import connected_components
from salelens.llm.pivot_search import find_near_duplicate_edges, pivot_distances
from salelens.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    read_stored_rows,
    with_clashing_columns,
)


def reference_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_id_by_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict, max_distance=3) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return min_id_by_component(fingerprints, edges)


def expected_duplicate_links(component_ids: dict) -> dict:
    return {
        (node, target): 1 for node, target in component_ids.items() if node != target
    }


def test_simhash_matches_reference():
    for text in [
        "",
        " \n",
        "One",
        "a\x0bB",
        "a b c",
        "a b c d",
        "É\xa0é x\x1cy",
        "a b " * 9,
        random_text(0, 70_000),
    ]:
        assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_pivot_bounds_prune_only_distant_pairs():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 5000), dtype=np.uint64
    )
    bounds = np.abs(pivot_distances(left) - pivot_distances(right)).max(axis=1)
    assert (bounds <= np.bitwise_count(left ^ right)).all() and (
        bounds > 3
    ).mean() > 0.99


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 60), (1, 1024)])
def test_dense_clusters_match_brute_force(
    spark, monkeypatch, max_distance, bucket_size
):
    monkeypatch.setattr(pivot_search, "MAX_BUCKET_SIZE", bucket_size)
    rng, values = random.Random(0), set()
    for size, bits in ((900, range(40, 64)), (500, range(64)), *[(4, range(64))] * 100):
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 8)))
            for _ in range(size)
        }
    fingerprints = dict(enumerate(values))
    signed_fingerprints = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(signed_fingerprints, "node long, fingerprint long"),
        max_distance,
    )
    assert rows(connected_components(edges_df)) == expected_duplicate_links(
        brute_force_clusters(fingerprints, max_distance)
    )


def test_connected_components_of_chains_and_stars_across_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(700, 1400)),
        (5000, 5001),
        (5001, 5000),
    ]
    expected = min_id_by_component({node for edge in edges for node in edge}, edges)
    assert rows(
        connected_components(session.createDataFrame(edges, "node long, target long"))
    ) == expected_duplicate_links(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = random_text(1, 30_000)
    docs = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, None),
        (4, ""),
        (5, " "),
        (None, long_text),
        (None, None),
    ]
    docs += [
        (6, "twice"),
        (6, "twice"),
        (7, "text b"),
        (7, "text a"),
        *((n, "Many  Copies") for n in range(10, 400)),
    ]
    input_df = with_clashing_columns(
        create_docs_df(spark, docs).select("text", "doc_id"), "place", "component_id"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    expected = [
        (1, long_text),
        (3, None),
        (None, long_text),
        (None, None),
        (6, "twice"),
        (7, "text a"),
    ]
    expected += [(10, "Many  Copies")]
    assert rows(deduplicated_df, "doc_id", "text") == dict.fromkeys(expected, 1)
    assert deduplicated_df.columns == input_df.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert not rows(near_duplicate_groups(create_docs_df(spark, [])))


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in read_stored_rows(small_dir)
    }
    groups = brute_force_clusters(fingerprints)
    assert len(set(groups.values())) < len(groups)
    expected = {
        (doc_id, f"{value:016x}", groups[doc_id]): 1
        for doc_id, value in fingerprints.items()
    }
    assert rows(queries.simhash_near_dedup(spark, small_dir)) == expected
