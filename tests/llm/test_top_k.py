import math
import random
from collections import Counter

import numpy as np

from salelens.llm import queries
from salelens.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.corpora import rows, read_stored_rows, with_clashing_columns


def brute_force_top_k(query_vectors, candidates, k) -> Counter:
    results = Counter()
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


def create_vectors_df(spark, records):
    return spark.createDataFrame(records, "vec_id long, vector array<long>")


def test_handles_ties_and_duplicate_vectors_across_shards(spark):
    rng = random.Random(0)
    records = [
        (n, [2, -2, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(-50, 550)
    ]
    query_vectors = records[::20] + [(9999, [0, 0, 0])]
    result = top_k_search(
        create_vectors_df(spark, query_vectors),
        create_vectors_df(spark, records),
        k=7,
        shard_size=100,
        block_size=6,
    )
    assert rows(result) == brute_force_top_k(query_vectors, records, 7)


def test_threshold_algorithm_terminates_early_with_exact_results():
    points = np.random.default_rng(0).normal(0, 40, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(points)), points)
    actual = index.top_k(np.arange(10), points[:10], 5).to_pylist()
    expected = brute_force_top_k(
        list(enumerate(points[:10].tolist())), list(enumerate(points.tolist())), 5
    )
    assert {tuple(row.values()) for row in actual} == {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert index.n_scored < 0.2 * 10 * len(points)


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    records = [
        (1, [0.5, -0.001, 0.999]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
    ]
    records += [(6, []), (7, [3e38])]
    embeddings_df = spark.createDataFrame(
        records, "vec_id long, embedding array<float>"
    )
    assert set(rows(quantize(embeddings_df))) == {
        (1, (32, -1, 63)),
        (6, ()),
        (7, (2**63 - 1,)),
    }


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [1, 1, 9]),
        (5, [2**30 + 1, 1]),
        (6, [2**30 + 3, -7] + [1] * 5000),
    ]
    invalid_rows = [(1, [1, 2]), (3, [6]), (None, [9, 9]), (7, None), (8, [None, 9])]
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, valid_rows + invalid_rows),
        "block",
        "shard",
        "score",
        "rank",
        "query_id",
    )
    assert rows(top_k_search(vectors_df, vectors_df)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_overflowing_scores_are_clamped_to_int64_max(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**62]), (2, [2**62])])
    assert set(rows(top_k_search(vectors_df, vectors_df), "score")) == {(2**63 - 1,)}


def test_self_match_or_empty_input_returns_no_rows(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert not any(
        rows(top_k_search(*inputs))
        for inputs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    )


def test_query_matches_brute_force(spark, medium_dir):
    records = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in read_stored_rows(medium_dir, "embeddings")
    ]
    expected = brute_force_top_k(
        [record for record in records if record[0] % 20 == 0], records, 20
    )
    assert rows(queries.exact_top_k(spark, medium_dir)) == expected
