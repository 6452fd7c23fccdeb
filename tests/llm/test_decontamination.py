import random
import re
from collections import Counter, defaultdict

import pytest

from salelens.llm import queries
from salelens.llm.decontamination import find_contamination
from salelens.operators import frames
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")


def tokenize(text) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items, window_size=10) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window_size + 1, bool(item_tokens))):
            ngram_index[item_tokens[start : start + window_size]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    results = Counter()
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_tokens) - length + 1):
                if doc_tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[doc_tokens[start : start + length]]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id,
            len(doc_tokens),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            item_ids,
            bool(hit_positions),
        ] += 1
    return results


def create_benchmark_df(spark, items):
    return create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_flags_ten_word_overlap_but_not_nine(spark):
    items = [(10, "a b c d e f g h i j k l"), (9, "Short, ITEM")]
    docs = [
        (1, "x A-b_c d,e f\ng h i j y"),
        (2, "a b c d e f g h i x j k l"),
        (3, "short item c d e f g h i j k l"),
    ]
    assert set(
        rows(
            find_contamination(
                create_docs_df(spark, docs), create_benchmark_df(spark, items)
            ),
            *RESULT_COLUMNS,
        )
    ) == {
        (1, 12, 10, tuple(range(1, 11)), ("10",), True),
        (2, 13, 0, (), (), False),
        (3, 12, 12, tuple(range(12)), ("10", "9"), True),
    }


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_winnowing_finds_all_matches_with_tied_hashes(spark, gram):
    rng = random.Random(gram)
    docs = [
        (n, " ".join(rng.choices("aab", k=rng.randint(0, 90)))) for n in range(150)
    ] + [(-1, "a " * 70)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(7, 16)))) for n in range(12)
    ] + [(99, "a " * 10)]
    result_df = find_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, items), gram=gram
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force(docs, items)


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_handles_edge_cases_and_long_texts(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    item_text = random_text(1, 30)
    null_id_text = random_text(2, 12)
    items = [
        (1, item_text),
        (1, item_text),
        (2, item_text),
        (3, None),
        (4, "..."),
        (5, "Éclair"),
        (None, null_id_text),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (3, "clean"),
        (None, item_text),
        (None, "clean"),
        (4, null_id_text),
    ]
    docs += [
        (5, "éclair"),
        (6, "ÉCLAIR_😀a\xa0b\x7f9"),
        (7, f"{random_text(3, 150_000)} {item_text}"),
    ]
    result_df = find_contamination(
        with_clashing_columns(create_docs_df(spark, docs), "n_hit", "item_id"),
        create_benchmark_df(spark, items),
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force(docs, items)
    assert_columns_preserved(result_df)


def test_handles_empty_inputs(spark):
    assert not rows(
        find_contamination(
            create_docs_df(spark, []), create_benchmark_df(spark, [(1, "an item")])
        )
    )
    clean_df = find_contamination(
        create_docs_df(spark, [(1, "a text")]), create_benchmark_df(spark, [])
    )
    assert set(rows(clean_df, *RESULT_COLUMNS)) == {(1, 2, 0, (), (), False)}


def test_query_matches_brute_force(spark, medium_dir):
    reference_rows = brute_force(
        read_stored_rows(medium_dir), read_stored_rows(medium_dir, "benchmark")
    )
    expected = Counter(
        (*row[:3], len(row[4]), sha256(",".join(row[4])), row[5])
        for row in reference_rows
    )
    assert any(row[-1] for row in expected)
    assert rows(queries.benchmark_decontamination(spark, medium_dir)) == expected
