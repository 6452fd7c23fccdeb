"""Test the byte- and word-level deduplication operators and their indexes against brute-force window comparison."""

import random
from collections import Counter
from itertools import groupby

import pytest

from salelens.llm import passages, queries
from salelens.llm.run_length_index import RunLengthIndex
from salelens.llm.substring_dedup import MAX_BROADCAST_TEXT_BYTES, remove_repeated_words
from salelens.llm.suffix_array_dedup import remove_repeated_bytes
from salelens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)

BYTE_RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed", "kept_bytes")
WORD_RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "removed", "kept_text")


def sliding_windows(text, length):
    return (text[start : start + length] for start in range(len(text) - length + 1))


def remove_repeated_spans(text, length, is_repeated) -> tuple:
    """Return the token (byte or word) count, removed token count, removed spans and retained tokens."""
    removal_mask, span_end = [], 0
    for pos in range(len(text)):
        if pos + length <= len(text) and is_repeated(text[pos : pos + length]):
            span_end = pos + length
        removal_mask.append(pos < span_end)
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
        if is_removed
    ]
    retained = [
        token for token, is_removed in zip(text, removal_mask) if not is_removed
    ]
    return (
        len(text),
        sum(removal_mask),
        tuple((run[0], run[-1] + 1) for run in runs),
        retained,
    )


def brute_force_byte_dedup(docs, length) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window
        for doc_id, text in set(texts)
        if doc_id is not None
        for window in sliding_windows(text, length)
    )
    results = Counter()
    for doc_id, text in texts:
        *stats, retained = remove_repeated_spans(
            text, length, lambda window: doc_id is not None and counts[window] > 1
        )
        results[doc_id, *stats, bytes(retained)] += 1
    return results


def brute_force_word_dedup(docs, length) -> Counter:
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in docs]
    texts_with_id = sorted(
        (text for text in texts if text[0] is not None), reverse=True
    )
    first_doc_ids = {
        window: doc_id
        for doc_id, words in texts_with_id
        for window in sliding_windows(words, length)
    }
    results = Counter()
    for doc_id, words in texts:
        *stats, retained = remove_repeated_spans(
            words,
            length,
            lambda window: doc_id is not None and first_doc_ids[window] < doc_id,
        )
        results[doc_id, *stats, b" ".join(retained).decode()] += 1
    return results


def build_edge_case_corpus() -> list:
    """Build a corpus with random repeats, a shared passage, duplicates, periodic and long texts, and null or empty values."""
    rng = random.Random(0)
    passage = random_text(0, 14)
    docs = [
        (n, "".join(rng.choices(["a ", "b\n", "é\t"], k=rng.randint(0, 40))))
        for n in range(60)
    ]
    docs += [
        (n, f"{random_text(n, 6)} {passage} {random_text(-n - 1000, 6)}")
        for n in range(100, 140)
    ]
    docs += [(n, random_text(200, 20)) for n in range(200, 500)]
    docs += [
        (600, "ha " * 200),
        (601, random_text(601, 9) * 3),
        (602, random_text(602, 9)),
        (602, random_text(602, 9)),
    ]
    docs += [
        (603, None),
        (604, ""),
        (None, passage),
        (None, None),
        (5, passage),
        (-7, f"x\xa0{passage}"),
    ]
    return [*docs, (700, f"{random_text(700, 50_000)} {passage}")]


def test_run_length_index_finds_longest_match_at_another_position():
    rng = random.Random(1)
    for _ in range(200):
        texts = [
            bytes(rng.choices(b"\x00\x01\xff", k=rng.randint(0, 25)))
            for _ in range(rng.randint(1, 5))
        ]
        texts += texts[: rng.randint(0, 2)]
        counts = Counter(
            window
            for text in texts
            for n in range(1, 26)
            for window in sliding_windows(text, n)
        )
        for text, lengths in zip(
            texts, RunLengthIndex(texts).matching_statistics(), strict=True
        ):
            n = len(text)
            assert list(lengths) == [
                sum(counts[text[start : end + 1]] > 1 for end in range(start, n))
                for start in range(n)
            ]


def test_near_duplicates_add_few_runs_to_large_index():
    text = random_text(0, 100).encode()
    index = RunLengthIndex([text + str(n).encode() for n in range(4000)])
    assert index.n_runs < 0.02 * 4000 * len(text)
    assert all(lengths[0] >= len(text) for lengths in index.matching_statistics())


def test_suffix_automaton_matches_only_earlier_documents():
    rng = random.Random(2)
    for _ in range(300):
        doc_ids = rng.choices(range(-2, 4), k=6)
        texts = [
            (doc_id, tuple(rng.choices([b"a", b"b"], k=rng.randint(0, 14))))
            for doc_id in doc_ids
        ]
        automaton = SuffixAutomaton(texts[1:])
        for doc_id, words in texts:
            references = [text for other_id, text in texts[1:] if other_id < doc_id]
            earlier_windows = {
                window
                for text in references
                for n in range(15)
                for window in sliding_windows(text, n)
            }
            expected = [
                sum(words[start:end] in earlier_windows for start in range(end))
                for end in range(1, len(words) + 1)
            ]
            assert list(automaton.matching_statistics(words, doc_id)) == expected


def test_duplicate_windows_share_non_unique_anchor():
    rng = random.Random(4)
    for _ in range(2000):
        text = bytes(rng.choices(b"ab", k=rng.randint(1, 6))) * 9 + bytes(
            rng.choices(b"ab", k=9)
        )
        text = text[rng.randint(0, 20) :][: rng.randint(12, 40)]
        starts, lengths, anchors, _ = passages._split_into_passages(
            passages.BYTES, text, 12, 3
        ).tolist()
        window_anchors = [
            (window, a)
            for start, n, a in zip(starts, lengths, anchors)
            for window in sliding_windows(text[start : start + n], 12)
        ]
        assert [window for window, _ in window_anchors] == list(
            sliding_windows(text, 12)
        )
        assert len(set(window_anchors)) == len(dict(window_anchors))
        assert all(
            anchors.count(anchor) > 1
            for (_, anchor), n in Counter(window_anchors).items()
            if n > 1
        )


def test_byte_dedup_at_min_length_boundary(spark):
    rng = random.Random(3)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (400, 399)
    )
    docs = [
        (1, f"1{at_threshold}2{below_threshold}3"),
        (2, f"4{below_threshold}5{at_threshold}"),
        (3, "z" * 401),
        (4, "y" * 400),
    ]
    docs += [(5, at_threshold[:200]), (6, at_threshold[200:])]
    assert set(
        rows(remove_repeated_bytes(create_docs_df(spark, docs)), "doc_id", "removed")
    ) == {
        (1, ((1, 401),)),
        (2, ((401, 801),)),
        (3, ((0, 401),)),
        (4, ()),
        (5, ()),
        (6, ()),
    }


def test_byte_dedup_handles_edge_cases_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(passages, "MAX_PASSAGES_PER_ANCHOR", 8)
    monkeypatch.setattr(passages, "PASSAGES_PER_SHARD", 200)
    docs = build_edge_case_corpus()
    result = remove_repeated_bytes(
        with_clashing_columns(create_docs_df(spark, docs), "source", "removed"),
        min_length=24,
    )
    assert rows(result, *BYTE_RESULT_COLUMNS) == brute_force_byte_dedup(docs, 24)
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("broadcast_limit", "per_anchor"), [(MAX_BROADCAST_TEXT_BYTES, 2000), (0, 8)]
)
def test_word_dedup_handles_edge_cases(spark, monkeypatch, broadcast_limit, per_anchor):
    monkeypatch.setattr(passages, "MAX_PASSAGES_PER_ANCHOR", per_anchor)
    docs = build_edge_case_corpus()
    result = remove_repeated_words(
        with_clashing_columns(create_docs_df(spark, docs), "content", "n_words"),
        6,
        broadcast_limit,
    )
    assert rows(result, *WORD_RESULT_COLUMNS) == brute_force_word_dedup(docs, 6)
    assert_columns_preserved(result)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert not rows(operator(create_docs_df(spark, [])))


def test_byte_query_matches_brute_force(spark, small_dir):
    expected = brute_force_byte_dedup(read_stored_rows(small_dir), 400)
    assert any(row[2] for row in expected)
    assert rows(queries.suffix_array_dedup(spark, small_dir)) == {
        (*r[:3], len(r[3]), sha256(r[4])): 1 for r in expected
    }


def test_byte_query_measures_passage_length_in_bytes_not_words(spark, tmp_path):
    # Synthetic passages of 80 words each, 399 and 400 bytes long.
    short, long = (
        " ".join(f"{letter}{n:03}" for n in range(80)) + suffix
        for letter, suffix in (("a", ""), ("b", "."))
    )
    texts = [
        f"<{short}>",
        f"({short})",
        f"<{long}>",
        f"({long})",
        "nothing repeats here",
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(
        queries.suffix_array_dedup(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
    )
    assert actual == Counter(
        [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400), (4, 20, 0)]
    )


def test_word_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_word_dedup(read_stored_rows(medium_dir), 50)
    assert any(row[2] for row in expected)
    assert rows(queries.substring_dedup(spark, medium_dir)) == {
        (*row[:3], sha256(row[4])): 1 for row in expected
    }
