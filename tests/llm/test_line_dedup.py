from collections import Counter, defaultdict

from salelens.llm import queries
from salelens.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")
FOOTER = "Subscribe to our newsletter for more of the same"


def brute_force(docs, min_documents=5, min_length=40) -> Counter:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(doc_ids) >= min_documents
    }
    results = Counter()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return results


def test_keeps_common_line_only_in_document_with_highest_id(spark):
    docs = [
        (1, f"one\n{FOOTER}\n"),
        (2, f" \t{FOOTER.upper()}\r\ntwo\n{FOOTER}"),
        (3, FOOTER),
        (4, f"\x0b{FOOTER}\x0c\n\xa0{FOOTER}"),
        (5, f"{FOOTER}\n{FOOTER}"),
    ]
    assert set(
        rows(drop_common_lines(create_docs_df(spark, docs)), *RESULT_COLUMNS)
    ) == {
        (1, 3, 1, "one\n"),
        (2, 3, 2, "two"),
        (3, 1, 1, ""),
        (4, 2, 1, f"\xa0{FOOTER}"),
        (5, 2, 0, f"{FOOTER}\n{FOOTER}"),
    }


def test_thresholds_count_code_points_and_documents(spark):
    min_length_line = "😀" * 40
    short_line = "é" * 39
    rare_line = "r" * 50
    docs = [
        (
            n,
            "\n".join(
                [
                    min_length_line,
                    short_line,
                    ("É" if n % 2 else "é") * 45,
                    *[rare_line] * n,
                ]
            ),
        )
        for n in range(5)
    ]
    result_df = drop_common_lines(create_docs_df(spark, docs))
    assert set(rows(result_df, "doc_id", "n_dropped")) == {
        (n, int(n < 4)) for n in range(5)
    }


def test_handles_edge_cases_skew_and_long_texts(spark):
    docs = [
        (n, f"{random_text(n, 9)}\n{FOOTER}\n{random_text(n % 50, 12)}")
        for n in range(600)
    ]
    docs += [
        (700, None),
        (701, ""),
        (None, FOOTER),
        (None, None),
        docs[0],
        docs[0],
        (1, f"{FOOTER}\nanother text"),
    ]
    docs += [(-5, "\n".join([FOOTER, "mine"] * 50_000))] + [
        (702, random_text(999, 20))
    ] * 6
    result_df = drop_common_lines(
        with_clashing_columns(create_docs_df(spark, docs), "n_lines", "kept_text")
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force(docs)
    assert_columns_preserved(result_df)


def test_handles_empty_input(spark):
    assert not rows(drop_common_lines(create_docs_df(spark, [])), *RESULT_COLUMNS)


def test_query_matches_brute_force(spark, medium_dir):
    expected = Counter(
        (*row[:3], sha256(row[3])) for row in brute_force(read_stored_rows(medium_dir))
    )
    assert rows(queries.line_dedup(spark, medium_dir)) == expected
