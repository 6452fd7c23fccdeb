import re
from collections import Counter

import pytest

from salelens.llm import queries
from salelens.llm.license_expressions import MalformedExpressionError, evaluate
from salelens.llm.license_scan import (
    BASE_PHRASES,
    NOTICE_PHRASES,
    LicenseScanner,
    scan_licenses,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    read_stored_rows,
    with_clashing_columns,
)

# The license notices and SPDX tags in this file are synthetic test data; they don't license anything.
SCANNER = LicenseScanner(BASE_PHRASES, NOTICE_PHRASES)


def brute_force(text) -> tuple[int, tuple]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase_words, label in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    return len(words), tuple(matches)


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("mit", "mit", 0.25),
        ("gpl-2.0+ or mit", "gpl mit", 0.25),
        ("gpl-3.0-or-later and mit", "gpl mit", 0.7),
        ("mit or mpl-2.0 and agpl-3.0-only", "agpl mit mpl", 0.25),
        ("(mit or mpl-2.0) and agpl-3.0-only", "agpl mit mpl", 0.8),
        (
            "cc0-1.0 and gpl-2.0-only with classpath-exception-2.0",
            "cc0 gpl with-exception",
            0.5,
        ),
        ("gpl-2.0-only with font-exception-2.0", "gpl with-exception", 0.7),
        ("licenseref-house or cc-by-sa-4.0", "cc-by-sa unknown-license", 0.7),
        ("mitten", "unknown-license", 0.9),
        ("bsd-3-clause */ or gpl-2.0", "bsd", 0.25),
        ("isc. and so on", "isc", 0.25),
        ("lgpl-2.1\nor mit", "lgpl", 0.5),
        pytest.param("(" * 5000 + "mit" + ")" * 5000, "mit", 0.25, id="deep"),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    terms, _ = evaluate(expression)
    assert (sorted(terms.labels), terms.restriction) == (labels.split(), restriction)


@pytest.mark.parametrize(
    "expression",
    ["", "or mit", "mit and", "(mit", "()", "mit or or isc", "(mit or isc) with x"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate(expression)


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("Permit license; MIT licenses; émit license", "", 0.0),
        ("Licensed under CC BY-NC 4.0.", "cc-by cc-by-nc", 0.9),
        (
            "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0",
            "cc-by cc-by-nc mit",
            0.25,
        ),
        (
            "SPDX-License-Identifier: MIT\nAll rights\nreserved",
            "all-rights-reserved mit",
            1.0,
        ),
        (
            "SPDX-License-Identifier: MIT. All rights reserved.",
            "all-rights-reserved mit",
            1.0,
        ),
        (
            "SPDX-License-Identifier: ISC SPDX-License-Identifier: MPL-2.0",
            "isc mpl",
            0.5,
        ),
        ("SPDX-License-Identifier: (MIT OR", "malformed-tag", 0.9),
        ("SPDX-License-Identifier", "malformed-tag", 0.9),
    ],
)
def test_scan_returns_labels_and_restriction(text, labels, restriction):
    result = SCANNER.scan(text.encode())
    assert (result["labels"], result["restriction"]) == (labels.split(), restriction)


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "MIT license"),
        (3, "cc cc by cc-BY"),
        (3, "cc cc by cc-BY"),
        (4, "?!"),
    ]
    docs += [
        (5, "GNU_general\x00public\x7flicense: apache  License"),
        (6, f"{random_text(0, 200_000)} mit\nlicense"),
    ]
    result_df = scan_licenses(
        with_clashing_columns(create_docs_df(spark, docs), "labels", "n_words")
    )
    assert rows(result_df, "doc_id", "n_words", "base_places") == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in docs
    )
    assert_columns_preserved(result_df)
    assert not rows(scan_licenses(create_docs_df(spark, [])))


def test_query_matches_brute_force(spark, medium_dir):
    text_by_id = dict(read_stored_rows(medium_dir))
    result_rows = queries.license_scan(spark, medium_dir).collect()
    assert len(result_rows) == len(text_by_id) and any(
        row.n_base for row in result_rows
    )
    for row in result_rows:
        n_words, matches = brute_force(text_by_id[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
