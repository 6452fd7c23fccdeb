"""Detect license notices and SPDX tags in documents with a single Aho-Corasick pass over their words."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from salelens.llm.documents import iter_values, text_bytes, with_struct_fields
from salelens.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    MalformedExpressionError,
    LicenseTerms,
    evaluate,
)
from salelens.shipping import ship_library

# Phrases whose match positions are reported, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional license names and boilerplate phrases. These add labels, but their positions are not reported.
NOTICE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

_SPDX_TAG = "spdx license identifier"
_MALFORMED_TERMS = LicenseTerms(
    frozenset(["malformed-tag"]), RESTRICTION_SCORES[UNKNOWN]
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "base_places",
            pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])),
        ),
        ("labels", pa.list_(pa.string())),
        ("restriction", pa.float64()),
    ]
)


class LicenseScanner:
    """Scans one text at a time. Bytes are decoded as Latin-1, which accepts any input and preserves byte offsets."""

    def __init__(
        self, base_phrases: Mapping[str, str], notice_phrases: Mapping[str, str]
    ):
        self._automaton = ahocorasick.Automaton()
        for kind, phrases in (
            ("notice", notice_phrases),
            ("base", base_phrases),
            ("tag", {_SPDX_TAG: ""}),
        ):
            for phrase, label in phrases.items():
                if not (
                    words := phrase.encode().translate(_NORMALIZATION_TABLE).split()
                ):
                    raise ValueError(f"The phrase {phrase!r} has no words")
                self._automaton.add_word(
                    _join_padded_words(words), (kind, len(words), label)
                )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Return the `scan_licenses` result fields for one text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        base_matches = []
        tag_ends = set()
        phrase_matches = set()
        for kind, first_word, last_word, label in self._matches(
            _join_padded_words(words)
        ):
            if kind == "tag":
                tag_ends.add(last_word)
                continue
            if kind == "base":
                base_matches.append((first_word, label))
            phrase_matches.add((first_word, label))
        tags = list(_parse_spdx_tags(text, tag_ends)) if tag_ends else []
        # A phrase inside a tag, such as "CC-BY" in "MIT OR CC-BY-NC-4.0", is scored only as part of the expression.
        tag_word_indices = {index for _, word_range in tags for index in word_range}
        restrictions = [
            RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
            for index, label in phrase_matches
            if index not in tag_word_indices
        ]
        return {
            "n_words": len(words),
            "base_places": sorted(base_matches),
            "labels": sorted(
                {label for _, label in phrase_matches}.union(
                    *(terms.labels for terms, _ in tags)
                )
            ),
            "restriction": max(
                restrictions + [terms.restriction for terms, _ in tags], default=0.0
            ),
        }

    def _matches(self, padded_text: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield (kind, first word index, last word index, label) for every match, including overlapping ones."""
        prev_offset, n_words_seen = 0, 0
        for end_offset, (kind, length, label) in self._automaton.iter(padded_text):
            n_words_seen += padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield kind, n_words_seen - length, n_words_seen - 1, label


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so phrases match only on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_spdx_tags(
    text: bytes, tag_ends: set[int]
) -> Iterator[tuple[LicenseTerms, range]]:
    """Yield the terms and word range of each tag's expression, given the index of each tag's last word."""
    lower_text = text.lower().decode("latin-1")
    word_ends = [
        word.end()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    ]
    for last_word in tag_ends:
        try:
            terms, end = evaluate(
                lower_text,
                word_ends[last_word] + lower_text.startswith(":", word_ends[last_word]),
            )
        except MalformedExpressionError:
            terms, end = _MALFORMED_TERMS, word_ends[last_word]
        yield terms, range(last_word + 1, bisect_right(word_ends, end))


def scan_licenses(
    docs: DataFrame,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    notice_phrases: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Find the licence phrases and `SPDX-License-Identifier` tags in every `text`, without a shuffle.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z in lower case. A phrase matches
    where its words stand consecutively, whatever separates them. Both mappings go from phrase to label.

    Adds `n_words`, `base_places` (the first `word`, from 0, and the `label` of each match of a base phrase, in order),
    `labels` (of all phrases and tags, distinct and sorted) and `restriction`: that of the strictest notice or tag,
    from 0 for none to 1 for all rights reserved. A tag that can't be read gets the label `malformed-tag`.

    A null or empty text has no words and no findings. The work is linear in the length of a text. Each row is scanned
    on its own, repeated or not, and no other column is read. No rows give no rows.
    """
    ship_library(docs.sparkSession)
    scanner = LicenseScanner(base_phrases, notice_phrases)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in iter_values(texts)], _SCAN_RESULT_TYPE
        )

    return with_struct_fields(docs, scan(text_bytes()))
