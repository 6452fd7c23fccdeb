"""Byte-level deduplication of long substrings repeated anywhere in a corpus, using one run-length index per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salelens.llm.passages import (
    BYTES,
    Spans,
    match_spans_schema,
    build_match_spans_table,
    remove_matches,
)
from salelens.llm.run_length_index import RunLengthIndex

_RESULT_SCHEMA = "n_bytes: long, n_removed: long, removed: array<struct<start: int, end: int>>, kept_bytes: binary"


def remove_repeated_bytes(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches never cross document
    boundaries and are computed on the original input, not on the text left after removal.

    Adds `n_bytes`, `n_removed`, `removed` (the maximal spans, `start` inclusive and `end` exclusive) and `kept_bytes`,
    which is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. All texts, including long ones, are indexed passage by passage. Rows with the same
    doc_id and text count as one document rather than as duplicates, and each gets the same result; different texts
    with the same doc_id are compared as usual. Rows with a null doc_id are excluded from matching and keep all their
    bytes. Empty input returns an empty DataFrame.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        match_lengths = RunLengthIndex(
            shard["content"].to_pylist()
        ).matching_statistics()
        return build_match_spans_table(
            shard, [_maximal_spans(lengths, min_length) for lengths in match_lengths]
        )

    def find_matches(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("shard").applyInArrow(
            match_shard, match_spans_schema(candidates)
        )

    return remove_matches(docs, BYTES, min_length, find_matches, _RESULT_SCHEMA)


def _maximal_spans(lengths: np.ndarray, min_length: int) -> Spans:
    """Return match spans of at least `min_length` bytes, skipping any that is a suffix of the previous match."""
    (starts,) = (lengths >= min_length).nonzero()
    starts = starts[(starts == 0) | (lengths[starts - 1] <= lengths[starts])]
    return list(zip(starts.tolist(), (starts + lengths[starts]).tolist()))
