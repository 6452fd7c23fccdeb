"""Partition texts so that all occurrences of a repeated window are co-located in one small shard for indexing.

A window is a fixed number of consecutive tokens (bytes or words). Its anchor is its minimizer: the smallest hash of
the shorter n-grams it contains. Texts are split into passages, which are runs of windows with the same anchor. Equal
windows have equal anchors, so sharding by anchor puts every occurrence of a window in the same shard, and passages
with a unique anchor can be skipped.

Two techniques keep shards small regardless of how often text repeats. First, only the first and last copy of identical
passages (the representatives, or witnesses) are indexed, and their results are propagated to the other copies. Second,
if an anchor has too many distinct passages, they are searched recursively as separate texts with longer anchors. The
longest anchor covers the whole window, so it has only one distinct passage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from salelens.llm.documents import (
    iter_values,
    select_keyed_texts,
    split_batches_by_bytes,
    text_bytes,
    join_document_results,
)
from salelens.llm.salting import salted_join
from salelens.operators.frames import collect_aggregates
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

PASSAGES_PER_SHARD = 1_000
MAX_PASSAGES_PER_ANCHOR = 2_000

_UNITS_PER_CHUNK = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_KEY_COLUMNS = ("doc_id", "source")
_PASSAGE_KEY_COLUMNS = ("anchor", "digest")
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_units", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)

Spans = list[tuple[int, int]]
# Maps representatives (`shard`, `doc_id`, `source`, `content`) to the `spans` to remove; see `build_match_spans_table`.
Matcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UnitTokenizer:
    """Defines how to split text into tokens (the units of a window), rejoin them, and map each to an integer."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    numbers: Callable[[Sequence], np.ndarray]


BYTES = UnitTokenizer(bytes, bytes, b"", lambda text: np.frombuffer(text, np.uint8))
WORDS = UnitTokenizer(
    bytes.split,
    b" ".join,
    b" ",
    lambda words: np.fromiter(map(xxh3_64_intdigest, words), np.uint64),
)


def remove_matches(
    docs: DataFrame, tokenizer: UnitTokenizer, window: int, match: Matcher, columns: str
) -> DataFrame:
    """Remove the spans that `match` finds in each document's passages.

    `columns` is the DDL schema of the four result columns: the token count, the removed token count, the merged
    removed spans (`start` inclusive, `end` exclusive), and the remaining tokens joined back into text.
    """
    if window < 1:
        raise ValueError("A window must be at least 1 long")
    ship_library(docs.sparkSession)
    texts = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())
    texts = texts.select(
        "doc_id", F.col("version").alias("source"), text_bytes().alias("content")
    )
    anchor_lengths = sorted(
        {math.ceil(window * fraction) for fraction in (0.25, 0.9, 1)}
    )
    match_spans = _PassageSearch(tokenizer, window, match).marks(texts, anchor_lengths)

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(tokenizer, *row)
                for row in zip(iter_values(contents), iter_values(spans))
            ],
            _REMOVAL_RESULT_TYPE,
        )

    results_df = match_spans.withColumnRenamed("source", "version")
    return join_document_results(
        docs,
        results_df,
        lambda result: remove_spans(text_bytes(), result["spans"]).cast(
            f"struct<{columns}>"
        ),
    )


def match_spans_schema(representatives: DataFrame) -> str:
    """Return the DDL schema of the table produced by `build_match_spans_table`."""
    return f"{_text_schema(representatives)}, spans array<struct<start: int, end: int>>"


def build_match_spans_table(
    representatives: pa.Table, spans: Sequence[Spans]
) -> pa.Table:
    """Build a matcher's output from the spans to remove in each representative, with offsets relative to its start."""
    match_spans = representatives.select(_TEXT_KEY_COLUMNS).append_column(
        "spans", pa.array(spans, pa.list_(_SPAN_TYPE))
    )
    return match_spans.filter(pa.array(map(bool, spans), pa.bool_()))


@dataclass(frozen=True)
class _PassageSearch:
    units: UnitTokenizer
    window: int
    match: Matcher

    def marks(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the `spans` of each text with matches in its `content`. Texts are keyed by `doc_id` and a `source` of any type."""
        passages = stage_to_parquet(self._cuts(texts, anchor_lengths[0]))
        anchor_counts = passages.groupBy("anchor").agg(
            F.count("*").alias("n_rows"), F.count_distinct("digest").alias("n_passages")
        )
        anchors = stage_to_parquet(
            anchor_counts.where("n_rows > 1").withColumn(
                "crowded", F.col("n_passages") > MAX_PASSAGES_PER_ANCHOR
            )
        )
        n_candidates, n_representatives, has_skewed_anchors = collect_aggregates(
            anchors,
            "coalesce(sum(n_rows), 0)",
            "coalesce(sum(least(n_rows, 2 * n_passages)), 0)",
            "any(crowded)",
        )
        candidates = stage_to_parquet(
            salted_join(
                passages,
                anchors.drop("n_passages"),
                ["anchor"],
                total_rows=n_candidates,
            )
        )
        representatives = stage_to_parquet(self._witnesses(texts, candidates))

        shard = F.pmod(
            F.xxhash64("source.anchor"),
            F.lit(n_representatives // PASSAGES_PER_SHARD + 1),
        )
        match_spans = self.match(
            representatives.where("NOT source.crowded").withColumn("shard", shard)
        )
        if has_skewed_anchors:
            match_spans = stage_to_parquet(match_spans).unionByName(
                self.marks(representatives.where("source.crowded"), anchor_lengths[1:])
            )
        return _propagate_spans_to_duplicates(match_spans, candidates, n_candidates)

    def _cuts(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the position, anchor and digest of each passage, without its content."""
        tokenizer, window = self.units, self.window

        def split_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "content"):
                passages_by_text = [
                    _split_into_passages(tokenizer, content, window, anchor_length)
                    for content in iter_values(batch["content"])
                ]
                text_keys = batch.select(_TEXT_KEY_COLUMNS).take(
                    np.repeat(
                        np.arange(len(passages_by_text)),
                        [p.shape[1] for p in passages_by_text],
                    )
                )
                yield pa.record_batch(
                    [*text_keys.columns, *np.hstack(passages_by_text)],
                    [*_TEXT_KEY_COLUMNS, "start", "length", *_PASSAGE_KEY_COLUMNS],
                )

        schema = (
            f"{_text_schema(texts)}, start long, length long, anchor long, digest long"
        )
        return texts.mapInArrow(split_passages, schema)

    def _witnesses(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extract the first and last copy of each passage as representative texts, with `source` identifying the passage."""
        tokenizer = self.units
        location = F.struct(*_TEXT_KEY_COLUMNS, "start")
        passages = candidates.groupBy(*_PASSAGE_KEY_COLUMNS, "length", "crowded").agg(
            F.array_distinct(F.array(F.min(location), F.max(location))).alias("places"),
            F.count("*").alias("n_rows"),
        )
        first_doc = F.col("places")[0]["doc_id"]
        is_first = F.col("copy") == 0
        source = F.struct(
            *_PASSAGE_KEY_COLUMNS,
            "crowded",
            "n_rows",
            first_doc.alias("first_doc"),
            is_first.alias("is_first"),
        )
        slices_by_text = (
            passages.select("*", F.posexplode("places").alias("copy", "place"))
            .groupBy(*(F.col("place")[name].alias(name) for name in _TEXT_KEY_COLUMNS))
            .agg(
                F.collect_list(
                    F.struct("place.start", "length", source.alias("role"))
                ).alias("wanted")
            )
        )

        def extract_representatives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "content"):
                contents = []
                for tokens, slices in zip(
                    map(tokenizer.split, iter_values(batch["content"])), batch["wanted"]
                ):
                    starts, lengths = (
                        slices.values.field(name).to_pylist()
                        for name in ("start", "length")
                    )
                    contents += (
                        tokenizer.join(tokens[start : start + length])
                        for start, length in zip(starts, lengths)
                    )
                doc_ids = batch["doc_id"].take(batch["wanted"].value_parent_indices())
                sources = batch["wanted"].flatten().field("role")
                yield pa.record_batch(
                    [doc_ids, sources, pa.array(contents, pa.binary())],
                    [*_TEXT_KEY_COLUMNS, "content"],
                )

        source_type = (
            slices_by_text.schema["wanted"]
            .dataType.elementType["role"]
            .dataType.simpleString()
        )
        schema = f"doc_id long, source {source_type}, content binary"
        return (
            texts.join(slices_by_text.hint("merge"), list(_TEXT_KEY_COLUMNS))
            .dropDuplicates(_TEXT_KEY_COLUMNS)
            .mapInArrow(extract_representatives, schema)
        )


def _propagate_spans_to_duplicates(
    match_spans: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Apply the first representative's spans to copies in its document, and the last representative's spans to all others."""
    is_first = F.col("source.is_first")
    spans_by_passage = match_spans.groupBy(
        *(F.col("source")[name].alias(name) for name in _PASSAGE_KEY_COLUMNS)
    ).agg(
        F.max("source.n_rows").alias("n_rows"),
        F.max("source.first_doc").alias("first_doc"),
        F.max(F.when(is_first, F.col("spans"))).alias("in_first"),
        F.max(F.when(~is_first, F.col("spans"))).alias("in_last"),
    )
    copies = salted_join(
        candidates.drop("length", "crowded"),
        stage_to_parquet(spans_by_passage),
        _PASSAGE_KEY_COLUMNS,
        total_rows=n_candidates,
    )
    spans = F.when(F.col("doc_id") == F.col("first_doc"), F.col("in_first")).otherwise(
        F.col("in_last")
    )
    absolute_span = F.struct(
        *(
            (F.col("start") + F.col("span")[field]).cast("int").alias(field)
            for field in ("start", "end")
        )
    )
    return (
        copies.withColumn("span", F.explode(spans))
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(F.collect_set(absolute_span).alias("spans"))
    )


def _text_schema(texts: DataFrame) -> str:
    return f"doc_id long, source {texts.schema['source'].dataType.simpleString()}"


def _split_into_passages(
    tokenizer: UnitTokenizer, content: bytes, window: int, anchor_length: int
) -> np.ndarray:
    """Return a four-row array of passage starts, lengths, anchors and digests. Each window is in exactly one passage."""
    tokens = tokenizer.split(content)
    passage_chunks = [np.empty((4, 0), np.int64)]
    ngrams_per_window = window - anchor_length + 1
    for offset in range(0, len(tokens) - window + 1, _UNITS_PER_CHUNK):
        token_ids = tokenizer.numbers(
            tokens[offset : offset + _UNITS_PER_CHUNK + window - 1]
        )
        hashes = (
            _reduce_sliding_windows(
                token_ids.astype(np.uint64), anchor_length, _combine_hashes
            )
            * _HASH_MULTIPLIER
        )
        anchors = _reduce_sliding_windows(hashes, ngrams_per_window, np.minimum)
        starts = _passage_starts(hashes, anchors, ngrams_per_window)
        lengths = [
            end - start + window - 1 for start, end in pairwise([*starts, len(anchors)])
        ]
        digests = [
            xxh3_64_intdigest(token_ids[start : start + length])
            for start, length in zip(starts, lengths)
        ]
        passages = np.array(
            [starts, lengths, anchors[starts], digests], np.uint64
        ).view(np.int64)
        passages[0] += offset
        passage_chunks.append(passages)
    return np.hstack(passage_chunks)


def _passage_starts(
    hashes: np.ndarray, anchors: np.ndarray, max_windows: int
) -> list[int]:
    """Return passage start offsets. A new passage starts wherever the anchor changes.

    In periodic text, an anchor can slide out of the window and be replaced by an identical one. Splitting where this
    first happens ensures the anchor is not treated as unique. Further splits limit each passage to `max_windows` windows.
    """
    anchor_changed = anchors[1:] != anchors[:-1]
    (transitions,) = (
        anchor_changed | (hashes[: len(anchor_changed)] == anchors[:-1])
    ).nonzero()
    is_boundary = anchor_changed[transitions]
    is_boundary[:1] = True
    is_boundary[1:] |= anchor_changed[transitions[:-1]]
    boundaries = [0, *(transitions[is_boundary] + 1).tolist(), len(anchors)]
    return [
        start
        for begin, end in pairwise(boundaries)
        for start in range(begin, end, max_windows)
    ]


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _remove_spans(
    tokenizer: UnitTokenizer, content: bytes, spans: list[dict] | None
) -> tuple[int, int, Spans, bytes]:
    tokens = tokenizer.split(content)
    merged_spans = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    boundaries = [
        0,
        *(boundary for span in merged_spans for boundary in span),
        len(tokens),
    ]
    remaining_segments = (
        tokenizer.join(tokens[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    )
    return (
        len(tokens),
        sum(end - start for start, end in merged_spans),
        merged_spans,
        tokenizer.separator.join(remaining_segments),
    )
