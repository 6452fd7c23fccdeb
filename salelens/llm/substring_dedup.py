"""Word-level substring deduplication against earlier documents, using one suffix automaton per reference shard."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from salelens.llm.passages import (
    WORDS,
    Spans,
    match_spans_schema,
    build_match_spans_table,
    remove_matches,
)
from salelens.llm.suffix_automaton import SuffixAutomaton
from salelens.operators.frames import collect_aggregates

# Automaton size is linear in the text size: for prose, about seven times the text once pickled.
MAX_BROADCAST_TEXT_BYTES = 8 * 2**20

_RESULT_SCHEMA = "n_words: long, n_removed: long, removed: array<struct<start: int, end: int>>, kept_text: string"


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    max_broadcast_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also appears in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalization. The first document to contain a sequence
    keeps all of its occurrences. Matches are computed on the original input, not on the text left after removal.

    The references are the first occurrences of all candidate duplicate passages. Executors build one automaton per
    reference shard. If the references total at most `max_broadcast_text_bytes`, the automata are broadcast and passages
    are matched in their existing partitions. Otherwise, passages are shuffled to the task that builds their automaton.

    Adds `n_words`, `n_removed`, `removed` (the maximal spans as word offsets, `start` inclusive and `end` exclusive)
    and `kept_text`, the remaining words joined by single spaces.

    Null or empty text has no words. All texts, including long ones, are matched passage by passage. Rows that share a
    doc_id are not deduplicated against each other, and each gets the result for its own text. Rows with a null doc_id
    are excluded from matching and keep all their words. Empty input returns an empty DataFrame.
    """

    def find_matches(candidates: DataFrame) -> DataFrame:
        references = candidates.filter("source.is_first")
        (n_bytes,) = collect_aggregates(
            references, "coalesce(sum(octet_length(content)), 0)"
        )
        if n_bytes <= max_broadcast_text_bytes:
            return _match_by_broadcast(references, candidates, min_words)

        def match_shard(shard: pa.Table) -> pa.Table:
            return _match_passages(_automaton(shard), shard, min_words)

        return candidates.groupBy("shard").applyInArrow(
            match_shard, match_spans_schema(candidates)
        )

    return remove_matches(docs, WORDS, min_words, find_matches, _RESULT_SCHEMA)


def _match_by_broadcast(
    references: DataFrame, candidates: DataFrame, min_words: int
) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_automaton(shard))],
            }
        )

    automata_df = references.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    automata = candidates.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, row_indices in groupby(
                range(len(batch)), batch["shard"].to_pylist().__getitem__
            ):
                passages = pa.table(batch.take(list(row_indices)))
                yield from _match_passages(
                    pickle.loads(automata.value[shard_id]), passages, min_words
                ).to_batches()

    return candidates.sortWithinPartitions("shard").mapInArrow(
        match_batches, match_spans_schema(candidates)
    )


def _automaton(shard: pa.Table) -> SuffixAutomaton:
    references = shard.filter(shard["source"].combine_chunks().field("is_first"))
    return SuffixAutomaton(_tokenize_passages(references))


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.Table, min_words: int
) -> pa.Table:
    match_lengths = (
        automaton.matching_statistics(words, before=doc_id)
        for doc_id, words in _tokenize_passages(passages)
    )
    return build_match_spans_table(
        passages, [_maximal_spans(lengths, min_words) for lengths in match_lengths]
    )


def _tokenize_passages(passages: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    return zip(
        passages["doc_id"].to_pylist(),
        map(bytes.split, passages["content"].to_pylist()),
    )


def _maximal_spans(lengths: Iterable[int], min_words: int) -> Spans:
    """Return match spans of at least `min_words` words, keeping the last (longest) span for each start offset."""
    return list(
        {
            end - length: end
            for end, length in enumerate(lengths, 1)
            if length >= min_words
        }.items()
    )
