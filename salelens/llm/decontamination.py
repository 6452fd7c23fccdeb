"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, 2003).
Identical windows have identical fingerprints, so joining on fingerprints has no false negatives. Adjacent windows
usually share a fingerprint, so a document has far fewer fingerprints than windows. Each hit is then expanded to the
full windows around it, which are compared word by word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salelens.llm.documents import (
    TEXT_KEY,
    ascii_lower,
    select_keyed_texts,
    let,
    named_struct,
    index_range,
    text_or_empty,
    join_document_results,
)
from salelens.operators.frames import broadcast_if_small
from salelens.sources.scratch import stage_to_parquet

# Digits, ASCII letters and all non-ASCII characters.
_WORD = r"[\p{Alnum}\P{ASCII}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find where documents match `window` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window` is treated as one window. `gram`, the number of words per hash, affects performance but not the result.

    Adds `n_words`, `n_hit` (number of words in any matched window), `hit_words` (their zero-based positions),
    `item_ids` (the matched items, as sorted strings) and `contaminated`.

    Null or empty text has no words: such a document is not flagged, and such an item matches nothing. Runtime is
    linear in text length. Each document row is evaluated on its own text, even if its doc_id is duplicated or null.
    Item IDs are deduplicated; an item with a null ID is matched but not listed. An empty benchmark flags no
    documents, and empty `docs` produces an empty result.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    windows = stage_to_parquet(_benchmark_windows(benchmark, window, gram))
    short_lengths = sorted(
        length
        for (length,) in windows.select("length").distinct().collect()
        if length < window
    )
    fingerprints = broadcast_if_small(windows.select("fingerprint").distinct())
    hits = _winnow_fingerprints(
        select_keyed_texts(docs), window, gram, short_lengths
    ).join(fingerprints, "fingerprint", "left_semi")
    matches = _expand_hits_to_windows(hits).join(
        broadcast_if_small(windows.select("quote", "item_id").distinct()), "quote"
    )
    matches_by_doc = matches.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("spans"),
        F.collect_set("item_id").alias("item_ids"),
    )
    docs_with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    )
    return join_document_results(
        docs_with_counts, matches_by_doc, _build_contamination_result, likely_few=True
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _word_hashes() -> Column:
    return F.transform("words", lambda word: F.xxhash64(ascii_lower(word)))


def _join_normalized_words(words: Column) -> Column:
    return ascii_lower(F.array_join(words, " "))


def _ngram_hash(start: Column, gram: int) -> Column:
    return F.xxhash64(F.slice("hashes", start + 1, gram))


def _ngram_hashes(gram: int) -> Column:
    return F.transform(
        index_range(F.size("hashes") - gram + 1), lambda start: _ngram_hash(start, gram)
    )


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per item window with its `length`, normalized text (`quote`) and `fingerprint`."""

    def build_sliding_windows(words: Column) -> Column:
        n_windows = F.greatest(
            F.size(words) - window + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(n_windows), lambda start: F.slice(words, start + 1, window)
        )

    windows = benchmark.select(
        "item_id",
        F.explode(let(_words(text_or_empty()), build_sliding_windows)).alias("words"),
    )
    # Items shorter than the window cannot be winnowed, so hash each as a single n-gram.
    fingerprint = F.when(F.size("words") < window, F.xxhash64("hashes"))
    return windows.withColumn("hashes", _word_hashes()).select(
        F.col("item_id").cast("string"),
        F.size("words").alias("length"),
        _join_normalized_words(F.col("words")).alias("quote"),
        fingerprint.otherwise(F.array_min(_ngram_hashes(gram))).alias("fingerprint"),
    )


def _winnow_fingerprints(
    texts: DataFrame, window: int, gram: int, short_lengths: Sequence[int]
) -> DataFrame:
    """Return a row per newly selected fingerprint, with the `passage` spanning the `length`-word windows it may cover.

    Minimums are computed on exploded positions rather than in higher-order functions, because Spark generates code
    for the former, without copying the arrays, but interprets the latter.
    """
    start = F.col("start")
    remaining_words = F.size("hashes") - F.col("start")
    grams_per_window = window - gram + 1
    min_hash = F.array_min(F.slice("grams", start + 1, grams_per_window))
    is_new_minimum = (
        (start == 0)
        | (F.get("grams", start - 1) <= min_hash)
        | (F.get("grams", start + grams_per_window - 1) == min_hash)
    )
    fingerprints = F.array(
        F.when((remaining_words >= window) & is_new_minimum, min_hash),
        *(
            F.when(remaining_words >= length, _ngram_hash(start, length))
            for length in short_lengths
        ),
    )
    length, passage_length = (
        F.lit([full_length, *short_lengths])[F.col("kind")]
        for full_length in (window, window + grams_per_window - 1)
    )
    # The outer explode keeps the optimizer from adding a filter that would compute the hashes a second time.
    return (
        texts.select(*TEXT_KEY, _words(F.col("text")).alias("words"))
        .withColumn("hashes", _word_hashes())
        .withColumn("grams", _ngram_hashes(gram))
        .select("*", F.posexplode_outer("hashes").alias("start", "first_hash"))
        .select("*", F.posexplode(fingerprints).alias("kind", "fingerprint"))
        .filter(F.col("fingerprint").isNotNull())
        .withColumns(
            {"length": length, "passage": F.slice("words", start + 1, passage_length)}
        )
        .select(*TEXT_KEY, "start", "fingerprint", "length", "passage")
    )


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Explode each hit's passage into full windows, with the positions of their `first` and `last` words."""
    length, offset = F.col("length"), F.col("offset")
    return hits.withColumn(
        "offset", F.explode(index_range(F.size("passage") - length + 1))
    ).select(
        *TEXT_KEY,
        (F.col("start") + offset).alias("first"),
        (F.col("start") + offset + length - 1).alias("last"),
        _join_normalized_words(F.slice("passage", offset + 1, length)).alias("quote"),
    )


def _build_contamination_result(found: Column) -> Column:
    matched_positions = F.flatten(
        F.transform(
            found["spans"], lambda span: F.sequence(span["first"], span["last"])
        )
    )
    hit_words = F.coalesce(F.sort_array(F.array_distinct(matched_positions)), F.array())
    return named_struct(
        {
            "n_hit": F.size(hit_words).cast("long"),
            "hit_words": hit_words,
            "item_ids": F.coalesce(F.sort_array(found["item_ids"]), F.array()),
            "contaminated": found.isNotNull(),
        }
    )
