"""Remove boilerplate by deduplicating lines shared by many documents, using only built-in Spark functions."""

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
from salelens.llm.salting import salted_join
from salelens.sources.scratch import stage_to_parquet

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# Identify each line by two 64-bit hashes, since a single hash would collide across billions of lines.
_LINE_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents, keeping them only in the one with the largest doc_id.

    Texts are split on line feeds. Lines are compared by a normalized key, with surrounding ASCII whitespace trimmed
    and A-Z lowercased. Lines whose key is shorter than `min_length` code points are never dropped.

    Adds `n_lines` (before deduplication), `n_dropped` and `kept_text` (the remaining lines in their original order).

    Null or empty text counts as one empty line, and a text with all lines dropped becomes empty. Runtime is linear in
    text length. Rows that share a doc_id count as one document, but each gets the result for its own text. Rows with
    a null doc_id are not counted and keep all their lines. Empty input produces empty output.
    """
    line_hashes = stage_to_parquet(_hash_lines(docs, min_length))
    common_lines = stage_to_parquet(
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").alias("keeper"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.col("n_docs") >= min_documents)
    )
    dropped_positions = (
        salted_join(line_hashes, common_lines, _LINE_HASH_COLUMNS)
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    return join_document_results(
        docs, dropped_positions, lambda result: _build_dedup_result(result["positions"])
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and key hashes of each line that meets `min_length`, so line text is never shuffled."""
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    lines = texts.select(
        *TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    keyed_lines = lines.filter(F.length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in _LINE_HASH_COLUMNS]
    return keyed_lines.select(*TEXT_KEY, "position", *hashes)


def _build_dedup_result(dropped_positions: Column) -> Column:
    text = text_or_empty()

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            index_range(F.size(lines)), dropped_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return named_struct(
        {
            "n_lines": F.size(F.split(text, "\n")).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
                "long"
            ),
            "kept_text": F.when(dropped_positions.isNull(), text).otherwise(
                let(F.split(text, "\n"), join_remaining_lines)
            ),
        }
    )
