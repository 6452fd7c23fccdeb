"""Shared helpers for document operators: text keys, joining results back to documents, and text expressions."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salelens.operators.frames import broadcast_if_small
from salelens.sources.scratch import stage_to_parquet

# `version` distinguishes texts that share a doc_id, so offsets computed for one are never applied to another.
TEXT_KEY = ("doc_id", "version")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, `version` and a non-null `text`, to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("version"),
        text_or_empty().alias("text"),
    )


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Column],
    likely_few: bool = False,
) -> DataFrame:
    """Add result columns to the documents by left-joining `results_df`, which has at most one row per `TEXT_KEY`.

    `build_columns` maps a document's result struct (null if unmatched) to a struct of the new columns.
    If `likely_few` is set, the results are measured and broadcast if small. Otherwise they are never broadcast:
    position arrays compress so well that the planner, which estimates from file size, would broadcast far too much data.
    """
    result_name = unique_column_name(docs, "findings")
    version_name = unique_column_name(docs, "version")
    results_df = (
        broadcast_if_small(results_df)
        if likely_few
        else stage_to_parquet(results_df).hint("merge")
    )
    result_col = F.col(result_name)
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        F.col(version_name) == result_col["version"]
    )
    joined_df = docs.withColumn(version_name, _text_hash()).join(
        results_df.select(F.struct("*").alias(result_name)), join_condition, "left"
    )
    return with_struct_fields(joined_df, build_columns(result_col)).drop(
        result_name, version_name
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or updates `text`. Return only the input columns, unaffected by name collisions."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    return (
        transform(packed_df)
        .select(F.col("original").withField("text", F.col("text")).alias("result"))
        .select("result.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1. Unlike `sequence`, it is empty rather than descending if `count` < 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster than `translate`, but is equivalent only for ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def iter_values(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert Arrow values to Python objects, to avoid holding a batch of long texts in memory twice."""
    return (value.as_py() for value in values)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` of text in `column`, to bound memory usage."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // target_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())
