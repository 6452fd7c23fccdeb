"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salelens.llm.components import connected_components
from salelens.llm.documents import (
    iter_values,
    select_keyed_texts,
    text_bytes,
    unique_column_name,
)
from salelens.llm.pivot_search import find_near_duplicate_edges
from salelens.llm.salting import salted_join
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

HASH_SEED = 42

_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a UTF-8 text's fingerprint as a signed integer. A bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Text is split on ASCII whitespace and only A-Z is lowercased. Shingles are weighted by frequency, and a text with
    fewer than `shingle_words` words forms a single shingle. Tied bits are set to 0.

    Returns one row per doc_id with its `fingerprint` and `component_id`, the smallest doc_id in its group.

    Null, empty or blank text has fingerprint 0 and is linked as usual. Long texts are not truncated. Rows that share
    a doc_id are treated as one document with their minimum fingerprint. Rows with a null doc_id are dropped.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance between 0 and 16"
        )

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    ship_library(docs.sparkSession)
    hashed = (
        select_keyed_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("fingerprint", simhash_udf(text_bytes()))
    )
    doc_fingerprints = stage_to_parquet(
        hashed.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = stage_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(find_near_duplicate_edges(nodes, max_distance))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", "n_rows", F.coalesce("target", "node").alias("component_id")
    )
    doc_groups = salted_join(
        doc_fingerprints, groups, ["fingerprint"], total_rows=doc_fingerprints.count()
    )
    return doc_groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `near_duplicate_groups`, preserving all columns.

    If several rows have that doc_id, one with the smallest text is kept. All rows with a null doc_id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = stage_to_parquet(
        groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    )
    row_number_col = unique_column_name(docs, "place")
    ranked = docs.join(
        canonical_ids.hint("merge"),
        docs["doc_id"] == canonical_ids["doc_id"],
        "left_semi",
    ).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return (
        ranked.filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .union(docs.filter(F.col("doc_id").isNull()))
    )
