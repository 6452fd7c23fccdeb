"""Sampling of the training examples used to learn terms and weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.llm.documents import iter_values, text_bytes
from salelens.operators.frames import collect_aggregates
from salelens.sources.scratch import stage_to_parquet

N_MINHASHES = 3

_SHINGLE_BYTES = 24
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=(N_MINHASHES, 1), dtype=np.uint64) | 1
)


def sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return a hash-based sample of labels, capped at `max_examples` so it is safe to broadcast, and its mean label.

    Exact and near duplicates are removed, keeping the smallest doc_id. Otherwise, every benign word in a heavily
    duplicated toxic text would appear toxic.
    """
    sample_hash = F.xxhash64("doc_id")
    candidates = labels.filter(
        F.pmod(sample_hash, F.lit(max(labels.count(), 1))) < max_examples
    )
    sampled = stage_to_parquet(candidates.orderBy(sample_hash).limit(max_examples))

    @F.arrow_udf("array<long>")
    def minhash_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_minhashes(text) for text in iter_values(batch)],
            pa.list_(pa.int64()),
        )

    # Use an outer explode so the optimizer does not add a filter that would evaluate the UDF a second time.
    minhashes = texts.join(F.broadcast(sampled), "doc_id").select(
        "doc_id", F.posexplode_outer(minhash_udf(text_bytes()))
    )
    first_per_bucket = minhashes.groupBy("pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        first_per_bucket.groupBy("doc_id").count().filter(F.col("count") >= N_MINHASHES)
    )
    examples = stage_to_parquet(sampled.join(canonical_ids, "doc_id", "left_semi"))
    (base_rate,) = collect_aggregates(examples, "coalesce(avg(toxic), 0D)")
    return F.broadcast(examples), base_rate


def compute_minhashes(text: bytes) -> np.ndarray:
    """Compute the MinHash signature of a text's byte shingles. Near duplicates very likely share at least one value."""
    padded = text.ljust(_SHINGLE_BYTES)
    byte_windows = np.ndarray(len(padded) - 7, np.uint64, padded, strides=1)
    shingles = (
        byte_windows[:-16] * _HASH_MULTIPLIERS[0] + byte_windows[8:-8]
    ) * _HASH_MULTIPLIERS[0] + byte_windows[16:]
    return ((shingles ^ shingles >> 32) * _HASH_MULTIPLIERS).min(axis=1).view(np.int64)
