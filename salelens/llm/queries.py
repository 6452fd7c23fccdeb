"""Corpus operators exposed as named queries that take a SparkSession and a directory of `<table>.parquet` tables.

Each query applies one operator to a full table and reports large outputs as SHA-256 hashes, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.decontamination import find_contamination
from salelens.llm.license_scan import scan_licenses
from salelens.llm.line_dedup import drop_common_lines
from salelens.llm.simhash import near_duplicate_groups
from salelens.llm.substring_dedup import remove_repeated_words
from salelens.llm.suffix_array_dedup import remove_repeated_bytes
from salelens.llm.tokenization import round_trip
from salelens.llm.top_k import quantize, top_k_search
from salelens.llm.toxicity.scoring import score_toxicity, train_toxicity_model
from salelens.llm.url_filter import Rule, classify_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a doc_id is in the 20% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping long lines that appear in five or more documents."""
    deduplicated = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the hashes of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that appear in an earlier document."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document; `score` measures how much they restrict reuse."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base_places").cast("long").alias("n_base"),
        F.array_min("base_places.word").alias("first_word"),
        F.array_max("base_places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base_places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`; pages that match no rule are allowed."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
