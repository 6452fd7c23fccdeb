"""Corpus preprocessing: filter toxic documents, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output and the data directory. Its result is written as Parquet to
the shared checkpoint directory before the next stage reads it, so executor loss never forces a full stage recompute.

All stages except the last preserve their input columns, regardless of name. Null, empty and long texts, ties and
duplicate rows are handled as documented by each operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.decontamination import find_contamination
from salelens.llm.documents import apply_preserving_columns
from salelens.llm.line_dedup import drop_common_lines
from salelens.llm.queries import read_table, training_labels
from salelens.llm.simhash import drop_near_duplicates
from salelens.llm.tokenization import round_trip
from salelens.llm.toxicity.scoring import drop_toxic, train_toxicity_model
from salelens.session import build_session
from salelens.sources.scratch import stage_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and training labels, then drop documents classified as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` if present. All rows are retained and null text stays null."""
    cleaned_text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    cleaned_df = apply_preserving_columns(
        docs, lambda df: drop_common_lines(df).withColumn("text", cleaned_text)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `ids` (token IDs), `n_tokens` and `round_trips` (whether the IDs decode to the original text)."""
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    tokens_df = round_trip(docs).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "round_trips": round_trips}
    )
    return tokens_df.drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
