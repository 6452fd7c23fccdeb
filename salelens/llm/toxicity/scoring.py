"""Toxicity model training and document scoring. Document text is never shuffled."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salelens.llm.documents import (
    named_struct,
    split_batches_by_bytes,
    text_or_empty,
    with_struct_fields,
)
from salelens.llm.toxicity.classifier import (
    FEATURES_TYPE,
    Classifier,
    Featurizer,
    fit_classifier,
)
from salelens.llm.toxicity.examples import sample_examples
from salelens.llm.toxicity.label_model import LabelModel, fit_label_model
from salelens.llm.toxicity.lexicons import SeedLexicons, mine_lexicons
from salelens.llm.toxicity.voters import SEED_LEXICONS, Voters
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

MAX_EXAMPLES = 100_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with its label model and voter names retained for inspection."""

    voters: list[str]
    label_model: LabelModel
    classifier: Classifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seeds: SeedLexicons = SEED_LEXICONS,
) -> ToxicityModel:
    """Train a weakly supervised toxicity model from a corpus and partial `labels` (`doc_id`, `toxic` 0 or 1).

    1. Mine lexicons from the labelled documents, to use as voters alongside the seed lexicons and patterns.
    2. Apply the voters to every document and fit the label model to the aggregated vote counts.
    3. Fill missing labels with its posteriors, then use the result to select terms and fit the classifier.

    Steps 1 and 3 each read a hash sample of at most `max_examples` documents, without exact or near duplicates.

    Null labels and labels without a matching document are ignored. With no labels at all, training relies on the seeds
    and patterns. Labels with the same doc_id are averaged. Documents with the same doc_id count once in steps 2 and 3,
    and those with a null doc_id are excluded. A model trained on an empty corpus scores everything 0.5.
    """
    ship_library(docs.sparkSession)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", _valid_utf8_text().alias("text")
    )
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = stage_to_parquet(
        doc_labels.agg(F.avg(F.col("toxic").cast("double")).alias("toxic"))
    )
    examples, base_rate = sample_examples(texts, doc_labels, max_examples)
    voters = Voters(mine_lexicons(seeds, texts.join(examples, "doc_id"), base_rate))

    votes = texts.join(examples, "doc_id", "left").withColumn(
        "votes", _apply_to_labelled_texts(voters.vote, "long")
    )
    doc_votes = stage_to_parquet(
        votes.groupBy("doc_id")
        .agg(F.min("votes").alias("votes"))
        .join(doc_labels, "doc_id", "left")
    )
    label_model, soft_labels = _infer_missing_labels(voters, doc_votes)

    examples, base_rate = sample_examples(texts, soft_labels, max_examples)
    featurizer = Featurizer(
        mine_lexicons(seeds, texts.join(examples, "doc_id"), base_rate)
    )
    features = texts.join(examples, "doc_id").withColumn(
        "features", _apply_to_labelled_texts(featurizer.features, FEATURES_TYPE)
    )
    sample = (
        features.groupBy("doc_id", "toxic")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    classifier = fit_classifier(
        featurizer, sample["features"].combine_chunks(), sample["toxic"].to_numpy()
    )
    return ToxicityModel(voters.names, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted` (1 if `score >= THRESHOLD`, otherwise 0).

    Null or empty text scores the same as text with no matches. Long texts are not truncated and are scored by match
    density. Rows are scored independently, including duplicates, and only `text` is read. Empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    score = _score_column(model.classifier)
    return with_struct_fields(
        docs,
        named_struct({"score": score, "predicted": (score >= THRESHOLD).cast("int")}),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows for which `score_toxicity` predicts 0, preserving the input schema."""
    ship_library(docs.sparkSession)
    return docs.filter(_score_column(model.classifier) < THRESHOLD)


def _infer_missing_labels(
    voters: Voters, doc_votes: DataFrame
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and fill in missing labels. The collected table scales with voter count, not corpus size."""
    vote_counts = (
        doc_votes.groupBy("votes", F.round("toxic").alias("known")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("known", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    label_model = fit_label_model(
        voters.unpack(votes), voters.votes_toxic, counts, labels
    )
    distinct_votes = np.unique(votes)
    posteriors = pa.table(
        {
            "votes": distinct_votes,
            "posterior": label_model.posterior(voters.unpack(distinct_votes)),
        }
    )
    with_posteriors = doc_votes.join(
        F.broadcast(doc_votes.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return label_model, with_posteriors.select(
        "doc_id", F.coalesce("toxic", "posterior").alias("toxic")
    )


def _apply_to_labelled_texts(
    func: Callable[[pa.Array, np.ndarray], np.ndarray | pa.Array], result_type: str
) -> Column:
    """Apply `func` to the `text` and `toxic` columns as an Arrow UDF, in batches of a few megabytes."""

    @F.arrow_udf(result_type)
    def apply_to_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            (pa.record_batch(list(pair), ["text", "toxic"]) for pair in batches), "text"
        ):
            yield pa.array(
                func(batch["text"], batch["toxic"].to_numpy(zero_copy_only=False))
            )

    return apply_to_batches("text", "toxic")


def _score_column(classifier: Classifier) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            yield pa.array(classifier.score(batch["text"]))

    return score(_valid_utf8_text())


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
