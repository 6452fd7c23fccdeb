"""Queries that apply and evaluate the saved models."""

from pyspark.sql import DataFrame, SparkSession

from salelens.jobs import scoring
from salelens.models import saved
from salelens.plans.inputs import Inputs, new_warehouse
from salelens.schemas import TREE_CATEGORIES
from salelens.sources.scratch import materialize


def score_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each champion model's predicted multiplier and fair price for every eligible sale."""
    inputs = Inputs(spark, data_dir)
    return scoring.score_sales(inputs.versions, inputs.store, new_warehouse(spark))


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fair price of each listing that has a reference price."""
    inputs = Inputs(spark, data_dir)
    return saved.score_listings(inputs.listings, inputs.store)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors, lift and rank for each saved model."""
    inputs = Inputs(spark, data_dir)
    return saved.model_metrics(_load_test_sales(inputs), inputs.store)


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion models' test errors by category."""
    inputs = Inputs(spark, data_dir)
    return saved.segment_errors(
        _load_test_sales(inputs, *TREE_CATEGORIES), inputs.store
    )


def approx_model_mdape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's monthly errors over the full sales history."""
    inputs = Inputs(spark, data_dir)
    return saved.estimate_monthly_errors(
        inputs.features(*saved.SCORING_COLUMNS, "sold_at"), inputs.store
    )


def ridge_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly fitted ridge models to the model store, and rank them against the saved models on the test set."""
    inputs = Inputs(spark, data_dir)
    model_store = scoring.add_challengers(
        inputs.versions, new_warehouse(spark), inputs.store
    )
    return saved.model_metrics(_load_test_sales(inputs), model_store)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate challengers against champions, write the updated model store, and return the promotion decisions."""
    inputs = Inputs(spark, data_dir)
    return scoring.promote_models(inputs.versions, inputs.store, new_warehouse(spark))


def _load_test_sales(inputs: Inputs, *columns: str) -> DataFrame:
    return materialize(inputs.split(*saved.SCORING_COLUMNS, *columns).test)
