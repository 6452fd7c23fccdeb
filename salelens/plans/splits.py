"""Queries that split the features chronologically and transform them into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from salelens.models import design
from salelens.operators import splits
from salelens.plans.inputs import Inputs
from salelens.schemas import MODEL_INPUTS, SALE_KEY, TREE_CATEGORIES


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible sale to the training set (oldest 80%) or the test set."""
    return Inputs(spark, data_dir).split(*SALE_KEY).rows


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each training sale with its `role`, holding out the latest 10% for tuning and early stopping."""
    return splits.validation_split(
        Inputs(spark, data_dir).split(*SALE_KEY).train.drop("side")
    ).rows


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and time range of the training and test sets. Fail on data leakage."""
    return splits.require_no_leak(Inputs(spark, data_dir).split().rows)


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 80/20 cutoff and the exact sizes of the resulting training and test sets."""
    return splits.estimate_cutoff(
        Inputs(spark, data_dir).materialized_features("sold_at")
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled numeric model inputs for each eligible sale."""
    return design.design_matrix(
        Inputs(spark, data_dir).features(*SALE_KEY, *MODEL_INPUTS), SALE_KEY
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric model inputs using training set statistics."""
    split = Inputs(spark, data_dir).split(*SALE_KEY, *MODEL_INPUTS)
    return design.standardize(split.rows, split.train, (*SALE_KEY, "side"))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical model inputs with integer codes fitted on the training set."""
    split = Inputs(spark, data_dir).split(*SALE_KEY, *TREE_CATEGORIES)
    return design.encode_categoricals(
        split.rows.select(*SALE_KEY, "side", *TREE_CATEGORIES), split.train
    )
