"""File-based registry of trained tree models that records each retraining run and the resulting champion."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from salelens.models.tree_inputs import TreeEncoder
from salelens.operators.frames import create_small_dataframe, collect_aggregates
from salelens.schemas import Schema
from salelens.sources.table import Table

DECISION_SCHEMA: Schema = {
    "run": "INT",
    "cutoff": "TIMESTAMP",
    "n_train": "BIGINT",
    "n_test": "BIGINT",
    "baseline_rmse": "DOUBLE",
    "challenger_rmse": "DOUBLE",
    "champion_rmse": "DOUBLE",
    "promoted": "BOOLEAN",
    "champion_run": "INT",
}
_RUN_SCHEMA: Schema = {
    **DECISION_SCHEMA,
    "settings": "STRING",
    "best_round": "INT",
    "validation_rmse": "DOUBLE",
    "model_folder": "STRING",
}
_SAVED_MODEL_SCHEMA: Schema = {"encoder": "STRING", "ensemble_folder": "STRING"}
