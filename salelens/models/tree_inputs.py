"""Feature encoding for the tree models and preparation of the training set shared across fits."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame

from salelens.operators.frames import (
    unpivot_categoricals,
    collect_aggregates,
    with_columns,
)
from salelens.operators.splits import ValidationSplit
from salelens.schemas import MODEL_INPUTS, SALE_KEY, TARGETS, TREE_CATEGORIES
from salelens.sources.scratch import materialize

TREE_INPUTS = (*MODEL_INPUTS, *TREE_CATEGORIES)
TRAINING_COLUMNS = (*SALE_KEY, *TREE_INPUTS, *TARGETS, "sold_at")

# MLlib tracks statistics for every categorical level at every node, which becomes impractical around this cardinality.
MAX_LEVELS = 20_000

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
# Divides evenly among 2, 3, 4, 6, 8 or 12 cores.
_BASE_TASK_COUNT = 24


@dataclass(frozen=True)
class TreeInputs:
    """The numeric and unordered categorical feature columns that the trees may split on."""

    numeric: Sequence[str] = MODEL_INPUTS
    categorical: Sequence[str] = TREE_CATEGORIES

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return (*self.numeric, *self.categorical)

    def without(self, excluded: Collection[str]) -> "TreeInputs":
        """Return a copy without the `excluded` features."""
        feature_groups = (self.numeric, self.categorical)
        return TreeInputs(
            *(
                tuple(name for name in names if name not in excluded)
                for names in feature_groups
            )
        )


def constant_columns(rows: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the columns that have the same value in every row and therefore cannot be split on."""
    is_constant_exprs = (
        f"min(struct({name})) <=> max(struct({name}))" for name in columns
    )
    return {
        name
        for name, is_constant in zip(
            columns, collect_aggregates(rows, *is_constant_exprs, "count(*)")
        )
        if is_constant
    }


@dataclass(frozen=True)
class TreeEncoder:
    """Encodes features as an MLlib vector.

    Numeric features pass through unchanged. Each known categorical level has an index; unseen levels share an extra one.
    """

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame, inputs: TreeInputs) -> "TreeEncoder":
        """Learn the levels of the categorical features. Raise ValueError if their total exceeds `MAX_LEVELS`."""
        level_rows = []
        if inputs.categorical:
            level_rows = (
                unpivot_categoricals(rows, inputs.categorical)
                .dropna()
                .distinct()
                .take(MAX_LEVELS + 1)
            )
        if len(level_rows) > MAX_LEVELS:
            raise ValueError(
                f"{', '.join(inputs.categorical)} have more than {MAX_LEVELS} levels, too many for trees."
            )
        levels = {
            name: sorted(row.level for row in level_rows if row.feature == name)
            for name in inputs.categorical
        }
        return cls(list(inputs.numeric), levels)

    @property
    def names(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [*self.numeric, *self.levels]

    @property
    def most_codes(self) -> int:
        """The highest cardinality of any categorical feature, including the index for unseen levels."""
        return 1 + max(map(len, self.levels.values()), default=1)

    def with_vector(
        self, rows: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the `features` vector column. `overrides` maps feature names to replacement SQL expressions."""
        feature_exprs = {name: name for name in self.names} | dict(overrides or {})
        # MLlib rejects empty vectors, so a model without features gets a constant placeholder.
        numeric_cols = (
            {
                f"_number_{name}": f"double({feature_exprs[name]})"
                for name in self.numeric
            }
            if self.names
            else {"_": "0D"}
        )
        level_cols = {
            f"_level_{name}": f"string({feature_exprs[name]})" for name in self.levels
        }
        index_cols = [f"_code_{name}" for name in self.levels]
        rows = with_columns(rows, **numeric_cols, **level_cols)
        for labels, level_col, index_col in zip(
            self.levels.values(), level_cols, index_cols
        ):
            rows = StringIndexerModel.from_labels(
                labels, level_col, index_col, handleInvalid="keep"
            ).transform(rows)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *index_cols], outputCol="features"
        )
        return assembler.transform(rows).drop(*numeric_cols, *level_cols, *index_cols)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data with `features`, `weight`, both targets and a `role` of 'fit' or 'validation'."""

    encoder: TreeEncoder
    rows: DataFrame
    n_fit: int
    n_validation: int

    def narrowed(self, inputs: TreeInputs) -> "TrainingSet | None":
        """Select a feature subset, reusing the materialised rows. Return None if `inputs` is empty or not a subset."""
        numeric = self.encoder.numeric
        categorical = list(self.encoder.levels)
        if not (
            inputs.names
            and set(inputs.numeric) <= set(numeric)
            and set(inputs.categorical) <= set(categorical)
        ):
            return None
        indices = [numeric.index(name) for name in inputs.numeric]
        indices += [
            len(numeric) + categorical.index(name) for name in inputs.categorical
        ]
        if indices == list(range(len(self.encoder.names))):
            return self
        encoder = TreeEncoder(
            list(inputs.numeric),
            {name: self.encoder.levels[name] for name in inputs.categorical},
        )
        source_df = (
            self.rows
            if self.n_fit < encoder.most_codes
            else self.rows.filter("weight > 0")
        )
        slicer = VectorSlicer(
            inputCol="_all_features",
            outputCol="features",
            indices=list(dict.fromkeys(indices)),
        )
        sliced_df = slicer.transform(
            source_df.withColumnRenamed("features", "_all_features")
        )
        return replace(self, encoder=encoder, rows=sliced_df.select(*source_df.columns))


def prepare_training_set(
    split: ValidationSplit, inputs: TreeInputs = TreeInputs()
) -> TrainingSet | None:
    """Encode, partition and materialise training data for reuse across fits. Return None if the fit split is empty."""
    if not split.n_fit:
        return None
    encoder = TreeEncoder.fit(split.fit, inputs)
    # MLlib needs at least as many rows as a feature has categories. Pad with zero-weight copies if every level is unique.
    weights_expr = "array(1D, 0D)" if split.n_fit < encoder.most_codes else "array(1D)"
    weighted_df = split.rows.selectExpr(
        "role", *SALE_KEY, *inputs.names, *TARGETS, f"explode({weights_expr}) AS weight"
    )
    # Deterministic partitioning and ordering make seeded sampling reproducible across clusters and task retries.
    partitioned_df = weighted_df.repartition(
        _task_count(split.n_fit), *SALE_KEY
    ).sortWithinPartitions(*SALE_KEY, "weight")
    encoded_df = materialize(
        encoder.with_vector(partitioned_df).select(
            "role", "features", "weight", *TARGETS
        )
    )
    return TrainingSet(encoder, encoded_df, split.n_fit, split.n_validation)


def _task_count(n_rows: int) -> int:
    """Return the smallest multiple of the base task count that meets the per-task row limit, or fewer for small data.

    A few large tasks are preferable: each level of each tree runs as a separate job, in which n tasks shuffle their
    statistics to another n and all report to the driver. That overhead is the same however few rows a task has.
    """
    n_waves = math.ceil(n_rows / (_BASE_TASK_COUNT * _MAX_ROWS_PER_TASK))
    return min(n_waves * _BASE_TASK_COUNT, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
