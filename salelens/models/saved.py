"""Scoring and evaluation for the linear models in a model store.

Each model has only a few coefficients and is compiled to a SQL expression, so scoring needs no join or shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from salelens.functions.dates import SOLD_MONTH
from salelens.functions.metrics import (
    lift,
    percentage_error,
    rmse_log,
    root_mean_square,
)
from salelens.functions.prices import PRICE_COLUMNS, REFERENCE_PRICE
from salelens.functions.syntax import array, double, double_array, is_one_of, lookup
from salelens.models.evaluation import prediction_errors
from salelens.models.linear import LinearModel, Term
from salelens.operators.frames import (
    aggregate,
    create_small_dataframe,
    unpivot_categoricals,
    collect_aggregates,
    union_all,
    with_columns,
)
from salelens.operators.listings import with_model_inputs
from salelens.schemas import MODEL_INPUTS, SAVED_MODELS, TARGETS, TREE_CATEGORIES
from salelens.sources.scratch import materialize

SCORING_COLUMNS = (*MODEL_INPUTS, *TARGETS, *PRICE_COLUMNS)

# Larger stores are scored in batches to limit how many models are loaded at once and serialised with each task.
MODELS_PER_PASS = 500

_IS_KNOWN_TARGET = is_one_of("target", TARGETS)
_VALID_TERMS = f"""filter(terms, term -> {is_one_of("term.feature", MODEL_INPUTS)}
    AND term.std != 0 AND term.mean IS NOT NULL AND term.weight IS NOT NULL)"""

_MODEL_CONSTANTS_TYPE = """ARRAY<STRUCT<
    target: STRING, model_id: BIGINT, intercept: DOUBLE, centres: ARRAY<DOUBLE>, slopes: ARRAY<DOUBLE>>>"""


class SavedModel(NamedTuple):
    """An entry in the model store."""

    model_id: int
    target: str
    model: LinearModel


def load_models(store: DataFrame) -> Iterator[SavedModel]:
    """Yield the stored models for known targets, ignoring terms that are incomplete or use an unknown feature."""
    models_df = store.filter(_IS_KNOWN_TARGET).selectExpr(
        "model_id", "target", "intercept", _VALID_TERMS
    )
    for model_id, target, intercept, terms in models_df.toLocalIterator():
        yield SavedModel(
            model_id,
            target,
            LinearModel.from_terms(intercept, (Term(*term) for term in terms)),
        )


def with_challengers(store: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return the store with a new challenger appended for each target in `models`."""
    (max_model_id,) = collect_aggregates(store, "coalesce(max(model_id), 0)")
    records = [
        (
            model_id,
            target,
            "challenger",
            model.intercept,
            [term._asdict() for term in model.terms],
        )
        for model_id, (target, model) in enumerate(
            models.items(), start=max_model_id + 1
        )
    ]
    return store.unionByName(
        create_small_dataframe(store.sparkSession, records, SAVED_MODELS)
    )


def champions(store: DataFrame) -> DataFrame:
    """Return the active model for each target: the champion with the highest `model_id`."""
    latest_expr = (
        "max_by(struct(model_id, stage, intercept, terms), model_id) AS newest"
    )
    return aggregate(
        store.filter("stage = 'champion'"), ["target"], latest_expr
    ).select("target", "newest.*")


def _predict_with_models(
    rows: DataFrame, models: Iterable[SavedModel], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one prediction per row and model. Models are literals read by one shared formula to keep code size small."""

    def to_struct_literal(saved_model: SavedModel) -> str:
        terms = {name: Term(name, 0.0, 1.0, 0.0) for name in MODEL_INPUTS}
        terms.update((term.feature, term) for term in saved_model.model.terms)
        centres = double_array(term.mean for term in terms.values())
        slopes = double_array(term.weight / term.std for term in terms.values())
        return f"struct('{saved_model.target}', {saved_model.model_id}L, {double(saved_model.model.intercept)}, {centres}, {slopes})"

    term_exprs = (
        f"slopes[{index}] * (double({name}) - centres[{index}])"
        for index, name in enumerate(MODEL_INPUTS)
    )
    return rows.selectExpr(
        "*",
        f"inline(CAST({array(map(to_struct_literal, models))} AS {_MODEL_CONSTANTS_TYPE}))",
    ).selectExpr(
        "target",
        "model_id",
        *passthrough_cols,
        f"{lookup('target', {target: target for target in TARGETS})} AS actual",
        f"{lookup('target', REFERENCE_PRICE)} AS reference_price",
        f"intercept + {' + '.join(term_exprs)} AS prediction",
    )


def score_sales(
    features_df: DataFrame, store: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Score each sale with each champion, returning the prediction, multiplier and fair price in cents."""
    return _predict_with_models(
        features_df, load_models(champions(store)), passthrough_cols
    ).selectExpr(
        "target",
        "model_id",
        *passthrough_cols,
        "prediction",
        "exp(prediction) AS multiplier",
        "exp(prediction) * reference_price AS fair_price",
    )


def score_listings(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Predict each listing's fair price using the base-price champion and the listing's own reference price."""
    models = list(load_models(champions(store).filter("target = 'target_b'")))
    scored_df = with_model_inputs(listings).selectExpr(
        "listing_id",
        "_snapshot_date",
        "_ingested_at",
        "market_hash_name",
        "price",
        "scm_price",
        "n_stickers",
        "total_sticker_value",
        "keychain_ref_price",
        f"{models[0].model.prediction if models else 'double(NULL)'} AS prediction",
        "scm_price * exp(prediction) AS fair_price",
    )
    return scored_df if models else scored_df.filter("false")


def segment_errors(test_df: DataFrame, store: DataFrame) -> DataFrame:
    """Compute the champions' error metrics for each level of the categorical features."""
    predictions_df = _predict_with_models(
        test_df, load_models(champions(store)), TREE_CATEGORIES
    )
    group_keys = ["target", "feature", "level"]
    metrics_df = prediction_errors(
        unpivot_categoricals(
            predictions_df, TREE_CATEGORIES, "target", "actual", "prediction"
        ),
        group_keys,
    )
    return metrics_df.select(
        *group_keys, "n", "bias", "rmse_log", "mdape", "baseline_rmse"
    )


def _evaluate_stored_models(
    rows: DataFrame,
    store: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each stored model's metrics, target and stage. `compute_metrics` must group predictions by `model_id`.

    Models with identical formulas are scored once and share the result, so they tie exactly.
    """
    formula_window = f"PARTITION BY target, intercept, sort_array({_VALID_TERMS})"
    models_df = with_columns(store, scored_as=f"min(model_id) OVER ({formula_window})")
    batches = batched(
        load_models(models_df.filter("model_id = scored_as")), MODELS_PER_PASS
    )
    batch_metrics = [
        materialize(
            compute_metrics(_predict_with_models(rows, batch, passthrough_cols))
        )
        for batch in batches
    ]
    metrics_df = union_all(
        batch_metrics
        or [compute_metrics(_predict_with_models(rows, [], passthrough_cols))]
    ).withColumnRenamed("model_id", "scored_as")
    return metrics_df.join(
        models_df.select("model_id", "target", "stage", "scored_as"), "scored_as"
    ).drop("scored_as")


def model_metrics(test_df: DataFrame, store: DataFrame) -> DataFrame:
    """Compute test metrics for every stored model and rank the models by RMSE within each target."""
    return _evaluate_stored_models(
        test_df,
        store,
        lambda predictions_df: prediction_errors(predictions_df, ["model_id"]),
    ).selectExpr(
        "model_id",
        "target",
        "stage",
        "n AS n_test",
        "rmse_log",
        "mdape",
        "baseline_rmse",
        "lift",
        "row_number() OVER (PARTITION BY target ORDER BY rmse_log, model_id) AS rank",
    )


def squared_errors(test_df: DataFrame, store: DataFrame) -> DataFrame:
    """Compute test RMSE and lift for every stored model. Omitting the median keeps this to a single aggregation."""
    metric_exprs = (
        f"{rmse_log()} AS rmse_log",
        f"{root_mean_square('actual')} AS baseline_rmse",
    )
    metrics_df = _evaluate_stored_models(
        test_df,
        store,
        lambda predictions_df: aggregate(predictions_df, ["model_id"], *metric_exprs),
    )
    return with_columns(metrics_df, lift=lift("rmse_log", "baseline_rmse"))


def estimate_monthly_errors(
    features_df: DataFrame, store: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute exact RMSE and approximate MdAPE per stored model and sale month."""

    def compute_monthly_metrics(predictions_df: DataFrame) -> DataFrame:
        mdape_expr = f"percentile_approx({percentage_error()}, 0.5, {round(1 / rank_error)}) AS mdape"
        return aggregate(
            predictions_df,
            ["model_id", "sold_month"],
            "count(*) AS n",
            f"{rmse_log()} AS rmse_log",
            mdape_expr,
        )

    metrics_df = _evaluate_stored_models(
        with_columns(features_df, sold_month=SOLD_MONTH),
        store,
        compute_monthly_metrics,
        ["sold_month"],
    )
    return metrics_df.select("model_id", "sold_month", "n", "rmse_log", "mdape")


def promotion_decisions(test_df: DataFrame, store: DataFrame) -> DataFrame:
    """Compare challengers with their target's champion and mark the best for promotion if it is strictly better."""
    candidates_df = store.filter("stage = 'challenger'").unionByName(champions(store))
    metrics_df = _evaluate_stored_models(
        test_df,
        candidates_df,
        lambda rows: aggregate(
            rows, ["model_id"], "count(*) AS n_test", f"{rmse_log()} AS rmse"
        ),
    )
    champion_expr = "max(IF(stage = 'champion', struct(model_id, rmse), NULL)) OVER (PARTITION BY target)"
    challengers_df = with_columns(metrics_df, champion=champion_expr).filter(
        "stage = 'challenger'"
    )
    beats_champion = "coalesce(rmse < champion.rmse, true)"
    return challengers_df.selectExpr(
        "model_id",
        "target",
        "champion.model_id AS champion_id",
        "n_test",
        "rmse AS challenger_rmse",
        "champion.rmse AS champion_rmse",
        f"{beats_champion} AS beats_champion",
        f"{beats_champion} AND row_number() OVER (PARTITION BY target ORDER BY rmse, model_id DESC) = 1 AS promoted",
    )


def apply_promotions(store: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the store with promoted challengers marked as champions and the champions they replace archived."""
    promoted_df = decisions_df.filter("promoted").selectExpr(
        "target", "model_id AS winner_id"
    )
    stage_expr = """CASE
        WHEN model_id = winner_id THEN 'champion'
        WHEN winner_id IS NOT NULL AND stage = 'champion' THEN 'archived'
        ELSE stage
    END"""
    return with_columns(
        store.join(promoted_df, "target", "left"), stage=stage_expr
    ).select(*store.columns)
