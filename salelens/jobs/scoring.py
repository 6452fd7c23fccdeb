"""Jobs for batch scoring and champion/challenger model promotion."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from salelens.concurrency import run_concurrently
from salelens.functions.prices import REFERENCE_PRICE
from salelens.jobs.training import WEEKLY_TARGET
from salelens.models import saved, tree_scores
from salelens.models.linear import fit_ridge
from salelens.models.registry import ModelRegistry, load_tree_model
from salelens.models.tree_inputs import TRAINING_COLUMNS, TREE_INPUTS
from salelens.models.trees import TreeModel
from salelens.operators.features import build_current_features, get_or_build_features
from salelens.operators.premiums import FINISH_KEY
from salelens.operators.splits import temporal_split
from salelens.operators.versions import current_sales
from salelens.schemas import MODEL_INPUTS, SALE_KEY, TARGETS
from salelens.sources.scratch import materialize, stage_to_parquet
from salelens.sources.table import publish_snapshot
from salelens.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def score_sales(
    versions: DataFrame, store: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score usable current sales with each saved champion; write and return the multipliers and fair prices."""
    features = build_current_features(versions, (*SALE_KEY, *saved.SCORING_COLUMNS))
    return publish_snapshot(
        saved.score_sales(features, store, (*SALE_KEY, "price")),
        warehouse.path("scored_sales"),
    )


def score_sales_with_trees(
    versions: DataFrame, registry: ModelRegistry, warehouse: Warehouse
) -> DataFrame:
    """Score usable current sales with the weekly champion; write and return the multipliers and fair prices.

    The result is empty if there is no champion.
    """
    champion_run, model = _load_champion(registry)
    price_columns = ("price", REFERENCE_PRICE[WEEKLY_TARGET])
    split = temporal_split(
        stage_to_parquet(
            build_current_features(versions, (*TRAINING_COLUMNS, *price_columns))
        )
    )
    scored = tree_scores.with_fair_price(
        split.rows, model, REFERENCE_PRICE[WEEKLY_TARGET]
    ).selectExpr(
        *SALE_KEY,
        "side",
        f"int({champion_run or 'NULL'}) AS champion_run",
        *price_columns,
        f"{WEEKLY_TARGET} AS actual",
        "prediction",
        "multiplier",
        "fair_price",
    )
    return publish_snapshot(scored, warehouse.path("tree_scored_sales"))


def explain_premiums(
    sales: DataFrame, registry: ModelRegistry, warehouse: Warehouse
) -> DataFrame:
    """Write and return the sticker, pattern and keychain contributions per usable sale, using the weekly champion.

    The result is empty if there is no champion.
    """
    _, model = _load_champion(registry)
    explained = tree_scores.with_premium_contributions(
        get_or_build_features(sales, (*SALE_KEY, WEEKLY_TARGET, *TREE_INPUTS)), model
    )
    contributions = explained.drop(*TREE_INPUTS).withColumnRenamed(
        WEEKLY_TARGET, "actual"
    )
    return publish_snapshot(contributions, warehouse.path("premium_parts"))


def score_listings_with_trees(
    listings: DataFrame, versions: DataFrame, model_folder: str, warehouse: Warehouse
) -> DataFrame:
    """Write and return the fair price of each listing with a reference price, using the folder's latest tree model.

    The result is empty if the folder has no model.
    """
    model = load_tree_model(warehouse.spark, model_folder)
    if model is None:
        _log.warning("%s holds no model yet, so nothing is scored.", model_folder)
    scored = tree_scores.score_listings(
        listings, current_sales(versions, (*FINISH_KEY, "rarity")), model
    )
    return publish_snapshot(scored, warehouse.path("tree_scored_listings"))


def score_listings(
    listings: DataFrame, store: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the fair price of each listing with a reference price."""
    return publish_snapshot(
        saved.score_listings(listings, store), warehouse.path("scored_listings")
    )


def add_challengers(
    sales: DataFrame, warehouse: Warehouse, store: DataFrame | None = None
) -> DataFrame:
    """Fit a ridge model per target on the training split, and write a model store with them added as challengers.

    They are added to `store` if given, otherwise to the warehouse's latest model store.
    """
    train = temporal_split(
        materialize(get_or_build_features(sales, (*MODEL_INPUTS, *TARGETS, "sold_at")))
    ).train
    fitted = zip(
        TARGETS,
        run_concurrently(
            warehouse.spark, [partial(fit_ridge, train, target) for target in TARGETS]
        ),
    )
    base_store = warehouse.saved_models.read_newest() if store is None else store
    warehouse.saved_models.append(
        saved.with_challengers(
            base_store, {target: model for target, model in fitted if model}
        )
    )
    return warehouse.saved_models.read_newest()


def promote_models(
    versions: DataFrame, store: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Evaluate the saved challengers on the test split; write the promotion decisions and the updated model store."""
    test = temporal_split(
        materialize(
            build_current_features(versions, (*saved.SCORING_COLUMNS, "sold_at"))
        )
    ).test
    decisions = publish_snapshot(
        saved.promotion_decisions(test, store), warehouse.path("promotion_decisions")
    )
    warehouse.saved_models.append(saved.apply_promotions(store, decisions))
    return decisions


def _load_champion(registry: ModelRegistry) -> tuple[int | None, TreeModel | None]:
    champion = registry.champion()
    if champion is None:
        _log.warning("%s has no champion yet, so nothing is scored.", registry.path)
    return champion or (None, None)
