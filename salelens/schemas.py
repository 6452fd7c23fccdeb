"""Table schemas and feature column groups.

Monetary values are in cents and timestamps are UTC. A schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

ITEM_KEY = ("market_hash_name", "paint_index")
SALE_KEY = (*ITEM_KEY, "id")

WATCHLIST_FILES: Schema = {"file_name": "STRING", "content": "STRING"}

RESPONSES: Schema = {
    "response_id": "BIGINT",
    "run_date": "DATE",
    "fetched_at": "TIMESTAMP",
    "market_hash_name": "STRING",
    "paint_index": "INT",
    "http_status": "INT",
    "body": "STRING",
}

SALES: Schema = {
    "id": "STRING",
    "sold_at": "TIMESTAMP",
    "price": "INT",
    "market_hash_name": "STRING",
    "def_index": "INT",
    "paint_index": "INT",
    "paint_seed": "BIGINT",
    "float_value": "FLOAT",
    "is_stattrak": "BOOLEAN",
    "is_souvenir": "BOOLEAN",
    "rarity": "SMALLINT",
    "wear_name": "STRING",
    "stickers": "ARRAY<STRUCT<sticker_id: BIGINT, slot: SMALLINT, name: STRING, ref_price: INT, ref_qty: BIGINT>>",
    "keychain_id": "BIGINT",
    "keychain_pattern": "BIGINT",
    "keychain_name": "STRING",
    "keychain_ref_price": "INT",
    "fade_pct": "FLOAT",
    "fade_rank": "BIGINT",
    "fade_type": "STRING",
    "blue_gem": "STRING",
    "ref_base_price": "INT",
    "ref_float_factor": "FLOAT",
    "ref_predicted_price": "INT",
    "ref_quantity": "BIGINT",
    "ref_keychain_price": "INT",
    "_ingested_at": "TIMESTAMP",
    "_snapshot_date": "DATE",
}

LISTINGS: Schema = {
    "listing_id": "STRING",
    "_snapshot_date": "DATE",
    "price": "INT",
    "market_hash_name": "STRING",
    "def_index": "INT",
    "paint_index": "INT",
    "paint_seed": "BIGINT",
    "float_value": "FLOAT",
    "is_stattrak": "BOOLEAN",
    "is_souvenir": "BOOLEAN",
    "wear_name": "STRING",
    "stickers": "STRING",
    "keychains": "STRING",
    "scm_price": "INT",
    "_ingested_at": "TIMESTAMP",
}

QUARANTINE: Schema = {
    "response_id": "BIGINT",
    "pos": "INT",
    "n_errors": "INT",
    "error": "STRING",
    "raw": "STRING",
    "n_lost": "INT",
    "quarantined_at": "TIMESTAMP",
}

OUTCOMES: Schema = {
    "response_id": "BIGINT",
    "run_date": "DATE",
    "market_hash_name": "STRING",
    "paint_index": "INT",
    "outcome": "STRING",
    "rows_inserted": "BIGINT",
    "price_sum": "BIGINT",
}

ARCHIVE: Schema = {
    "slug": "STRING",
    "market_hash_name": "STRING",
    "response_id": "BIGINT",
    "pos": "INT",
    "record": "STRING",
}

FEATURES: Schema = {
    "market_hash_name": "STRING",
    "paint_index": "INT",
    "id": "STRING",
    "float_value": "FLOAT",
    "float_position_in_bucket": "DOUBLE",
    "n_stickers": "INT",
    "total_sticker_value": "BIGINT",
    "max_sticker_value": "INT",
    "sticker_to_base_ratio": "DOUBLE",
    "fade_pct": "FLOAT",
    "fade_rank": "BIGINT",
    "fade_type": "STRING",
    "blue_gem_playside": "DOUBLE",
    "keychain_ref_price": "INT",
    "def_index": "INT",
    "paint_seed": "BIGINT",
    "rarity": "SMALLINT",
    "wear_name": "STRING",
    "is_stattrak": "BOOLEAN",
    "is_souvenir": "BOOLEAN",
    "target_b": "DOUBLE",
    "target_c": "DOUBLE",
    "sold_at": "TIMESTAMP",
}

SAVED_MODELS: Schema = {
    "model_id": "BIGINT",
    "target": "STRING",
    "stage": "STRING",
    "intercept": "DOUBLE",
    "terms": "ARRAY<STRUCT<feature: STRING, mean: DOUBLE, std: DOUBLE, weight: DOUBLE>>",
}

PATTERN_TIERS: Schema = {
    "entry_id": "BIGINT",
    "def_index": "INT",
    "paint_index": "INT",
    "paint_seed": "BIGINT",
    "tier": "STRING",
}

TARGETS = ("target_b", "target_c")

# Feature groups for profiling.
NUMERIC_FEATURES = (
    "float_value",
    "float_position_in_bucket",
    "n_stickers",
    "total_sticker_value",
    "max_sticker_value",
    "sticker_to_base_ratio",
    "fade_pct",
    "fade_rank",
    "blue_gem_playside",
    "keychain_ref_price",
)
SMALL_CATEGORIES = ("wear_name", "fade_type", "is_stattrak", "is_souvenir", "rarity")
CATEGORICAL_FEATURES = ("def_index", "paint_seed", *SMALL_CATEGORIES)

# Feature groups for modelling. Item name and paint index are excluded so that models also apply to unseen items.
MODEL_INPUTS = (
    "float_value",
    "float_position_in_bucket",
    "n_stickers",
    "total_sticker_value",
    "sticker_to_base_ratio",
    "fade_pct",
    "fade_rank",
    "blue_gem_playside",
    "keychain_ref_price",
    "is_stattrak",
    "is_souvenir",
)
TREE_CATEGORIES = ("def_index", "wear_name", "rarity", "fade_type")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
