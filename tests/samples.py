"""Builders for small test inputs. All names, IDs and prices are synthetic."""

import copy
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salelens import schemas

TABLE_SCHEMAS = {
    "watchlist_files": schemas.WATCHLIST_FILES,
    "sale_responses": schemas.RESPONSES,
    "sale_versions": schemas.SALES,
    "listing_snapshots": schemas.LISTINGS,
    "saved_models": schemas.SAVED_MODELS,
    "pattern_tiers": schemas.PATTERN_TIERS,
}

MARKET_HASH_NAME = "Rifle | Sample (Field-Tested)"
ABSENT = object()

_RECORD = {
    "id": "s1",
    "sold_at": "2026-03-01T10:00:00.123456Z",
    "price": 1500,
    "item": {
        "market_hash_name": MARKET_HASH_NAME,
        "def_index": 7,
        "paint_index": 44,
        "paint_seed": 321,
        "float_value": 0.25,
        "is_stattrak": False,
        "is_souvenir": False,
        "rarity": 5,
        "wear_name": "Field-Tested",
        "stickers": [
            {
                "stickerId": 1,
                "slot": 0,
                "name": "A",
                "reference": {"price": 300, "quantity": 9},
            },
            {"stickerId": 2, "slot": 1, "name": "B"},
        ],
        "keychains": [
            {
                "stickerId": 5,
                "slot": 0,
                "pattern": 42,
                "name": "K",
                "reference": {"price": 80, "quantity": 3},
            },
        ],
        "blue_gem": {"playside_blue": 12.5},
    },
    "reference": {
        "base_price": 1000,
        "float_factor": 1.25,
        "predicted_price": 1200,
        "quantity": 50,
    },
}


def utc_timestamp(iso_string: str, **offset) -> datetime:
    """Parse an ISO timestamp as UTC, optionally offset by `timedelta` keyword arguments."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC) + timedelta(**offset)


def record(overrides: Mapping[str, object] | None = None) -> dict:
    """Build a valid feed record and apply overrides keyed by dotted path. `ABSENT` deletes the field."""
    result = copy.deepcopy(_RECORD)
    for path, value in (overrides or {}).items():
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in path.split(".")
        )
        container = result
        for key in parent_keys:
            container = container[key]
        if value is ABSENT:
            del container[leaf_key]
        else:
            container[leaf_key] = value
    return result


def make_response(response_id: int, records: Sequence = (), **overrides) -> dict:
    return {
        "response_id": response_id,
        "run_date": date(2026, 7, 1),
        "fetched_at": utc_timestamp("2026-07-01T06:00:00.123456"),
        "market_hash_name": MARKET_HASH_NAME,
        "paint_index": 44,
        "http_status": 200,
        "body": json.dumps(list(records)),
    } | overrides


def make_sticker(
    sticker_id: int | None, ref_price: int | None = 100, **overrides
) -> dict:
    return {
        "sticker_id": sticker_id,
        "slot": 0,
        "name": "Decal",
        "ref_price": ref_price,
        "ref_qty": 1,
    } | overrides


def make_sale_version(sale_id: str = "s1", **overrides) -> dict:
    return {
        "id": sale_id,
        "sold_at": utc_timestamp("2026-03-01T10:00:00"),
        "price": 1500,
        "market_hash_name": MARKET_HASH_NAME,
        "def_index": 7,
        "paint_index": 44,
        "paint_seed": 321,
        "float_value": 0.25,
        "is_stattrak": False,
        "is_souvenir": False,
        "rarity": 5,
        "wear_name": "Field-Tested",
        "stickers": [],
        "ref_base_price": 1000,
        "ref_float_factor": 1.25,
        "ref_predicted_price": 1200,
        "ref_quantity": 50,
        "ref_keychain_price": 0,
        "_ingested_at": utc_timestamp("2026-03-02T06:00:00"),
        "_snapshot_date": date(2026, 3, 2),
    } | overrides


def make_listing(listing_id: str, **overrides) -> dict:
    shared_fields = {
        name: value
        for name, value in make_sale_version().items()
        if name in schemas.LISTINGS
    }
    return (
        shared_fields
        | {
            "listing_id": listing_id,
            "stickers": "[]",
            "keychains": "[]",
            "scm_price": 1000,
        }
        | overrides
    )


def make_model_term(
    feature: str | None,
    mean: float | None = 0.0,
    std: float | None = 1.0,
    weight: float | None = 0.1,
) -> dict:
    return {"feature": feature, "mean": mean, "std": std, "weight": weight}


def make_saved_model(
    model_id: int,
    stage: str,
    target: str = "target_c",
    intercept: float = 0.0,
    terms: Sequence = (),
) -> dict:
    return {
        "model_id": model_id,
        "target": target,
        "stage": stage,
        "intercept": intercept,
        "terms": list(terms),
    }


def create_arrow_table(rows: Sequence[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), schemas.to_ddl(schema)
    )


def write_data_folder(
    folder: Path, tables: Mapping[str, Sequence[dict]], on_top_of: str | None = None
) -> str:
    """Write all input tables as Parquet, appending the given rows to those read from `on_top_of`, if set."""
    for name, schema in TABLE_SCHEMAS.items():
        existing_rows = (
            pq.read_table(f"{on_top_of}/{name}.parquet").to_pylist()
            if on_top_of
            else []
        )
        pq.write_table(
            create_arrow_table([*existing_rows, *tables.get(name, [])], schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
