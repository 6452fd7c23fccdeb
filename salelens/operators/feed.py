"""Decode and validate raw responses, quarantine invalid ones and flatten the rest into sales rows.

Each response is accepted or rejected as a whole. Its records arrive in one row and are validated with array
functions, so these steps need no shuffle and also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame

from salelens.functions import json_values as js
from salelens.functions.dates import truncate_to_millis
from salelens.functions.names import slug
from salelens.functions.sale_record import sale_violations, parse_sale
from salelens.functions.syntax import array_sum, count_where, let, struct
from salelens.operators.frames import (
    aggregate,
    alias_exprs,
    with_column_evaluated_once,
    with_columns,
)
from salelens.schemas import SALE_KEY

# A response's records as variants; null unless the request succeeded and the body is a JSON array.
RECORDS_EXPR = (
    f"IF(http_status = 200, {js.array_elements('try_parse_json(body)')}, NULL)"
)
# Lossless equivalents, for records that are serialised back to text with `js.to_json_lossless`.
_EXACT_BODY_EXPR = (
    f"IF({js.may_have_long_numbers('body')}, {js.parse_json_lossless('body')}, NULL)"
)
_EXACT_RECORDS_EXPR = let(
    "plain",
    RECORDS_EXPR,
    f"IF(plain IS NULL, NULL, coalesce({js.array_elements(_EXACT_BODY_EXPR)}, plain))",
)

_STATUS_EXPR = """CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
    WHEN records IS NULL THEN IF(try_parse_json(body) IS NULL, 'malformed', 'unavailable')
    WHEN array_size(records) = 0 THEN 'empty'
    ELSE 'ok'
END"""

_IS_PRICED = "sale.reference IS NOT NULL"
_LOADED_SALES = f"IF(outcome = 'loaded', filter(sales, sale -> {_IS_PRICED}), array())"

_FLAT_STICKER = struct(
    {
        "sticker_id": "sticker.stickerId",
        "slot": "sticker.slot",
        "name": "sticker.name",
        "ref_price": "coalesce(sticker.reference.price, 0)",
        "ref_qty": "coalesce(sticker.reference.quantity, 0)",
    }
)
_FIRST_KEYCHAIN = "get(sale.item.keychains, 0)"

# Maps each sales table column to an expression over the parsed `sale` struct and its source response.
_FLAT_SALE = {
    "id": "sale.id",
    "sold_at": "sale.sold_at",
    "price": "sale.price",
    "market_hash_name": "sale.item.market_hash_name",
    "def_index": "sale.item.def_index",
    "paint_index": "sale.item.paint_index",
    "paint_seed": "sale.item.paint_seed",
    "float_value": "float(sale.item.float_value)",
    "is_stattrak": "sale.item.is_stattrak",
    "is_souvenir": "sale.item.is_souvenir",
    "rarity": "sale.item.rarity",
    "wear_name": "sale.item.wear_name",
    "stickers": f"coalesce(transform(sale.item.stickers, sticker -> {_FLAT_STICKER}), array())",
    "keychain_id": f"{_FIRST_KEYCHAIN}.stickerId",
    "keychain_pattern": f"{_FIRST_KEYCHAIN}.pattern",
    "keychain_name": f"{_FIRST_KEYCHAIN}.name",
    "keychain_ref_price": f"{_FIRST_KEYCHAIN}.reference.price",
    "fade_pct": "float(sale.item.fade.percentage)",
    "fade_rank": "sale.item.fade.rank",
    "fade_type": "sale.item.fade.type",
    "blue_gem": "IF(sale.item.blue_gem != '{}', coalesce(exact_blue_gem, sale.item.blue_gem), NULL)",
    "ref_base_price": "sale.reference.base_price",
    "ref_float_factor": "float(coalesce(sale.reference.float_factor, 0))",
    "ref_predicted_price": "sale.reference.predicted_price",
    "ref_quantity": "sale.reference.quantity",
    "ref_keychain_price": "coalesce(sale.reference.keychain_price, 0)",
    # Version by fetch time rather than load time, so that reloading a response is idempotent.
    "_ingested_at": truncate_to_millis("fetched_at"),
    "_snapshot_date": "run_date",
}


def decode(responses: DataFrame) -> DataFrame:
    """Add `records`, their count `n_records` and a `status` that distinguishes "no sales" from failures."""
    decoded = with_column_evaluated_once(responses, "records", RECORDS_EXPR)
    return with_columns(
        decoded, status=_STATUS_EXPR, n_records="coalesce(array_size(records), 0)"
    )


def explode_records(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record, valid or not, with `keep_columns`, its index `pos` and the variant `record`."""
    return responses.filter("http_status = 200").selectExpr(
        *keep_columns, f"posexplode({RECORDS_EXPR}) AS (pos, record)"
    )


def raw_records(responses: DataFrame) -> DataFrame:
    """Return each record as JSON text with its JSON type, plus its id and sale time if they are strings."""
    return _records_as_json(responses, "response_id").selectExpr(
        "response_id",
        "pos",
        f"{js.json_type('raw')} AS json_type",
        f"{js.string_value(js.get_field('record', 'id'))} AS sale_id",
        f"{js.string_value(js.get_field('record', 'sold_at'))} AS sold_at_text",
        "raw",
    )


def archive_records(responses: DataFrame) -> DataFrame:
    """Return each record as JSON text with the slug of the requested item name."""
    records = _records_as_json(
        with_columns(responses, slug=slug()), "slug", "market_hash_name", "response_id"
    )
    return with_columns(records, record="raw").drop("raw")


def _records_as_json(responses: DataFrame, *keep_columns: str) -> DataFrame:
    records = responses.filter("http_status = 200").selectExpr(
        *keep_columns, f"posexplode({_EXACT_RECORDS_EXPR}) AS (pos, record)"
    )
    return with_columns(records, raw=js.to_json_lossless("record"))


def violations(responses: DataFrame) -> DataFrame:
    """Return one row per sale schema violation, identifying the record, the dotted field `path` and an error `code`."""
    records = explode_records(responses, "response_id")
    return records.selectExpr(
        "response_id", "pos", f"inline({sale_violations('record')})"
    )


def valid_records(responses: DataFrame) -> DataFrame:
    """Return each record that matches the schema as the typed struct `sale`, even if its response was rejected."""
    parsed = with_column_evaluated_once(
        explode_records(responses, "response_id"), "sale", parse_sale("record")
    )
    return parsed.filter("sale IS NOT NULL").drop("record")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate each response and return the columns needed by the sales table, the quarantine and the reports.

    `sales` holds the parsed records, with null for each invalid one. `outcome` is the status, except that 'ok' becomes
    'loaded' or 'rejected'. The only raw input retained is the first invalid record or a malformed body, plus the
    pattern data from bodies whose numbers could lose precision in a variant.
    """
    parsed = with_column_evaluated_once(
        decode(responses),
        "sales",
        f"transform(records, record -> {parse_sale('record')})",
    )
    first_invalid_pos = "int(nullif(array_position(transform(sales, sale -> sale IS NULL), true), 0) - 1)"
    needs_raw_json = (
        "exists(sales, sale -> sale IS NULL OR sale.item.blue_gem IS NOT NULL)"
    )
    parsed = with_column_evaluated_once(
        parsed,
        "exact",
        f"IF({needs_raw_json}, {js.array_elements(_EXACT_BODY_EXPR)}, NULL)",
    )
    return with_columns(parsed, bad_pos=first_invalid_pos).selectExpr(
        "response_id",
        "run_date",
        "fetched_at",
        "market_hash_name",
        "coalesce(paint_index, 0) AS paint_index",
        "IF(status = 'ok', IF(bad_pos IS NULL, 'loaded', 'rejected'), status) AS outcome",
        "coalesce(sales, array()) AS sales",
        "bad_pos",
        "get(records, bad_pos) AS bad_record",
        f"{js.to_json_lossless('get(coalesce(exact, records), bad_pos)')} AS bad_text",
        f"transform(exact, record -> {js.to_json_lossless(js.get_field('record', 'item.blue_gem'))}) AS exact_blue_gems",
        "IF(status = 'malformed', body, NULL) AS bad_body",
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the parsed records of accepted responses, with or without reference prices."""
    return _explode_typed_records(validated.filter("outcome = 'loaded'"))


def flat_sales(validated: DataFrame) -> DataFrame:
    """Flatten accepted records into sales table rows. Sales without reference prices are unusable and are skipped."""
    return (
        accepted_records(validated)
        .filter(_IS_PRICED)
        .selectExpr("response_id", "pos", *alias_exprs(_FLAT_SALE))
    )


def flatten_valid_sales(responses: DataFrame) -> DataFrame:
    """Flatten every valid, priced record into a sales table row, even if its response has invalid records."""
    return (
        _explode_typed_records(validate_responses(responses))
        .filter(_IS_PRICED)
        .selectExpr(*alias_exprs(_FLAT_SALE))
    )


def _explode_typed_records(validated: DataFrame) -> DataFrame:
    return validated.selectExpr("*", "posexplode(sales) AS (pos, sale)").selectExpr(
        "response_id",
        "run_date",
        "fetched_at",
        "pos",
        "sale",
        "get(exact_blue_gems, pos) AS exact_blue_gem",
    )


def quarantine_records(validated: DataFrame) -> DataFrame:
    """Return one row per rejected or malformed response: its first invalid record, errors and dropped record count."""
    errors_expr = f"sort_array(transform({sale_violations('bad_record')}, found -> concat(found.path, ':', found.code)))"
    rejected = validated.filter("outcome IN ('rejected', 'malformed')")
    return with_column_evaluated_once(
        rejected, "errors", f"IF(bad_pos IS NULL, array('$:malformed'), {errors_expr})"
    ).selectExpr(
        "response_id",
        "bad_pos AS pos",
        "array_size(errors) AS n_errors",
        "array_join(errors, ';') AS error",
        "IF(bad_pos IS NULL, bad_body, bad_text) AS raw",
        "array_size(sales) AS n_lost",
        "current_timestamp() AS quarantined_at",
    )


def outcomes(validated: DataFrame) -> DataFrame:
    """Return one row per response with its outcome and the count and total price of its loaded rows."""
    return validated.selectExpr(
        "response_id",
        "run_date",
        "market_hash_name",
        "paint_index",
        "outcome",
        f"bigint(array_size({_LOADED_SALES})) AS rows_inserted",
        f"{array_sum(f'{_LOADED_SALES}.price')} AS price_sum",
    )


def reconciliation_report(validated: DataFrame) -> DataFrame:
    """Count each run's responses and records by outcome, along with the distinct sales loaded."""
    n_valid = count_where("sales", "sale -> sale IS NOT NULL")
    count_exprs = {
        "n_responses": "1",
        "n_failed": "int(outcome = 'failed')",
        "n_malformed": "int(outcome = 'malformed')",
        "n_no_sales": "int(outcome IN ('empty', 'unavailable'))",
        "n_faulty": "int(outcome = 'rejected')",
        "n_accepted": "int(outcome = 'loaded')",
        "n_records": "array_size(sales)",
        "n_invalid": f"array_size(sales) - {n_valid}",
        "n_lost": f"IF(outcome = 'rejected', {n_valid}, 0)",
        "n_unpriced": f"IF(outcome = 'loaded', {count_where('sales', f'sale -> NOT {_IS_PRICED}')}, 0)",
        "n_loaded": f"array_size({_LOADED_SALES})",
    }
    sale_keys = f"transform({_LOADED_SALES}, sale -> {struct({name: _FLAT_SALE[name] for name in SALE_KEY})})"
    responses = validated.selectExpr(
        "run_date", *alias_exprs(count_exprs), "outcome", "sales"
    )
    # Sum each response's counts from its first exploded row only, so one pass gives both totals and distinct sales.
    exploded = responses.selectExpr(
        "run_date", *count_exprs, f"posexplode_outer({sale_keys}) AS (place, sale_key)"
    )
    counts_by_sale = aggregate(
        exploded,
        ["run_date", "sale_key"],
        *(f"sum(IF(place > 0, 0, {name})) AS {name}" for name in count_exprs),
    )
    return aggregate(
        counts_by_sale,
        ["run_date"],
        *(f"sum({name}) AS {name}" for name in count_exprs),
        "count(sale_key) AS n_sales",
    )
