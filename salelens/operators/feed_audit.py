"""Schema drift monitoring and profiling for the feed, which is undocumented and can change without notice."""

from pyspark.sql import DataFrame

from salelens.functions import json_values as js
from salelens.functions import sale_record
from salelens.functions.layout import Object
from salelens.functions.prices import usd
from salelens.functions.syntax import count_where, let, name_array, struct
from salelens.operators.feed import (
    RECORDS_EXPR,
    validate_responses,
    explode_records,
    valid_records,
)
from salelens.operators.frames import (
    aggregate,
    with_column_evaluated_once,
    with_columns,
)
from salelens.operators.quantiles import quantile_of_sorted

# Keys reported as drift when missing. This is stricter than the schema, where some of them are optional.
_EXPECTED_KEYS = {
    "": ("id", "sold_at", "price", "item", "reference"),
    "item": (
        "market_hash_name",
        "def_index",
        "paint_index",
        "paint_seed",
        "float_value",
        "is_stattrak",
        "is_souvenir",
        "rarity",
        "wear_name",
    ),
    "reference": ("base_price", "float_factor", "predicted_price", "quantity"),
}

# Minimum number of sales with a predicted price needed to report price ratio statistics.
MIN_RATIOS = 3

_HAS_BLUE_GEM = "coalesce(sale.item.blue_gem != '{}', false)"


def _finding_struct(path_expr: str, code: str) -> str:
    return struct({"path": path_expr, "code": f"'{code}'"})


def _key_drift_expr(place: str) -> str:
    """Build an expression that reports missing keys or a non-object value at the path `place` in `record`."""
    prefix = f"{place}." if place else ""
    missing_keys = f"array_except({name_array(_EXPECTED_KEYS[place])}, {js.object_keys('record', place)})"
    missing_finding = _finding_struct(f"concat('{prefix}', name)", "missing")
    not_object_finding = _finding_struct(f"'{place or '$'}'", "not_object")
    fallback = f"IF({js.get_field('record', place)} IS NULL, array(), array({not_object_finding}))"
    return f"coalesce(transform({missing_keys}, name -> {missing_finding}), {fallback})"


def _record_drift_expr() -> str:
    """Build an expression for the distinct (path, code) drift findings in `record`."""
    price_is_integer = f"coalesce({js.is_integer_literal(js.get_field('sticker', 'reference.price'))}, false)"
    has_price_drift = f"NOT {price_is_integer} AND array_size({js.object_keys('sticker', 'reference')}) > 0"
    finding = _finding_struct("'item.stickers.reference.price'", "not_integer")
    price_findings = f"IF(exists({js.array_elements('record', 'item.stickers')}, sticker -> {has_price_drift}), array({finding}), array())"
    return (
        f"concat({', '.join(map(_key_drift_expr, _EXPECTED_KEYS))}, {price_findings})"
    )


def drift_counts_by_response(responses: DataFrame) -> DataFrame:
    """Count affected records per response and (path, code). The row with a null path holds the total record count.

    Counts are computed within each response's row, so responses can be counted downstream without a distinct count.
    """
    decoded = with_column_evaluated_once(
        responses.filter("http_status = 200"), "records", RECORDS_EXPR
    )
    with_findings = with_column_evaluated_once(
        decoded,
        "findings",
        f"flatten(transform(records, record -> {_record_drift_expr()}))",
    )
    count_struct = struct(
        {
            "path": "kind.path",
            "code": "kind.code",
            "n_records": count_where("findings", "found -> found = kind"),
        }
    )
    total_struct = struct(
        {
            "path": "string(NULL)",
            "code": "string(NULL)",
            "n_records": "array_size(records)",
        }
    )
    counts_expr = f"concat(transform(array_distinct(findings), kind -> {count_struct}), array({total_struct}))"
    return with_findings.selectExpr("run_date", "fetched_at", f"inline({counts_expr})")


def drift_report(responses: DataFrame) -> DataFrame:
    """Report missing keys, non-object values and non-integer sticker prices, with their first and last run dates."""
    return aggregate(
        drift_counts_by_response(responses).filter("path IS NOT NULL"),
        ["path", "code"],
        "sum(n_records) AS n_records",
        "count(*) AS n_responses",
        "min(run_date) AS first_run_date",
        "max(run_date) AS last_run_date",
    )


def daily_drift_counts(responses: DataFrame) -> DataFrame:
    """Sum `drift_counts_by_response` per run. This gives a few rows a day, small enough to keep as streaming state."""
    return aggregate(
        drift_counts_by_response(responses),
        ["run_date", "path", "code"],
        "sum(n_records) AS n_records",
        "count(*) AS n_responses",
        "min(fetched_at) AS first_fetched_at",
    )


def daily_drift_shares(daily_counts: DataFrame) -> DataFrame:
    """Return each finding from `daily_drift_counts` with its share of that day's records."""
    daily_total = "max(IF(path IS NULL, n_records, NULL)) OVER (PARTITION BY run_date)"
    return with_columns(
        daily_counts, share=f"try_divide(n_records, {daily_total})"
    ).filter("path IS NOT NULL")


def unknown_fields(responses: DataFrame) -> DataFrame:
    """Report record fields that are not in the schema, with their counts and first and last run dates."""

    def unknown_keys_expr(parent: str, keys: str, schema: Object) -> str:
        field_struct = struct({"parent": f"'{parent}'", "field": "name"})
        return f"transform(coalesce(array_except({keys}, {name_array(schema.keys)}), array()), name -> {field_struct})"

    def unknown_object_keys_expr(place: str, schema: Object) -> str:
        return unknown_keys_expr(place or "$", js.object_keys("record", place), schema)

    def unknown_array_keys_expr(place: str, schema: Object) -> str:
        keys = f"transform({js.array_elements('record', place)}, element -> coalesce({js.object_keys('element')}, array()))"
        return unknown_keys_expr(place, f"flatten({keys})", schema)

    field_exprs = (
        unknown_object_keys_expr("", sale_record.SALE),
        unknown_object_keys_expr("item", sale_record.ITEM),
        unknown_object_keys_expr("reference", sale_record.REFERENCE_PRICES),
        unknown_object_keys_expr("item.fade", sale_record.FADE),
        unknown_array_keys_expr("item.stickers", sale_record.STICKER),
        unknown_array_keys_expr("item.keychains", sale_record.KEYCHAIN),
    )
    return aggregate(
        explode_records(responses, "run_date").selectExpr(
            "run_date", f"inline(concat({', '.join(field_exprs)}))"
        ),
        ["parent", "field"],
        "count(*) AS n_records",
        "min(run_date) AS first_run_date",
        "max(run_date) AS last_run_date",
    )


def field_population(responses: DataFrame) -> DataFrame:
    """Count the valid records that populate each optional field, per weapon type."""
    n_priced = count_where(
        "sale.item.stickers", "sticker -> sticker.reference IS NOT NULL"
    )
    return aggregate(
        valid_records(responses),
        ["sale.item.def_index AS def_index"],
        "count(*) AS n_records",
        "count(sale.reference) AS n_reference",
        "count(sale.reference.float_factor) AS n_float_factor",
        "count_if(array_size(sale.item.stickers) > 0) AS n_with_stickers",
        "count_if(array_size(sale.item.keychains) > 0) AS n_with_keychains",
        "count(sale.item.fade) AS n_fade",
        f"count_if({_HAS_BLUE_GEM}) AS n_blue_gem",
        "coalesce(sum(array_size(sale.item.stickers)), 0) AS n_stickers",
        f"coalesce(sum({n_priced}), 0) AS n_priced_stickers",
    )


def first_sales(responses: DataFrame) -> DataFrame:
    """Return the first record of each response, if valid, with its attachment counts and prices in USD."""
    first_sale_expr = sale_record.parse_sale(
        "try_variant_get(try_parse_json(body), '$[0]')"
    )
    sales = with_column_evaluated_once(
        responses.filter("http_status = 200"), "sale", first_sale_expr
    ).filter("sale IS NOT NULL")
    return sales.selectExpr(
        "response_id",
        "sale.sold_at",
        f"{usd('sale.price')} AS price_usd",
        "sale.item.float_value",
        "sale.item.paint_seed",
        "coalesce(array_size(sale.item.stickers), 0) AS n_stickers",
        "coalesce(array_size(sale.item.keychains), 0) AS n_keychains",
        "sale.item.fade.percentage AS fade_pct",
        f"{_HAS_BLUE_GEM} AS has_blue_gem",
        f"{usd('sale.reference.base_price')} AS base_usd",
        f"{usd('sale.reference.predicted_price')} AS predicted_usd",
        f"IF(sale.reference IS NULL, NULL, {usd('coalesce(sale.reference.keychain_price, 0)')}) AS keychain_usd",
        "sale.reference.float_factor",
        "try_divide(sale.price, sale.reference.predicted_price) AS sold_to_predicted",
    )


def response_summaries(responses: DataFrame) -> DataFrame:
    """Summarise each response's valid records: count, time range, price spread and sold-to-predicted price ratios."""
    valid_sales = "filter(sales, sale -> sale IS NOT NULL)"
    ratios = "transform(valid, sale -> try_divide(sale.price, sale.reference.predicted_price))"
    series = struct(
        {
            "prices": f"sort_array(transform(valid, sale -> {usd('sale.price')}))",
            "ratios": f"sort_array(array_compact({ratios}))",
            "times": "valid.sold_at",
        }
    )
    with_series = with_column_evaluated_once(
        validate_responses(responses), "series", let("valid", valid_sales, series)
    )
    reportable_ratios = (
        f"IF(array_size(series.ratios) >= {MIN_RATIOS}, series.ratios, NULL)"
    )
    return with_series.filter("array_size(series.prices) > 0").selectExpr(
        "response_id",
        "bigint(array_size(series.prices)) AS n_sales",
        "array_min(series.prices) AS min_usd",
        f"{quantile_of_sorted('series.prices', 0.5)} AS median_usd",
        "array_max(series.prices) AS max_usd",
        "try_divide(max_usd, median_usd) AS max_to_median",
        "array_min(series.times) AS first_sold_at",
        "array_max(series.times) AS last_sold_at",
        "bigint(array_size(series.ratios)) AS n_ratios",
        f"array_min({reportable_ratios}) AS min_ratio",
        f"{quantile_of_sorted(reportable_ratios, 0.5)} AS median_ratio",
        f"array_max({reportable_ratios}) AS max_ratio",
    )


def blue_gem_keys(sales: DataFrame) -> DataFrame:
    """Profile the keys and value types in the free-form `blue_gem` JSON. Non-object values are counted under '$'."""
    entries = "map_entries(try_cast(try_parse_json(blue_gem) AS MAP<STRING, VARIANT>))"
    numeric_value = "try_cast(entry.value AS DOUBLE)"
    field_struct = struct(
        {
            "field": "entry.key",
            "json_type": js.json_type("to_json(entry.value)"),
            "number": numeric_value,
        }
    )
    not_object_struct = struct(
        {"field": "'$'", "json_type": "'not_object'", "number": "double(NULL)"}
    )
    fields = sales.filter("blue_gem IS NOT NULL").selectExpr(
        f"inline(coalesce(transform({entries}, entry -> {field_struct}), array({not_object_struct})))"
    )
    return aggregate(
        fields,
        ["field", "json_type"],
        "count(*) AS n_sales",
        "min(IF(json_type = 'number', number, NULL)) AS min_value",
        "max(IF(json_type = 'number', number, NULL)) AS max_value",
    )
