"""Column defaults, model inputs and comparisons of asking prices with past sales for active listings."""

from pyspark.sql import DataFrame

from salelens.functions.dates import utc_date
from salelens.functions.items import listed_attachment_prices, wear_position
from salelens.functions.syntax import array_sum
from salelens.operators.frames import aggregate, with_columns
from salelens.schemas import ITEM_KEY

DEFAULTS = {"stickers": "[]", "keychains": "[]", "scm_price": 0}

# Each item's listings for a day are salted across this many join keys to reduce skew.
_SALT_BUCKETS = 64


def with_defaults(listings: DataFrame) -> DataFrame:
    """Fill null attachments and reference prices. Other values, including malformed JSON, are left unchanged."""
    return listings.fillna(DEFAULTS)


def with_model_inputs(listings: DataFrame) -> DataFrame:
    """Keep listings with a reference price and add all model inputs. Pattern scores are unavailable and set to zero."""
    priced_listings = with_columns(
        listings.filter("scm_price > 0"),
        sticker_prices=listed_attachment_prices("stickers"),
        keychain_ref_price=f"coalesce(get({listed_attachment_prices('keychains')}, 0), 0)",
    )
    return priced_listings.selectExpr(
        "* EXCEPT (sticker_prices)",
        f"{wear_position()} AS float_position_in_bucket",
        "array_size(sticker_prices) AS n_stickers",
        f"{array_sum('sticker_prices')} AS total_sticker_value",
        "total_sticker_value / scm_price AS sticker_to_base_ratio",
        "0D AS fade_pct",
        "0L AS fade_rank",
        "0D AS blue_gem_playside",
    )


def ask_premium(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each listing's daily asking price with the item's last sale before that day.

    This as-of join avoids sorting all of an item's listings or sales in one partition. Both sides are first reduced to
    daily grain, so the window size is bounded by the date range regardless of volume. Listings are then matched with
    a salted equi-join.
    """
    item_day_key = [*ITEM_KEY, "_snapshot_date"]
    salted = with_columns(listings, salt=f"pmod(xxhash64(listing_id), {_SALT_BUCKETS})")
    daily_asks = aggregate(
        salted,
        ["listing_id", *item_day_key, "salt"],
        "max(struct(_ingested_at, price)).price AS ask",
    )

    closing_sales = aggregate(
        sales.filter("price > 0"),
        [*ITEM_KEY, f"date_add({utc_date('sold_at')}, 1) AS _snapshot_date"],
        "max(struct(sold_at, id, price)) AS sale",
    )
    timeline = closing_sales.unionByName(
        salted.select(*item_day_key, "salt").distinct(), allowMissingColumns=True
    )
    window_spec = f"PARTITION BY {', '.join(ITEM_KEY)} ORDER BY _snapshot_date, salt NULLS FIRST ROWS UNBOUNDED PRECEDING"
    last_sales = with_columns(
        timeline, sale=f"last(sale, true) OVER ({window_spec})"
    ).filter("salt IS NOT NULL")

    return daily_asks.join(last_sales, [*item_day_key, "salt"], "left").selectExpr(
        "listing_id",
        "_snapshot_date",
        *ITEM_KEY,
        "ask",
        "sale.id AS last_sale_id",
        "sale.sold_at AS last_sold_at",
        "sale.price AS last_price",
        "ask / sale.price AS ask_ratio",
    )
