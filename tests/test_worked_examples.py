"""Tests for tie-breaking rules and boundary conditions, using small tables with hand-computed expected results."""

import math
from datetime import date

import pytest

from salelens.plans import feed, premiums, profiling, sales
from tests.comparison import collect_records
from tests.samples import (
    utc_timestamp,
    make_listing,
    record,
    make_response,
    make_sticker,
    make_sale_version,
    write_data_folder,
)

LN2 = math.log(2)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns: str, where: str = "true", **tables) -> list[tuple]:
        result_df = (
            query(spark, write_data_folder(tmp_path, tables))
            .filter(where)
            .select(*columns)
            .orderBy(*columns)
        )
        return [
            tuple(round(x, 9) if isinstance(x, float) else x for x in row.values())
            for row in collect_records(result_df)
        ]

    return run_query


def make_sale(sale_id: str, ratio: float, **overrides) -> dict:
    """Build a sale priced at `ratio` times both its base and predicted reference prices."""
    return make_sale_version(
        sale_id,
        price=round(1024 * ratio),
        ref_base_price=1024,
        ref_predicted_price=1024,
        **overrides,
    )


def approx(value: float):
    return pytest.approx(value, abs=1e-8)


def test_hexbin_assigns_points_to_nearest_centre(run):
    # Keychain prices of 0 to 400 give u = x / 10, and targets of 0 to ln 8 give v = 23 * log2(ratio) / 3.
    # So (9.9, 7.67) is 0.34 from the centre (10, 8), but only 0.24 from (9.5, 7.5).
    points = [(0, 1), (400, 8), (96, 1), (104, 1), (99, 2), (101, 2), (104, 4)]
    sale_rows = [
        make_sale(str(i), ratio, keychain_ref_price=x)
        for i, (x, ratio) in enumerate(points)
    ]
    cells = run(
        profiling.hexbin_density,
        "feature",
        "u2",
        "v2",
        "n",
        where="target = 'target_b'",
        sale_versions=sale_rows,
    )
    assert cells == [
        ("keychain_ref_price", *cell)
        for cell in [
            (0, 0, 1),
            (19, 15, 1),
            (20, 0, 2),
            (21, 15, 1),
            (21, 31, 1),
            (80, 46, 1),
        ]
    ]


def test_box_plot_whiskers_lie_between_quartiles_and_iqr_fences(run):
    log2_ratios_by_wear = {
        "spread": [-5, -1, 0, 0, 1, 1, 1, 2, 3],
        "lopsided": [0, 0, 0, 3],
        "single": [2],
    }
    sale_rows = [
        make_sale(f"{wear}{i}", 2**x, wear_name=wear)
        for wear, log2_ratios in log2_ratios_by_wear.items()
        for i, x in enumerate(log2_ratios)
    ]
    columns = (
        "level",
        "n",
        "n_outliers",
        "whisker_low",
        "q1",
        "median",
        "q3",
        "whisker_high",
    )
    box_stats = run(
        profiling.category_box_stats,
        *columns,
        where="target = 'target_c' AND n < 14",
        sale_versions=sale_rows,
    )
    assert [(*row[:3], *(round(x / LN2, 6) for x in row[3:])) for row in box_stats] == [
        ("lopsided", 4, 1, 0, 0, 0, 0.75, 0.75),
        ("single", 1, 0, 2, 2, 2, 2, 2),
        ("spread", 9, 2, -1, 0, 1, 1, 2),
    ]


def test_listing_joins_to_latest_sale_before_snapshot_date(run):
    end_of_prior_day = utc_timestamp("2026-03-01T23:59:59.999999")
    sale_rows = [
        make_sale_version("10", sold_at=end_of_prior_day, price=999),
        make_sale_version("9", sold_at=end_of_prior_day, price=200),
    ]
    sale_rows += [
        make_sale_version("99", sold_at=end_of_prior_day, price=0),
        make_sale_version("1", sold_at=utc_timestamp("2026-03-02"), price=400),
    ]
    listing_rows = [
        make_listing("a", price=100),
        make_listing("a", price=300),
        make_listing("a", price=900, _ingested_at=end_of_prior_day),
    ]
    listing_rows += [
        make_listing("a", price=100, _snapshot_date=date(2026, 3, day))
        for day in (1, 30)
    ]
    columns = ("_snapshot_date", "ask", "last_sale_id", "ask_ratio")
    assert run(
        sales.listing_ask_premium,
        *columns,
        sale_versions=sale_rows,
        listing_snapshots=listing_rows,
    ) == [
        (date(2026, 3, 1), 100, None, None),
        (date(2026, 3, 2), 300, "9", 1.5),
        (date(2026, 3, 30), 100, "1", 0.25),
    ]


def test_version_churn_uses_first_matching_change_type(run):
    later_load = {
        "_ingested_at": utc_timestamp("2026-03-05"),
        "_snapshot_date": date(2026, 3, 5),
    }
    versions = [
        make_sale_version("a"),
        make_sale_version("a"),
        make_sale_version("b"),
        make_sale_version("c"),
        make_sale_version("d", sold_at=utc_timestamp("2026-03-04T23:00:00")),
    ]
    versions += [
        make_sale_version("a", price=1, ref_base_price=1, **later_load),
        make_sale_version("b", ref_predicted_price=1, **later_load),
    ]
    versions += [
        make_sale_version("c", ref_quantity=1, **later_load),
        make_sale_version("c", price=1, **later_load),
    ]
    columns = (
        "n_versions",
        "n_new",
        "n_corrected",
        "n_reappraised",
        "n_replayed",
        "mean_lag_days",
        "max_lag_days",
    )
    assert run(sales.version_churn, *columns, sale_versions=versions) == [
        (3, 0, 1, 1, 1, None, None),
        (4, 4, 0, 0, 0, 0.25, 1),
    ]


def test_attachment_premium_counts_distinct_sales_and_uses_latest_price(run):
    sale_rows = [
        make_sale(
            "old",
            1,
            stickers=[make_sticker(1, 900, name="b")] * 3,
            keychain_id=1,
            keychain_ref_price=0,
        ),
        make_sale(
            "new",
            2,
            stickers=[make_sticker(1, 50, name="Z"), make_sticker(1, 70)],
            _ingested_at=utc_timestamp("2026-04-01"),
        ),
        make_sale(
            "newest",
            4,
            stickers=[make_sticker(1, 0), make_sticker(None)],
            keychain_id=1,
            _ingested_at=utc_timestamp("2026-05-01"),
        ),
    ]
    columns = (
        "kind",
        "attachment_id",
        "name",
        "n_applied",
        "n_sales",
        "latest_ref_price",
        "multiplier",
    )
    assert run(premiums.attachment_premium, *columns, sale_versions=sale_rows) == [
        ("keychain", 1, None, 2, 2, None, 2),
        ("sticker", 1, "Decal", 6, 3, 70, 2),
    ]


def test_matched_set_is_compared_with_mixed_sets_of_same_sticker_count(run):
    sticker_cases = [
        (1, [1, 2]),
        (4, [None, None]),
        (6, [3, 3]),
        (8, [5, 6, 5]),
        (9, []),
    ]
    sale_rows = [
        make_sale(
            str(ratio),
            ratio,
            stickers=[make_sticker(sticker_id, 256) for sticker_id in ids],
        )
        for ratio, ids in sticker_cases
    ]
    columns = (
        "n_stickers",
        "set_size",
        "n",
        "median_sticker_ratio",
        "multiplier",
        "bonus",
    )
    assert run(premiums.matched_sticker_sets, *columns, sale_versions=sale_rows) == [
        (2, 1, 2, 0.5, 2, 1),
        (2, 2, 1, 0.5, 6, 3),
        (3, 2, 1, 0.75, 8, None),
    ]


def test_feed_probe_ratios_require_three_appraised_sales(run):
    def make_priced_record(price: int, predicted_price: int = 100, **overrides) -> dict:
        return record(
            {"price": price, "reference.predicted_price": predicted_price, **overrides}
        )

    records = [
        make_priced_record(100, sold_at="2026-03-01T11:00:00+02:00"),
        make_priced_record(200),
        make_priced_record(600),
        make_priced_record(1000, 0),
        None,
    ]
    responses = [
        make_response(1, records),
        make_response(
            2,
            [
                make_priced_record(0),
                make_priced_record(0),
                make_priced_record(50, reference={}),
            ],
        ),
        make_response(3, [None]),
    ]
    columns = (
        "response_id",
        "n_sales",
        "median_usd",
        "max_to_median",
        "first_sold_at",
        "n_ratios",
        "median_ratio",
    )
    assert run(feed.feed_probe, *columns, sale_responses=responses) == [
        (1, 4, 4, 2.5, utc_timestamp("2026-03-01T09:00:00"), 3, 2),
        (2, 3, 0, None, utc_timestamp("2026-03-01T10:00:00.123456"), 2, None),
    ]


def test_weeks_start_on_monday_and_rolling_window_spans_four_calendar_weeks(run):
    ratio_by_timestamp = {
        "2026-03-01T23:59:59": 8,
        "2026-03-02T00:00:00": 2,
        "2026-03-08T23:59:59": 0.5,
        "2026-03-23T00:00:00": 1,
    }
    sale_rows = [
        make_sale(ts, ratio, sold_at=utc_timestamp(ts))
        for ts, ratio in ratio_by_timestamp.items()
    ]
    columns = ("week_start", "n", "multiplier", "mdape", "rmse_4w")
    assert run(premiums.weekly_appraisal_error, *columns, sale_versions=sale_rows) == [
        (date(2026, 2, 23), 1, 8, 0.875, approx(3 * LN2)),
        (date(2026, 3, 2), 2, 1, 0.75, approx(math.sqrt(11 / 3) * LN2)),
        (date(2026, 3, 23), 1, 1, 0, approx(math.sqrt(2 / 3) * LN2)),
    ]
