"""Tests for sale record schema validation and the ingestion of valid and invalid responses."""

import json
from datetime import date

import pytest

from salelens.functions.items import blue_gem_playside
from salelens.operators import feed, feed_audit
from salelens.schemas import RESPONSES
from tests.awkward import (
    FINE_PRICE_CASES,
    LONG_NUMBERS,
    RECORD_CASES,
    REPEATED_KEY_CASES,
)
from tests.comparison import collect_records
from tests.samples import (
    ABSENT,
    MARKET_HASH_NAME,
    utc_timestamp,
    create_df,
    record,
    make_response,
)


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[int, tuple[str, list[str]]]:
    """Validate each case as a separate response and return its outcome and violations, keyed by case index."""
    responses_df = create_df(
        spark,
        [
            make_response(i, [record(overrides)])
            for i, (overrides, _) in enumerate(RECORD_CASES)
        ],
        RESPONSES,
    )
    results = {
        row.response_id: (row.outcome, [])
        for row in feed.outcomes(feed.validate_responses(responses_df)).collect()
    }
    for row in feed.violations(responses_df).collect():
        results[row.response_id][1].append(f"{row.path}:{row.code}")
    return results


@pytest.mark.parametrize("case", range(len(RECORD_CASES)))
def test_record_has_exactly_the_expected_violations(verdicts, case):
    outcome, violations = verdicts[case]
    expected = RECORD_CASES[case][1]
    assert sorted(violations) == expected
    assert outcome == ("rejected" if expected else "loaded")


def flatten(spark, *records) -> list[dict]:
    return collect_records(
        feed.flat_sales(
            feed.validate_responses(
                create_df(spark, [make_response(1, records)], RESPONSES)
            )
        ).orderBy("pos")
    )


def test_flattening_populates_every_column(spark):
    second_keychain = {"stickerId": 6, "slot": 1, "name": "L"}
    sale_record = record(
        {"item.keychains": [*record()["item"]["keychains"], second_keychain]}
    )
    assert flatten(spark, sale_record) == [
        {
            "response_id": 1,
            "pos": 0,
            "id": "s1",
            "sold_at": utc_timestamp("2026-03-01T10:00:00.123456"),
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
            "stickers": [
                {
                    "sticker_id": 1,
                    "slot": 0,
                    "name": "A",
                    "ref_price": 300,
                    "ref_qty": 9,
                },
                {"sticker_id": 2, "slot": 1, "name": "B", "ref_price": 0, "ref_qty": 0},
            ],
            "keychain_id": 5,
            "keychain_pattern": 42,
            "keychain_name": "K",
            "keychain_ref_price": 80,
            "fade_pct": None,
            "fade_rank": None,
            "fade_type": None,
            "blue_gem": '{"playside_blue":12.5}',
            "ref_base_price": 1000,
            "ref_float_factor": 1.25,
            "ref_predicted_price": 1200,
            "ref_quantity": 50,
            "ref_keychain_price": 0,
            "_ingested_at": utc_timestamp("2026-07-01T06:00:00.123"),
            "_snapshot_date": date(2026, 7, 1),
        }
    ]


def test_timestamps_are_normalized_to_utc_and_truncated_to_microseconds(spark):
    timestamps = [
        "2026-03-01T00:30:00.999999999+02:00",
        "2026-03-01T23:30:00-05:30",
        "2026-03-01T10:00:00",
    ]
    assert [
        row["sold_at"]
        for row in flatten(spark, *(record({"sold_at": ts}) for ts in timestamps))
    ] == [
        utc_timestamp("2026-02-28T22:30:00.999999"),
        utc_timestamp("2026-03-02T05:00:00"),
        utc_timestamp("2026-03-01T10:00:00"),
    ]


def test_unpriced_sales_are_skipped_without_rejecting_response(spark):
    unpriced_records = [record({"reference": value}) for value in (ABSENT, None, {})]
    assert [row["pos"] for row in flatten(spark, *unpriced_records, record())] == [3]


def test_invalid_record_quarantines_only_its_own_response(spark):
    invalid_record = record({"price": 1.5, "id": ABSENT})
    responses = [
        make_response(1, [record(), invalid_record, None]),
        make_response(2, [record()]),
        make_response(3, body='[{"id": '),
    ]
    validated_df = feed.validate_responses(create_df(spark, responses, RESPONSES))
    assert [row.response_id for row in feed.flat_sales(validated_df).collect()] == [2]
    rejected, malformed = sorted(feed.quarantine_records(validated_df).collect())
    assert (rejected.pos, rejected.n_errors, rejected.error, rejected.n_lost) == (
        1,
        2,
        "id:missing;price:type",
        3,
    )
    assert json.loads(rejected.raw) == invalid_record
    assert malformed[:6] == (3, None, 1, "$:malformed", '[{"id": ', 0)
    assert rejected.quarantined_at is not None


def test_drift_detection_is_stricter_than_schema_validation(spark):
    drifted_records = [
        record({"item.stickers.0.reference.price": "300"}),
        record({"reference.float_factor": ABSENT}),
    ]
    responses = [
        make_response(1, [record(), *drifted_records, *drifted_records]),
        make_response(2, drifted_records[:1]),
    ]
    assert sorted(
        row[:4]
        for row in feed_audit.drift_report(
            create_df(spark, responses, RESPONSES)
        ).collect()
    ) == [
        ("item.stickers.reference.price", "not_integer", 3, 2),
        ("reference.float_factor", "missing", 2, 1),
    ]


def test_integer_check_uses_exact_decimal_digits(spark):
    bodies = [
        json.dumps([record({"price": "@"})]).replace('"@"', price)
        for price in FINE_PRICE_CASES
    ]
    violations_df = feed.violations(
        create_df(
            spark,
            [make_response(i, body=body) for i, body in enumerate(bodies)],
            RESPONSES,
        )
    )
    expected = [
        (i, violation)
        for i, violations in enumerate(FINE_PRICE_CASES.values())
        for violation in violations
    ]
    assert (
        sorted(
            (row.response_id, f"{row.path}:{row.code}")
            for row in violations_df.collect()
        )
        == expected
    )


def test_long_numbers_retain_precision_in_all_json_columns(spark):
    blue_gem_json = (
        f'{{"a":[{",".join(LONG_NUMBERS)}],"b":"\\" 1e999","c":"{"x" * 200_000}"}}'
    )
    valid_body = json.dumps([record({"item.blue_gem": "@"})]).replace(
        '"@"', blue_gem_json
    )
    responses_df = create_df(
        spark,
        [
            make_response(1, body=f"[{', '.join(LONG_NUMBERS)}]"),
            make_response(2, body=valid_body),
        ],
        RESPONSES,
    )
    numbers_only_df = responses_df.filter("response_id = 1")
    validated_df = feed.validate_responses(responses_df)
    raw_rows = feed.raw_records(numbers_only_df).orderBy("pos").collect()
    assert [(row.json_type, row.raw) for row in raw_rows] == [
        ("number", text) for text in LONG_NUMBERS
    ]
    assert [
        row.record
        for row in feed.archive_records(numbers_only_df).orderBy("pos").collect()
    ] == LONG_NUMBERS
    assert [
        row.raw for row in feed.quarantine_records(validated_df).collect()
    ] == LONG_NUMBERS[:1]
    assert [row.blue_gem for row in feed.flat_sales(validated_df).collect()] == [
        blue_gem_json
    ]


def test_pattern_score_is_extracted_despite_duplicate_json_keys(spark):
    blue_gem_df = spark.createDataFrame(
        [(text,) for text in REPEATED_KEY_CASES], "blue_gem string"
    )
    assert (
        dict(blue_gem_df.selectExpr("blue_gem", blue_gem_playside()).collect())
        == REPEATED_KEY_CASES
    )
