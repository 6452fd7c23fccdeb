"""Tests for physical plan properties that determine job scalability."""

import re
import zipfile
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from salelens.jobs.features import write_features
from salelens.operators import feed, feed_audit, frames, key_filter
from salelens.operators.features import build_current_features, get_or_build_features
from salelens.operators.key_filter import SaleFilter
from salelens.operators.versions import (
    current_sales,
    current_sales_for_keys,
    version_churn,
)
from salelens.plans import profiling, sales, scoring
from salelens.plans.inputs import Inputs
from salelens.schemas import RESPONSES, SALE_KEY, SALES
from salelens.shipping import ship_library
from salelens.sources import scratch
from salelens.sources.readers import read_with_schema, read_sales_or_features
from tests.comparison import assert_same_rows
from tests.samples import create_df, make_sale_version


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_feature_build_shuffles_once_after_partial_aggregation(
    spark, small_dir, explain
):
    plan = explain(build_current_features(Inputs(spark, small_dir).versions))
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert "partial_max" in plan and "Python" not in plan


def test_quality_report_prunes_unused_columns(spark, small_dir, explain):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", explain(profiling.quality_report(spark, small_dir))
    )
    assert read_schema.count(":") == 8


def test_only_key_filters_are_pushed_down(spark, small_dir, explain):
    filtered_df = current_sales(Inputs(spark, small_dir).versions).filter(
        "paint_index = 44 AND price > 5"
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", explain(filtered_df))
    assert "EqualTo(paint_index,44)" in pushed_filters and "price" not in pushed_filters


@pytest.mark.parametrize(
    "job",
    [
        lambda df: feed.flat_sales(feed.validate_responses(df)),
        feed_audit.response_summaries,
        feed.violations,
    ],
)
def test_response_validation_runs_once_without_shuffle(spark, small_dir, explain, job):
    plan = explain(
        job(read_with_schema(spark, f"{small_dir}/sale_responses.parquet", RESPONSES))
    )
    assert set(parse_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert plan.count("as struct<id:variant") == 1


def test_version_churn_shuffles_log_once_without_hot_keys(spark, small_dir, explain):
    plan = explain(version_churn(Inputs(spark, small_dir).versions))
    assert len(re.findall(r"hashpartitioning\(id#", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [sales.listing_ask_premium, scoring.approx_model_mdape, scoring.score_listings],
)
def test_queries_use_only_equi_joins(spark, small_dir, explain, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(explain(query(spark, small_dir)))
    )


@pytest.mark.parametrize(("limit", "is_hinted"), [(10_000, True), (100, False)])
def test_broadcast_hint_respects_size_limit(
    spark, capsys, monkeypatch, limit, is_hinted
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", limit)
    frames.broadcast_if_small(spark.range(100)).explain(True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted


def count_shuffled_rows(df) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("limit", [2**20, 0])
def test_unaffected_sales_are_not_shuffled(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    batch_df = create_df(
        session, [make_sale_version(str(n), price=1600) for n in range(20)], SALES
    )
    shuffled_row_counts = []
    for n_stored in (100, 10_000):
        versions_df = create_df(
            session, [make_sale_version(str(n)) for n in range(n_stored)], SALES
        ).union(batch_df)
        affected_df = current_sales_for_keys(versions_df, SaleFilter(batch_df), SALES)
        shuffled_row_counts.append(count_shuffled_rows(affected_df))
        assert_same_rows(affected_df, batch_df)
    assert 0 < shuffled_row_counts[0] == shuffled_row_counts[1]


def test_bloom_filter_false_positives_are_dropped(spark, small_dir, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(key_filter, "BLOOM_WORDS", 1)
    versions_df = Inputs(spark, small_dir).versions
    batch_df = versions_df.filter("price > 5000")
    expected_df = (
        current_sales(versions_df)
        .join(batch_df, list(SALE_KEY), "left_semi")
        .select(*SALES)
    )
    assert_same_rows(
        current_sales_for_keys(versions_df, SaleFilter(batch_df), SALES), expected_df
    )


def test_affected_item_filter_is_pushed_down(spark, small_dir, explain):
    sale_filter = SaleFilter(
        create_df(
            spark, [make_sale_version(market_hash_name=name) for name in "AB"], SALES
        )
    )
    assert "In(market_hash_name, [A,B])" in explain(
        sale_filter.roughly(Inputs(spark, small_dir).versions)
    )


def test_month_range_prunes_partitions_without_shuffle(spark, small_dir, explain):
    plan = explain(sales.sales_month_range(spark, small_dir))
    assert re.search(
        r"PartitionFilters: .*sold_month#\d+ >= 202603.*sold_month#\d+ <= 202605", plan
    )
    assert "Exchange" not in parse_plan_operators(plan)


def test_reading_stored_features_prunes_columns_without_shuffle(
    spark, small_dir, warehouse, explain
):
    versions_df = Inputs(spark, small_dir).versions
    write_features(warehouse, versions_df)
    columns = ["rarity", "target_b"]
    stored_df = get_or_build_features(
        read_sales_or_features(spark, warehouse.path("features")), columns
    )
    for df in (
        stored_df,
        scratch.stage_to_parquet(warehouse.features.read()).select(*columns),
    ):
        plan = explain(df)
        assert (
            "ReadSchema: struct<rarity:smallint,target_b:double>" in plan
            and "Exchange" not in parse_plan_operators(plan)
        )
    assert_same_rows(stored_df, get_or_build_features(versions_df, columns))


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_library_is_shipped_once_via_checkpoint_dir(spark):
    for _ in range(2):
        ship_library(spark)
    (archive_path,) = spark.sparkContext.listFiles
    assert spark.conf.get("spark.checkpoint.dir") in archive_path
    assert (
        "salelens/operators/frames.py"
        in zipfile.ZipFile(SparkFiles.get("salelens.zip")).namelist()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
