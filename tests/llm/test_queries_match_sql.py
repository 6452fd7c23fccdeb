"""Compare corpus queries with their SQL equivalents in DuckDB, and check the physical plans of JVM-only queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from salelens.llm import queries
from salelens.llm.equivalent_sql import get_query_sql
from tests.comparison import assert_same_rows, run_statement

QUERIES_WITH_SQL = [
    "line_dedup",
    "benchmark_decontamination",
    "substring_dedup",
    "exact_top_k",
    "url_filter",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, small_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, small_dir),
        run_statement(get_query_sql(name), small_dir),
    )


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.benchmark_decontamination]
)
def test_plans_have_no_python_udfs_or_cartesian_joins(
    spark, small_dir, capsys, monkeypatch, query
):
    dataframe_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args, **kwargs: writer._df.explain()
        or original_parquet(writer, *args, **kwargs),
    )
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )
