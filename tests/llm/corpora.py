"""Helpers for building small test corpora. All text here is synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñа ß".split()
# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = "version findings fields position salt n_rows key words length start anchor node fingerprint".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_docs_df(spark: SparkSession, docs: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame from the documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and the given output columns, all set to 'mine', plus a null `lang` column."""
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMNS, *output_columns]}
    ).withColumn("lang", F.lit(None).cast("string"))


def assert_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that column names are unique and the clashing columns are unchanged, except `overwritten_columns`."""
    assert len(set(df.columns)) == len(df.columns)
    preserved_columns = [
        name for name in CLASHING_COLUMNS if name not in overwritten_columns
    ]
    assert set(rows(df, *preserved_columns, "lang")) == {
        ("mine",) * len(preserved_columns) + (None,)
    }


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, converting nested arrays and structs to tuples."""
    return Counter(
        _to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[Document]:
    """Read the first two columns of a Parquet table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
