"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from salelens.sources.scratch import stage_to_parquet
from tests.llm.corpora import CLASHING_COLUMNS, random_text, rows

FOOTER = random_text(1000, 12)
ITEM = random_text(1001, 25)
STORY = random_text(1002, 20_000)
EXTRA_COLUMNS = [
    *CLASHING_COLUMNS,
    "kept_text",
    "contaminated",
    "score",
    "original",
    "result",
    "a.b",
]
TEXTS = [
    *((n, random_text(n, 80)) for n in range(60)),
    *(
        (n, f"{random_text(n, 40)} idiot {random_text(-n, 40)} moron scum")
        for n in range(100, 112)
    ),
    *((n, f"{random_text(n, 80)}\n{FOOTER}") for n in range(200, 205)),
    *[
        (300, STORY),
        (301, f"{STORY} more"),
        (302, random_text(302, 80)),
        (302, random_text(302, 80)),
    ],
    *[
        (400, f"{random_text(400, 50)} {ITEM}"),
        (500, None),
        (501, ""),
        (None, random_text(502, 80)),
    ],
]


def write_data_dir(data_dir, docs) -> str:
    null_column = pa.nulls(len(docs), pa.string())
    document_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "lang": null_column,
        "source": null_column,
        "n_chars": null_column.cast(pa.int64()),
        **dict.fromkeys(EXTRA_COLUMNS, null_column.fill_null("mine")),
    }
    tables = {
        "documents": document_columns,
        "labels": {
            "doc_id": [*range(30), *range(100, 106)],
            "toxic": [0] * 30 + [1] * 6,
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, dropped_ids_by_stage = docs_df.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        input_ids, docs_df = rows(docs_df, "doc_id"), stage_to_parquet(
            stage(spark, docs_df, data_dir)
        )
        dropped_ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in input_ids - rows(docs_df, "doc_id")
        )
    assert dropped_ids_by_stage == {
        "toxicity": list(range(100, 112)),
        "line_dedup": [],
        "simhash_near_dedup": [301, 302, 501],
        "benchmark_decontamination": [400],
        "sentencepiece": [],
    }
    expected_texts = dict(TEXTS) | {n: random_text(n, 80) for n in range(200, 204)}
    for row in docs_df.collect():
        assert (row.text, row.n_chars or 0) == (
            expected_texts[row.doc_id],
            len(row.text or ""),
        )
        assert row.round_trips and row.n_tokens == len(row.ids)
        assert {row[name] for name in EXTRA_COLUMNS} == {"mine"}


def test_handles_empty_input(spark, tmp_path):
    assert not rows(
        corpus_pipeline.run(spark, write_data_dir(tmp_path, [])), "doc_id", "ids"
    )
