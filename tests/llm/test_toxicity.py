"""Toxicity scoring tests. The abusive sentences are synthetic test data and do not target anyone."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salelens.llm import queries
from salelens.llm.toxicity.label_model import fit_label_model
from salelens.llm.toxicity.lexicons import Lexicons, TokenizedTexts
from salelens.llm.toxicity.scoring import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from salelens.llm.toxicity.voters import SEED_LEXICONS, Voters
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    with_clashing_columns,
)


def labels(spark, records):
    return spark.createDataFrame(records, "doc_id long, toxic int")


def make_text_with_words(seed: int, *words: str) -> str:
    return " ".join(
        f"{random_text(seed * 10 + i, 30)} {word}" for i, word in enumerate(words)
    )


def test_terms_are_counted_once_per_text_and_distinct_word():
    tokenized = TokenizedTexts(pa.array(["Stones, «STONES» stone", "", "stone ox"]))
    counts = pa.Table.from_batches(
        tokenized.term_counts(np.array([1, 0, 0.25]))
    ).to_pylist()
    actual = {row["term"]: (row["n"], row["n_toxic"]) for row in counts}
    assert (actual["stones"], actual["stone"], actual["ston*"], actual["ox"]) == (
        (1, 1),
        (2, 1.25),
        (3, 2.25),
        (1, 0.25),
    )


@pytest.mark.parametrize(
    ("text", "voting"),
    [
        ("", "few_cues no_cue"),
        (
            "You're such an IDIOT, shut up, moron",
            "insults dismissal name_calling two_cues",
        ),
        ("I will hurt you", "threat few_cues"),
        (f"{random_text(0, 1000)} take out the trash", "few_cues"),
    ],
    ids=["empty", "insult", "threat", "harmless"],
)
def test_expected_voters_fire(text, voting):
    voters = Voters(
        Lexicons(
            SEED_LEXICONS, pa.table({"term": ["rare"], "n": [2], "n_toxic": [2.0]}), 0.1
        )
    )
    (fired,) = voters.unpack(voters.vote(pa.array([text]), np.array([np.nan])))
    assert [
        name for name, has_fired in zip(voters.names, fired) if has_fired
    ] == voting.split()


def test_lexicon_hits_use_leave_one_out_counts():
    lexicons = Lexicons(
        {}, pa.table({"term": ["thrice"], "n": [3], "n_toxic": [3.0]}), base_rate=0.1
    )
    assert lexicons.hits(pa.array(["thrice"] * 2), np.array([np.nan, 1])).counts[
        :, -1
    ].tolist() == [1, 0]


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.4, 0.1], [0.02, 0.05, 0.1, 0.2, 0.7]
    )
    fired = (rng.random(rates.shape) < rates).astype(int)[:, [0, 1, 2, 3, 3, 4]]
    votes_toxic = np.array([True] * 5 + [False])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    model = fit_label_model(patterns, votes_toxic, counts, np.full(len(counts), np.nan))
    accuracies = [
        (is_toxic[fired[:, voter] == 1] == vote).mean()
        for voter, vote in enumerate(votes_toxic)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert divmod(np.triu(model.correlations, 1).argmax(), 6) == (3, 4)
    assert model.posterior(np.array([[0, 0, 0, 1, 1, 0]])) < 0.1


def test_learns_new_insults_from_sampled_labels_with_edge_case_rows(spark):
    docs = [
        (
            n,
            make_text_with_words(
                n, *(["zzyrk", "Qwompf!", f"zzyrk{n}"] if n % 5 == 0 else "abc")
            ),
        )
        for n in range(600)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, 0),
        (301, None),
        (None, 1),
        (9999, 1),
    ]
    edge_cases = [
        (700, None),
        (701, ""),
        (None, None),
        docs[1],
        (702, f"{random_text(1, 100_000)} zzyrk"),
    ]
    toxic_edge_cases = [
        (None, docs[0][1]),
        docs[5],
        (703, " ".join([docs[0][1]] * 1000)),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, docs + edge_cases + toxic_edge_cases),
        "toxic",
        "score",
        "votes",
        "features",
    )
    model = train_toxicity_model(docs_df, labels(spark, label_rows), max_examples=250)
    scored_df = score_toxicity(docs_df, model)
    assert set(rows(scored_df.where("predicted = 1"), "doc_id", "text")) == {
        *docs[::5],
        *toxic_edge_cases,
    }
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(
        docs + edge_cases + toxic_edge_cases
    )
    assert_columns_preserved(scored_df)
    non_toxic_df = drop_toxic(docs_df, model)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs_df.columns,
        480 + len(edge_cases),
    )


def test_toxic_near_duplicates_do_not_bias_model_against_neutral_words(spark):
    toxic_text = make_text_with_words(
        9000, "gardening", "idiot", "tulips", "moron", "compost"
    )
    docs = [
        (n, make_text_with_words(n, *(["idiot", "moron"] if n < 20 else "ab")))
        for n in range(200)
    ]
    docs += [(n, f"{toxic_text} {n}") for n in range(200, 300)]
    docs_df = create_docs_df(spark, docs)
    model = train_toxicity_model(
        docs_df, labels(spark, [(n, int(not 20 <= n < 200)) for n in range(300)])
    )
    neutral_score, toxic_score = model.classifier.score(
        pa.array(
            [make_text_with_words(9001, "gardening", "tulips", "compost"), toxic_text]
        )
    )
    assert neutral_score < 0.5 < toxic_score


def test_falls_back_to_seed_lexicons_without_labels(spark):
    docs_df = create_docs_df(
        spark,
        [
            (
                n,
                make_text_with_words(
                    n, *(["idiot", "vermin", "crap"] if n < 20 else "abc")
                ),
            )
            for n in range(200)
        ],
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, []))
    )
    assert set(rows(scored_df.where("predicted = 1"), "doc_id")) == {
        (n,) for n in range(20)
    }


def test_handles_empty_input(spark):
    model = train_toxicity_model(create_docs_df(spark, []), labels(spark, [(1, 1)]))
    assert not rows(score_toxicity(create_docs_df(spark, []), model))
    assert model.classifier.score(pa.array(["anything"])).tolist() == [0.5]


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = queries.toxicity(spark, medium_dir).toArrow().to_pandas()
    assert list(scored_df["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_df["doc_id"]
    ]
    held_out = scored_df[scored_df["held_out"]].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert not {
        row.doc_id for row in queries.training_labels(spark, medium_dir).collect()
    } & set(held_out["doc_id"])
    recall, false_positive_rate = (
        held_out[held_out["toxic"] == label]["predicted"].mean() for label in (1, 0)
    )
    assert recall >= 0.75 and false_positive_rate <= 0.02
