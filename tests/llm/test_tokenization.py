import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from salelens.llm import piece_model, queries
from salelens.llm.batch_encoder import BatchEncoder
from salelens.llm.piece_model import PieceModel
from salelens.llm.tokenization import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    round_trip,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    random_text,
    rows,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = ["", " ", "\n", " a", "a ", "▁a▁", "a\r\n\r\r\r\n\tb"]
EDGE_CASE_TEXTS += ["<s></s><unk><0x41>", "\x00a\x00", "𝒳😀梦\ufeff\ufffd"]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def assert_same_round_trip(model, library, text):
    ids = model.encode(text.encode())
    assert ids.tolist() == library.encode(text), repr(text)
    assert model.decode(ids) == library.decode(ids.tolist()), repr(text)


def assert_same_batch(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_edge_cases_and_tied_merges_match_sentencepiece(model, library):
    runs = [
        f"{affix}{char * length}{affix}"
        for char in " a=-\r"
        for length in range(1, 70)
        for affix in ("", "t", "\n")
    ]
    for text in EDGE_CASE_TEXTS + runs:
        assert_same_round_trip(model, library, text)
    assert_same_batch(BatchEncoder(model), library, EDGE_CASE_TEXTS + runs)


def test_every_piece_with_random_suffix_matches_sentencepiece(model, library):
    rng = random.Random(0)
    texts = [
        piece + "".join(rng.choices(model.pieces, k=2)).lstrip("▁")
        for piece in model.pieces
    ]
    for text in texts:
        assert_same_round_trip(model, library, text)
    assert_same_batch(BatchEncoder(model), library, texts)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text(" ▁\nethians"))
def test_arbitrary_text_matches_sentencepiece(model, library, text):
    assert_same_round_trip(model, library, text)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    batches=st.lists(st.lists(st.text(" ▁\nethé"))),
    max_bytes=st.sampled_from([0, 100, 10_000]),
)
def test_arbitrary_batches_encode_within_cache_size_limit(
    model, library, batches, max_bytes
):
    encoder = BatchEncoder(model, max_bytes)
    for texts in batches:
        assert_same_batch(encoder, library, texts)
        assert encoder.remembered.nbytes <= max_bytes


def test_cache_evicts_least_recently_used_words(model, library):
    encoder = BatchEncoder(model, max_bytes=32)
    for text in ("the", "and", "the", "for"):
        assert_same_batch(encoder, library, [text])
    assert encoder.remembered["word"].to_pylist() == [b" for", b" the"]


def test_invalid_utf8_matches_sentencepiece(model, library):
    # These byte sequences are intentionally malformed.
    for text in (
        b"a\xffb",
        b"\xe2\x96 x",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ):
        assert model.encode(text).tolist() == library.encode(text)
        assert_same_batch(BatchEncoder(model), library, [text, b"\x81" + text])


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    for _ in range(5000):
        ids = [
            rng.randrange(rng.choice([3, 262, 32_000]))
            for _ in range(rng.randint(1, 6))
        ]
        assert model.decode(np.array(ids)) == library.decode(ids), ids


def test_full_caches_do_not_affect_output(model_file, library, monkeypatch):
    monkeypatch.setattr(piece_model, "MAX_CACHED_PAIRS", 5)
    encoder = BatchEncoder(PieceModel(model_file), max_bytes=150)
    assert_same_round_trip(encoder.model, library, random_text(0, 500))
    for seed in (0, 1, 0):
        assert_same_batch(encoder, library, [random_text(seed, 500)])


def test_rejects_non_bpe_model(library, tmp_path):
    unigram = model_format.ModelProto.FromString(library.serialized_model_proto())
    unigram.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    with pytest.raises(ValueError, match="BPE type"):
        PieceModel(str(tmp_path / "unigram.model"))


@pytest.mark.parametrize(
    "operator", [round_trip, lambda docs: decode_ids(encode_texts(docs))]
)
def test_round_trip_handles_edge_cases_long_texts_and_empty_input(
    spark, library, operator
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    docs += [
        (22, random_text(0, 40_000).replace(" ", "")),
        *((n, random_text(n, 3)) for n in range(100, 1000)),
    ]
    result = operator(
        with_clashing_columns(create_docs_df(spark, docs), "ids", "decoded")
    )
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    expected = Counter(
        (doc_id, tuple(ids), library.decode(ids) if ids else "")
        for doc_id, ids in encoded
    )
    assert rows(result, "doc_id", "ids", "decoded") == expected
    assert_columns_preserved(result)
    assert not rows(operator(create_docs_df(spark, [])))


def test_invalid_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert rows(decode_ids(ids_df), "decoded") == {(None,): 4, ("",): 1}


def test_query_matches_sentencepiece(spark, library, small_dir):
    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in read_stored_rows(small_dir)
    ]
    expected = {
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids)),
        ): 1
        for doc_id, ids in encoded
    }
    assert rows(queries.sentencepiece_round_trip(spark, small_dir)) == expected
