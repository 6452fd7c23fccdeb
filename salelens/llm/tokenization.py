"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

import os
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.batch_encoder import BatchEncoder
from salelens.llm.documents import (
    split_batches_by_bytes,
    text_bytes,
    with_struct_fields,
)
from salelens.llm.piece_model import PieceModel
from salelens.shipping import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"

_BYTES_PER_BATCH = 2**20
_ROWS_PER_OUTPUT_BATCH = 256


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode `text` into an `ids` column, matching the sentencepiece library without BOS/EOS tokens or sampling.

    `model_file` only needs to exist on the driver. It defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Null or empty text produces no ids. Runtime is linear in text length, even for text without spaces. Rows are encoded
    independently, including duplicates, and no other column is read. Empty input returns an empty DataFrame.
    """
    load_encoder = _broadcast_model(docs.sparkSession, model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(load_encoder(), batches)

    return docs.withColumn("ids", encode(text_bytes()))


def decode_ids(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column, matching the sentencepiece library.

    An empty array decodes to an empty string. An array that is null, or contains a null or out-of-vocabulary id,
    decodes to null. Rows are decoded independently, regardless of length. Empty input returns an empty DataFrame.
    """
    load_encoder = _broadcast_model(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_encoder().model
        for id_lists in batches:
            for texts in batched(
                (_decode_or_none(model, ids.values) for ids in id_lists),
                _ROWS_PER_OUTPUT_BATCH,
            ):
                yield pa.array(texts, pa.string())

    return df.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add `ids` and `decoded` in a single Python UDF. Equivalent to `encode_texts` followed by `decode_ids`."""
    load_encoder = _broadcast_model(docs.sparkSession, model_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for id_lists in _encode_batches(encoder, batches):
            texts = pa.array(
                [_decode_or_none(encoder.model, ids.values) for ids in id_lists],
                pa.string(),
            )
            yield pa.StructArray.from_arrays([id_lists, texts], ["ids", "decoded"])

    return with_struct_fields(docs, encode_and_decode(text_bytes()))


def _encode_batches(
    encoder: BatchEncoder, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for batch in split_batches_by_bytes(
        (pa.record_batch({"text": texts}) for texts in batches),
        "text",
        _BYTES_PER_BATCH,
    ):
        yield encoder.encode(batch["text"])


def _decode_or_none(model: PieceModel, values: pa.Array | None) -> str | None:
    if values is None or values.null_count:
        return None
    ids = values.to_numpy()
    return model.decode(ids) if np.all((ids >= 0) & (ids < len(model.pieces))) else None


def _broadcast_model(
    spark: SparkSession, model_file: str | None
) -> Callable[[], BatchEncoder]:
    """Broadcast the model, whose size scales with its vocabulary, and return an encoder loader for tasks to call."""
    ship_library(spark)
    model = PieceModel(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model_broadcast = spark.sparkContext.broadcast(pickle.dumps(model))
    return lambda: _get_worker_encoder(model_broadcast.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(pickled: bytes) -> BatchEncoder:
    """Return this Python worker's cached encoder, so its lookup tables and word cache are reused across tasks."""
    return BatchEncoder(pickle.loads(pickled))
