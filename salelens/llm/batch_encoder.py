"""Batch tokenization that encodes word by word, so the prefix table is computed once per distinct word.

No piece combines a line feed with another character or contains a space after a non-space character. Texts are split
into words only at these boundaries, so splitting never changes their token IDs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salelens.llm.documents import iter_values
from salelens.llm.piece_model import PieceModel

# Enough for about a million words of prose and their token IDs.
MAX_CACHE_BYTES = 32 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Each cache entry also stores two offsets: one into the words and one into the token IDs.
_BYTES_PER_ID, _BYTES_PER_ENTRY = 4, 8


class BatchEncoder:
    """Encodes texts with a model, keeping an LRU cache of encoded words limited to `max_bytes`."""

    def __init__(self, model: PieceModel, max_bytes: int = MAX_CACHE_BYTES):
        self.model = model
        self.remembered = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        self._max_bytes = max_bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each UTF-8 text, matching the output of `PieceModel.encode`."""
        words = _words([self.model.normalize(text) for text in iter_values(texts)])
        dict_encoded = words.flatten().dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding any cache misses.

        Hash tables are built only from these words; the much larger cache is scanned as the probe side.
        """
        is_hit = pc.is_in(self.remembered["word"], words)
        cache_hits, self.remembered = self.remembered.filter(
            is_hit
        ), self.remembered.filter(pc.invert(is_hit))
        new_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_ids = pa.array(
            map(self.model.encode_normalized, new_words.to_pylist()),
            _TOKEN_IDS_TYPE,
            size=len(new_words),
        )
        batch_entries = pa.concat_batches(
            [cache_hits, pa.record_batch({"word": new_words, "ids": new_ids})]
        )
        self._remember(pa.concat_batches([batch_entries, self.remembered]))
        return batch_entries["ids"].take(pc.index_in(words, batch_entries["word"]))

    def _remember(self, entries_by_recency: pa.RecordBatch) -> None:
        n_bytes = pc.binary_length(entries_by_recency["word"])
        n_ids = entries_by_recency["ids"].value_lengths()
        entry_sizes = (
            n_bytes.to_numpy() + _BYTES_PER_ID * n_ids.to_numpy() + _BYTES_PER_ENTRY
        )
        self.remembered = entries_by_recency[
            : np.searchsorted(entry_sizes.cumsum(), self._max_bytes, side="right")
        ]


def _words(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each text into words that keep their leading spaces. Each line feed is a separate word."""
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_space = content == ord(" ")
    is_line_feed = content == ord("\n")
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[1:-1] = (
        is_space[1:] & ~is_space[:-1] | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
