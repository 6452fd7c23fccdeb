"""A run-length encoded Burrows-Wheeler transform (BWT) with the suffix array sampled only at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Matching statistics are streamed as in Boucher et al. (2021):
within a run the match length grows by one per step, and at a run boundary it is derived from the samples.
"""

from collections.abc import Sequence

import numpy as np

# Alphabet: the end-of-input sentinel, the text separator, then the byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


class RunLengthIndex:
    """An index over multiple texts. Stores a few integers per run and one bit per row, but no text or suffix array."""

    def __init__(self, texts: Sequence[bytes]):
        self._lengths = np.array([len(text) for text in texts])
        self._ends = np.cumsum(self._lengths + 1) - 1
        symbols = (
            np.frombuffer(b"\0".join([*texts, b"\0"]), np.uint8).astype(np.uint16)
            + _FIRST_BYTE
        )
        symbols[self._ends], symbols[-1] = _SEPARATOR, _END
        packed = _pack_symbols(symbols)
        suffix_array, ranks = _build_suffix_array(packed)
        self._end_rows = ranks[self._ends]

        bwt = symbols[suffix_array - 1]
        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self._run_starts = _RankBitVector(is_run_start)
        self._first_rows = np.flatnonzero(is_run_start)
        self._last_rows = np.append(self._first_rows[1:], len(symbols)) - 1
        first_samples = suffix_array[self._first_rows]
        last_samples = suffix_array[self._last_rows]

        # LF mapping (one step back in the text) moves each run as a contiguous block, ordered by run symbol.
        order = np.argsort(bwt[self._first_rows], kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[order]
        self._shifts, self._shared_above, self._shared_below = np.zeros(
            (3, self.n_runs), np.int64
        )
        self._shifts[order] = (
            np.cumsum(run_lengths) - run_lengths - self._first_rows[order]
        )
        prev_runs, next_runs = order[:-1], order[1:]
        lcp = _common_prefix_lengths(
            packed, last_samples[prev_runs] - 1, first_samples[next_runs] - 1
        )
        self._shared_below[prev_runs] = self._shared_above[next_runs] = lcp

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT. Duplicate texts add almost no runs."""
        return len(self._first_rows)

    def matching_statistics(self) -> list[np.ndarray]:
        """Return the length of the longest repeated substring starting at each position of each text.

        The other occurrence is adjacent in suffix order. All texts are traversed backward in lockstep, each tracking
        its current row and the longest common prefix (LCP) with the rows above and below.
        """
        longest_first = np.argsort(-self._lengths)
        rows = self._end_rows[longest_first]
        ends = self._ends[longest_first]
        lengths = self._lengths[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(self._ends[-1], np.int32)
        steps = np.arange(1, lengths[0] + 1)
        for step, n_active in zip(
            steps, np.searchsorted(-lengths, -steps, side="right")
        ):
            rows = rows[:n_active]
            runs = self._run_starts.rank(rows) - 1
            lcp_above = np.where(
                rows == self._first_rows[runs],
                self._shared_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[runs],
                self._shared_below[runs],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self._shifts[runs]
            match_lengths[ends[:n_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
        return [
            match_lengths[end - length : end]
            for end, length in zip(self._ends, self._lengths)
        ]


class _RankBitVector:
    """A bit vector with constant-time rank queries, which count the set bits up to and including a position."""

    def __init__(self, bits: np.ndarray):
        self._words = (
            np.packbits(np.pad(bits, (0, -len(bits) % 64)))
            .view(">u8")
            .astype(np.uint64)
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        trailing_bits = (~positions & 63).astype(np.uint64)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] >> trailing_bits
        )


def _pack_symbols(symbols: np.ndarray) -> np.ndarray:
    """Pack the leading symbols of each suffix into one integer, preserving lexicographic order."""
    padded = np.pad(symbols, (0, _SYMBOLS_PER_WORD))
    packed = np.zeros(len(symbols), np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        packed <<= _SYMBOL_BITS
        packed |= padded[offset : offset + len(symbols)]
    return packed


def _build_suffix_array(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling (Manber and Myers, 1993)."""
    n = len(packed)
    index_bits = len(packed).bit_length()
    positions = np.arange(n)
    ranks = np.empty(n, np.int32)
    prefix_length = (63 - index_bits) // _SYMBOL_BITS
    keys = packed >> _SYMBOL_BITS * (_SYMBOLS_PER_WORD - prefix_length)
    while True:
        if keys.max() < 1 << 63 - index_bits:
            # Pack the position into the key's low bits so a plain sort can replace the much slower argsort.
            keys = np.sort(keys << index_bits | positions)
            suffix_array = keys & (1 << index_bits) - 1
            keys = keys >> index_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(
            np.append(False, keys[1:] != keys[:-1]), dtype=np.int32
        )
        if ranks[suffix_array[-1]] == n - 1:
            return suffix_array, ranks
        keys = ranks.astype(np.int64) << index_bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def _common_prefix_lengths(
    packed: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing one packed word at a time."""
    lcp = np.zeros(len(left), np.int64)
    diff_bits = packed[left] ^ packed[right]
    active = np.flatnonzero(diff_bits == 0)
    while len(active):
        lcp[active] += _SYMBOLS_PER_WORD
        diff_bits[active] = (
            packed[left[active] + lcp[active]] ^ packed[right[active] + lcp[active]]
        )
        active = active[diff_bits[active] == 0]
    for trailing_symbols in range(1, _SYMBOLS_PER_WORD):
        lcp += diff_bits < 1 << _SYMBOL_BITS * trailing_symbols
    return lcp
