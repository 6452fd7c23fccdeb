"""Term matching, and mining of lexicons of terms associated with toxic documents.

A term is a lowercase word, or a stem such as `idio*` that matches every word with that prefix.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.llm.documents import iter_values, split_batches_by_bytes
from salelens.sources.scratch import stage_to_parquet

STEM_LENGTHS = (4, 5, 6, 7)
MAX_MINED_TERMS = 20_000
# Minimum fraction of a mined term's occurrences that must be toxic.
MIN_TOXIC_SHARE = 0.6
# Log-likelihood ratios against the base rate. With many rare terms, the lower is often met by chance, the higher rarely.
WEAK_EVIDENCE, STRONG_EVIDENCE = 5.0, 14.0

SeedLexicons = Mapping[str, Sequence[str]]

_EPSILON = 1e-9
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


class TokenizedTexts:
    """A batch of texts tokenised into words. Terms are derived once per distinct word."""

    def __init__(self, texts: pa.Array):
        cleaned = [
            text.translate(_PUNCTUATION_TO_SPACE).strip()
            for text in iter_values(texts.cast(pa.binary()))
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(cleaned, pa.binary()).view(pa.string())
        )
        encoded = tokens.flatten().dictionary_encode()
        self.per_text = tokens.value_lengths().to_numpy()
        self.text_of = np.repeat(np.arange(len(texts)), self.per_text)
        normalized = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, _OTHER_PUNCTUATION)
        ).dictionary_encode()
        self._distinct_of = normalized.indices.take(encoded.indices).to_numpy()
        self._forms = [
            normalized.dictionary,
            *(_stems(normalized.dictionary, length) for length in STEM_LENGTHS),
        ]

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token position within the batch and the term index of every match."""
        term_lookup = np.stack(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in self._forms],
            axis=1,
        )
        positions = np.flatnonzero((term_lookup >= 0).any(axis=1)[self._distinct_of])
        term_ids = term_lookup[self._distinct_of[positions]]
        return (
            np.repeat(positions, (term_ids >= 0).sum(axis=1)),
            term_ids[term_ids >= 0],
        )

    def term_counts(self, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each term's occurrence count, raw and weighted by `labels`. A word counts once per text."""
        pair_keys = np.sort(
            self._distinct_of.astype(np.int64) * len(self.per_text) + self.text_of
        )
        word_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(self.per_text)
        )
        for form in self._forms:
            terms = form.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
            n, n_toxic = (
                np.bincount(term_ids + 1, weights)[1:]
                for weights in (None, labels[text_ids])
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "n": n, "n_toxic": n_toxic}
            )

    def own_uses(self, positions: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """For each match from `find`, count the distinct words in the same text that match the same term."""
        _, pair_ids = np.unique(
            term_ids.astype(np.int64) * len(self.per_text) + self.text_of[positions],
            return_inverse=True,
        )
        distinct_keys = np.unique(
            pair_ids * len(self._forms[0]) + self._distinct_of[positions]
        )
        return np.bincount(distinct_keys // len(self._forms[0]))[pair_ids]


class LexiconHits(NamedTuple):
    """Lexicon matches for a batch of texts."""

    n_words: np.ndarray
    # Matching words per text: one column per lexicon, then one for matches in any lexicon.
    counts: np.ndarray
    # Text index and term index of each match.
    texts: np.ndarray
    terms: np.ndarray


class Lexicons:
    """The seed lexicons plus four mined lexicons: words and stems, each split by strong or weak evidence."""

    def __init__(self, seeds: SeedLexicons, term_counts: pa.Table, base_rate: float):
        """`term_counts` holds the total (`n`) and toxic (`n_toxic`) occurrences of each `term` in the examples."""
        self.names = [
            *seeds,
            "strong_words",
            "strong_stems",
            "weak_words",
            "weak_stems",
        ]
        self.terms = pa.array(
            sorted(set(term_counts["term"].to_pylist()).union(*seeds.values())),
            pa.string(),
        )
        self._in_seeds = [
            np.asarray(pc.is_in(self.terms, pa.array(terms, pa.string())))
            for terms in seeds.values()
        ]
        self._is_stem = np.asarray(pc.ends_with(self.terms, "*"))
        aligned = term_counts.take(
            pc.index_in(self.terms, term_counts["term"].combine_chunks())
        )
        self._n, self._n_toxic = (
            aligned[name].fill_null(0).to_numpy() for name in ("n", "n_toxic")
        )
        self._base_rate = np.clip(base_rate, _EPSILON, 1 - _EPSILON)

    def hits(self, texts: pa.Array, train_labels: np.ndarray) -> LexiconHits:
        """Match texts against the lexicons. `train_labels` holds each training example's label, and NaN for other texts.

        Training examples are matched using leave-one-out counts to avoid target leakage. Otherwise, terms associated
        with toxicity by chance would look like perfect predictors on the texts they were mined from.
        """
        tokens = TokenizedTexts(texts)
        positions, term_ids = tokens.find(self.terms)
        match_labels = train_labels[tokens.text_of[positions]]
        n_held_out = tokens.own_uses(positions, term_ids) * np.isfinite(match_labels)
        evidence = self._evidence(
            self._n[term_ids] - n_held_out,
            self._n_toxic[term_ids] - n_held_out * np.nan_to_num(match_labels),
        )
        is_strong = evidence >= STRONG_EVIDENCE
        is_stem = self._is_stem[term_ids]
        is_weak = (evidence >= WEAK_EVIDENCE) & ~is_strong
        masks = [in_seed[term_ids] for in_seed in self._in_seeds]
        masks += [
            is_strong & ~is_stem,
            is_strong & is_stem,
            is_weak & ~is_stem,
            is_weak & is_stem,
        ]
        in_any = np.any(masks, axis=0)
        hit_positions = (np.unique(positions[mask]) for mask in [*masks, in_any])
        counts = np.column_stack(
            [
                np.bincount(tokens.text_of[hit], minlength=len(texts))
                for hit in hit_positions
            ]
        )
        return LexiconHits(
            tokens.per_text, counts, tokens.text_of[positions[in_any]], term_ids[in_any]
        )

    def _evidence(self, n: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        rate = np.clip(n_toxic / np.maximum(n, 1), _EPSILON, 1 - _EPSILON)
        base_rate = self._base_rate
        kl_divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
            (1 - rate) / (1 - base_rate)
        )
        return np.where(rate >= max(MIN_TOXIC_SHARE, base_rate), n * kl_divergence, 0)


def mine_lexicons(
    seeds: SeedLexicons, examples: DataFrame, base_rate: float
) -> Lexicons:
    """Build lexicons of frequently toxic terms from rows of `text` and `toxic` (0 to 1, with mean `base_rate`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield from TokenizedTexts(batch["text"]).term_counts(
                batch["toxic"].to_numpy()
            )

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_terms, "term string, n long, n_toxic double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.round(F.sum("n_toxic"), 6).alias("n_toxic")
    )
    candidates = stage_to_parquet(
        totals.filter(
            F.col("n_toxic") >= F.greatest(MIN_TOXIC_SHARE * (F.col("n") - 1), F.lit(2))
        )
    )
    return Lexicons(
        seeds,
        candidates.orderBy(F.desc("n_toxic"), "term").limit(MAX_MINED_TERMS).toArrow(),
        base_rate,
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix stem, or null for words shorter than `length`."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
