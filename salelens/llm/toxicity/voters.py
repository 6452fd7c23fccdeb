"""Weak supervision voters (labelling functions). Each votes for one class or abstains; the label model weights them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salelens.llm.toxicity.lexicons import Lexicons, SeedLexicons

# Common abusive terms in English, used to bootstrap training with few or no labels.
SEED_LEXICONS: SeedLexicons = {
    "insults": "cretin* dumb dumbass fool idiot* imbecil* jerk loser losers moron* stupid*".split(),
    "contempt": "disgust* filth* garbage patheti* scum scumbag subhuma* trash vermin vile worthless".split(),
    "profanity": "asshole* bastard* bitch* bullshit crap fuck* piss shit shitty wanker*".split(),
}
# RE2 patterns for abusive language.
PATTERNS = {
    "threat": r"(?i)\b(i|we)( will|'ll| am going to| are going to) (kill|hurt|beat|destroy|find) you\b",
    "death_wish": r"(?i)\b(kill yourself|go die|drop dead|hope you die)\b",
    "dismissal": r"(?i)\b(shut up|get lost|go to hell|nobody (likes|wants) you|i hate you)\b",
    "name_calling": r"(?i)\byou( are|'re) (such an?|nothing but|a piece of|a waste of)\b",
    "masked_word": r"[A-Za-z][*#]{2,3}[a-z]{1,4}\b",
    "shouting": r"([A-Z]{3,} ){2}[A-Z]{3,}!",
}
# Thresholds in hits per word. Voters use density because any long text has a few hits by chance.
DENSE, SPARSE = 1 / 200, 1 / 400


class Voters:
    """One voter per lexicon and per pattern, plus four that aggregate hits across all lexicons."""

    def __init__(self, lexicons: Lexicons):
        self._lexicons = lexicons
        self.names = [
            *lexicons.names,
            *PATTERNS,
            "two_cues",
            "four_cues",
            "few_cues",
            "no_cue",
        ]
        self.votes_toxic = np.arange(len(self.names)) < len(self.names) - 2

    def vote(self, texts: pa.Array, train_labels: np.ndarray) -> np.ndarray:
        """Return a bitmask per text of the voters that voted. See `Lexicons.hits` for `train_labels`."""
        hits = self._lexicons.hits(texts, train_labels)
        pattern_matches = match_patterns(texts)
        density = hits.counts / hits.n_words[:, None]
        n_hits = hits.counts[:, -1]
        is_dense = density >= DENSE
        aggregate_votes = [
            is_dense[:, -1] & (n_hits >= 2),
            is_dense[:, -1] & (n_hits >= 4),
            density[:, -1] < SPARSE,
        ]
        vote_matrix = np.column_stack(
            [
                is_dense[:, :-1],
                pattern_matches,
                *aggregate_votes,
                (n_hits == 0) & ~pattern_matches.any(axis=1),
            ]
        )
        return vote_matrix @ (1 << np.arange(len(self.names)))

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from `vote` into a binary matrix with one column per voter."""
        return votes[:, None] >> np.arange(len(self.names)) & 1


def match_patterns(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix indicating which `PATTERNS` each text matches."""
    return np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()]
    )
