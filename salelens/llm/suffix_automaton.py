"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from collections.abc import Iterable, Iterator, Sequence

# Words are never empty, so an empty separator prevents matches from crossing text boundaries.
_SEPARATOR = b""


class SuffixAutomaton:
    """Accepts all substrings of the reference texts. For n words it has fewer than 2n states and 3n transitions."""

    def __init__(self, references: Iterable[tuple[int, Sequence[bytes]]]):
        """Index (doc_id, words) pairs in ascending doc_id order, so each state records its first document."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_doc_ids = [0]
        self._moves = transitions
        self._links = links
        self._lengths = lengths
        self._first_docs = first_doc_ids
        last = 0
        for doc_id, words in sorted(references, key=lambda reference: reference[0]):
            for word in (*words, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = (
                        target
                        if lengths[target] == lengths[state] + 1
                        else self._split(state, word, target)
                    )

    def matching_statistics(self, words: Iterable[bytes], before: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among references with a doc_id below `before`."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_doc_ids = self._first_docs
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Clone `target` for its shorter substrings, which just gained an end position, and return the new state."""
        transitions = self._moves
        links = self._links
        clone = len(self._moves)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._first_docs.append(self._first_docs[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
