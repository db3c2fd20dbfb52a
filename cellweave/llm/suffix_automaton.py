"""A word-level suffix automaton for finding spans that are repeated in a set of passages."""

from collections.abc import Hashable, Iterable, Sequence

ROOT_STATE = 0


class _TransitionTable(dict[int, dict[Hashable, int]]):
    """Transitions by state, created lazily because most prefix states only lead to the next one."""

    def __init__(self, text: Sequence[Hashable]) -> None:
        self._text = text

    def __missing__(self, prefix: int) -> dict[Hashable, int]:
        self[prefix] = transitions = {self._text[prefix]: prefix + 1}
        return transitions


class SuffixAutomaton:
    """Recognises every word-level substring of a shard of passages, using linear space.

    Each passage is given with its occurrence count. A state represents substrings with the same end
    positions, and its suffix link points to their longest suffix with more end positions. A
    substring is therefore repeated if a suffix link points to its state, or if it is part of a
    duplicated passage. State ``n`` represents the first ``n`` words of the shard; cloned states are
    numbered after these prefix states.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]) -> None:
        # Separators never equal a word, so matches cannot cross passage boundaries.
        self._text: list[Hashable] = [()]
        self._repeated = {ROOT_STATE}
        for index, (words, count) in enumerate(passages):
            if count > 1:
                self._repeated.update(range(len(self._text), len(self._text) + len(words) + 1))
            self._text += *words, (index,)
        self._moves = _TransitionTable(self._text)
        self._links = [-1] + [ROOT_STATE] * len(self._text)
        self._lengths = list(range(len(self._links)))
        self._link_prefixes()
        self._repeated.update(self._links)

    def _link_prefixes(self) -> None:
        transitions, links, lengths = self._moves, self._links, self._lengths
        for prefix, word in enumerate(self._text, start=1):
            state = links[prefix - 1]
            while state >= 0 and (target := transitions[state].setdefault(word, prefix)) == prefix:
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[prefix] = target
                continue
            clone = len(links)
            transitions[clone] = transitions[target].copy()
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = links[prefix] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest match ending at each word that repeats in the shard."""
        transitions, links, lengths, repeated = self._moves, self._links, self._lengths, self._repeated
        text, size = self._text, len(self._text)
        state, length, match_lengths = ROOT_STATE, 0, []
        for word in words:
            if state < size and text[state] == word:
                target = state + 1
            else:
                while not (target := transitions[state].get(word, ROOT_STATE)) and state:
                    state = links[state]
                    length = lengths[state]
            if target in repeated:
                state, length = target, length + 1 if target else 0
            else:
                state = links[target]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def repeated_spans(self, words: Iterable[Hashable], min_words: int) -> list[tuple[int, int]]:
        """Return the maximal matches of at least ``min_words`` words as ``(start, end)`` pairs."""
        match_lengths = enumerate(self.matching_statistics(words), start=1)
        end_by_start = {end - length: end for end, length in match_lengths if length >= min_words}
        return list(end_by_start.items())
