"""Byte-pair encoding (BPE) in a single left-to-right pass, without applying merges to the text.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent
pair of tokens. The encoding of a prefix is therefore the encoding of a shorter prefix plus one
token, and exactly one of the tokens ending at that position is compatible with its predecessor.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

PAIR_CACHE_SIZE = 2**17


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged token, and the rank of its next merge."""

    first: str
    last: str
    next_rank: float


class PrefixTable:
    """BPE tokenizer equivalent to merging the lowest-ranked pair first, leftmost on ties."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = ranks
        self._stages = cache(self._merge_stages)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in {*ranks, *"".join(ranks)}:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Each out-of-vocabulary character becomes its own token."""
        is_compatible = self._compatible
        last_token = ["", *text]
        resolved_pos = -1
        for pos, token in self._automaton.iter(text):
            if pos != resolved_pos and is_compatible(
                last_token[pos + 1 - len(token)], token
            ):
                last_token[pos + 1] = token
                resolved_pos = pos

        tokens, end = [], len(text)
        while end:
            tokens.append(last_token[end])
            end -= len(last_token[end])
        return tokens[::-1]

    def _merge_stages(self, token: str) -> list[_MergeState]:
        symbols, states = list(token), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks, default=math.inf)
            states.append(_MergeState(symbols[0], symbols[-1], min_rank))
            if min_rank == math.inf:
                return states
            idx = ranks.index(min_rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether both tokens are fully formed before any merge crosses their boundary."""
        if self._stages(right)[-1].first != right:
            return False
        if not left:
            return True
        left_states = iter(self._stages(left))
        right_states = iter(self._stages(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_rank = self._ranks.get(
                left_state.last + right_state.first, math.inf
            )
            if (
                boundary_rank < left_state.next_rank
                and boundary_rank <= right_state.next_rank
            ):
                return False
            if left_state.next_rank == right_state.next_rank == math.inf:
                return True
            if left_state.next_rank <= right_state.next_rank:
                left_state = next(left_states)
            else:
                right_state = next(right_states)
