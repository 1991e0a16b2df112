"""A suffix automaton over words (Blumer et al., 1985), and its matching statistics."""

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the passages added so far."""

    def __init__(self):
        self._moves: list[dict] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        self._last = 0

    def add(self, passage: Sequence[Hashable]) -> None:
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        last = self._last
        # Append None as a sentinel so that a match cannot span two passages.
        for word in (*passage, None):
            state, last = last, len(transitions)
            transitions.append({})
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        self._last = last

    def maximal_matches(
        self, words: Sequence[Hashable], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) for each maximal match of at least `min_length` words."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        state = match_length = 0
        for position, word in enumerate(words):
            next_state = transitions[state].get(word)
            if next_state is None:
                if match_length >= min_length:
                    yield position - match_length, position
                while next_state is None and state:
                    state = suffix_links[state]
                    next_state = transitions[state].get(word)
                match_length = max_lengths[state]
                if next_state is None:
                    continue
            state = next_state
            match_length += 1
        if match_length >= min_length:
            yield len(words) - match_length, len(words)
