"""Generalised suffix automaton over the word sequences of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class ItemAutomaton:
    """Finds where windows of the items occur in a stream of words.

    A window is ``window`` consecutive words of an item, or a whole item of
    fewer words.  The automaton accepts every run of words of any item; while
    a text streams through it, the longest run that ends at the current word
    is known, and with it every window that ends there.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for name, words in items if words]
        for _, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: Items by the state that stands for one of their windows.
        self.items: dict[int, set[str]] = {}
        self.shortest = window
        for name, words in coded:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.items.setdefault(self._cut(state), set()).add(name)
            if len(words) < window:
                self.shortest = min(self.shortest, len(words))
                self.items.setdefault(state, set()).add(name)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs that end in ``state`` and ``word`` a state of their own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _cut(self, state: int) -> int:
        """State of the last ``window`` words of a longer run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: Sequence[int], offset: int, spans: list[list[int]], found: set[str]) -> None:
        """Add to ``spans`` the [start, stop) of all windows in ``words``, merged, and to ``found`` their items."""
        state = matched = 0
        for i, word in enumerate(words, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched < self.shortest:
                continue
            covered = 0
            at = state
            if matched >= self.window:
                covered, at = self.window, self._cut(state)
                found |= self.items[at]
                at = self.link[at]
            elif matched < self.length[state]:
                at = self.link[state]
            while at > 0:  # whole short items that end here
                if at in self.items and self.length[at] < self.window:
                    covered = max(covered, self.length[at])
                    found |= self.items[at]
                at = self.link[at]
            if covered:
                start = i - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])
