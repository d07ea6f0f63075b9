"""Finds the terms of a lexicon in words, also where they are misspelt.

The lexicon is a trie, and every term in it a Levenshtein automaton: reading a word, a
state is a trie node together with the edits spent to get there. All states alive after
a letter make one state of a common automaton, which is built as words need it. So a
word costs one lookup a letter, however many terms there are, and most words leave the
lexicon after a few letters.
"""

from __future__ import annotations

from collections.abc import Iterable

_REMEMBERED = 200_000
_OTHER = ""  # stands for every letter that no term has


def allowed_edits(letters: int) -> int:
    """Edits that a term of so many letters may have: short ones none, since they'd turn into other words."""
    return 0 if letters < 5 else 1 if letters < 8 else 2


class TermFinder(dict):
    """``finder[word]`` is ``(term, edits)`` for the closest term, or None.

    ``own_words`` are never taken for misspelt terms. Answers are remembered for up to
    200,000 words at a time, and as many states.
    """

    def __init__(self, terms: Iterable[str], own_words: Iterable[str] = ()):
        super().__init__()
        self._terms, self._own = sorted(set(terms) - {""}), frozenset(own_words)
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, str] = {}
        self._edits = [0]  # the most edits that any term below a node may have
        for term in self._terms:
            node, edits = 0, allowed_edits(len(term))
            self._edits[0] = max(self._edits[0], edits)
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._edits.append(0)
                self._edits[node] = max(self._edits[node], edits)
            self._ends[node] = term
        self._letters = {letter for children in self._children for letter in children}
        self._forget()

    def __reduce__(self):
        return TermFinder, (self._terms, self._own)

    def _forget(self) -> None:
        self.clear()
        self._number: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._next: list[dict[str, int]] = []
        self._found: list[tuple[str, int] | None] = []
        self._add({0: 0})

    def __missing__(self, word: str) -> tuple[str, int] | None:
        if max(len(self), len(self._states)) >= _REMEMBERED:
            self._forget()
        state = 0
        for letter in word:
            after = self._next[state].get(letter)
            if after is None:
                after = self._step(state, letter)
            state = after
            if not self._states[state]:
                break
        found = self._found[state]
        if found and found[1] and word in self._own:
            found = None
        self[word] = found
        return found

    def _step(self, state: int, letter: str) -> int:
        known = letter if letter in self._letters else _OTHER
        after = self._next[state].get(known)
        if after is None:
            alive: dict[int, int] = {}

            def reach(node: int, edits: int) -> None:
                if edits <= self._edits[node] and edits < alive.get(node, 9):
                    alive[node] = edits

            for node, edits in self._states[state]:
                reach(node, edits + 1)  # a letter too many
                for wanted, child in self._children[node].items():
                    reach(child, edits + (wanted != known))
            after = self._next[state][known] = self._add(alive)
        return after

    def _add(self, alive: dict[int, int]) -> int:
        """The number of the state with these nodes and those behind letters that the word leaves out."""
        todo = list(alive)
        while todo:
            node = todo.pop()
            for child in self._children[node].values():
                if alive[node] < min(self._edits[child], alive.get(child, 9) - 1):
                    alive[child] = alive[node] + 1
                    todo.append(child)
        state = tuple(sorted(alive.items()))
        if state not in self._number:
            self._number[state] = len(self._states)
            self._states.append(state)
            self._next.append({})
            ends = [(e, self._ends[n]) for n, e in state if n in self._ends and e <= allowed_edits(len(self._ends[n]))]
            self._found.append(min(ends)[::-1] if ends else None)
        return self._number[state]
