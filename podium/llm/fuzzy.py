"""Finding misspelled terms: Levenshtein automata intersected with a lexicon trie."""

from __future__ import annotations

from collections.abc import Iterable

#: Terms shorter than this must be spelled right.
SHORTEST_MISSPELLED = 5


class FuzzyLexicon:
    """Finds the term that a word is, or is one edit away from.

    An edit is a wrong, missing or extra letter, or two neighbours swapped. The
    automata of all terms share the trie's prefixes. A state is the set of trie
    nodes reached, each with the edits made so far; states and their steps are
    worked out when a word first needs them and then looked up. Most words fall
    out of the trie after a few letters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in sorted(set(terms)):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.start = self._number({(0, 0, "")})

    def _number(self, places: set[tuple[int, int, str]]) -> int:
        """The state for these places (node, edits, letter owed by a swap), with missing letters skipped; -1 if none."""
        places |= {(child, 1, "") for node, edits, owed in places if not edits and not owed
                   for child in self.children[node].values()}
        # A place without edits makes the same place with one edit needless only for finding terms, so both stay.
        key = frozenset(places)
        if not key:
            return -1
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = [(edits, self.terms[node]) for node, edits, owed in key if not owed and self.terms[node] is not None
                    and (not edits or len(self.terms[node]) >= SHORTEST_MISSPELLED)]
            self.found.append(min(ends)[::-1] if ends else None)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: set[tuple[int, int, str]] = set()
        for node, edits, owed in self.states[state]:
            if owed:
                if owed == letter:
                    after.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children:
                after.add((children[letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                for other, child in children.items():
                    after.add((child, 1, ""))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        self.steps[state][letter] = number = self._number(after)
        return number

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its number of edits (0 or 1), or None."""
        state, steps = self.start, self.steps
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return None
        return self.found[state]
