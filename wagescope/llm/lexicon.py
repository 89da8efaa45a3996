"""Fuzzy matching of words against a lexicon within a bounded edit distance.

An edit is an insertion, deletion, substitution or transposition of adjacent characters (Schulz and Mihov, 2002).

Matching traverses the intersection of the word's Levenshtein automaton and the term trie one character at a time. Each
state consists of a position in the word, an edit count and a trie node. The states reachable from a prefix do not
depend on the rest of the word, so each transition is computed once and cached for all words. Most words then need only
a few dictionary lookups before no active state remains.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_CACHED_TRANSITIONS = 200_000

type _Swap = tuple[str, int, int]


class Term(NamedTuple):
    """A whole word or a prefix-matched stem, with its maximum edit distance and its weight."""

    text: str
    edits: int = 0
    is_stem: bool = False
    weight: float = 1.0


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``most_edits`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, int] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    most_edits: int = 0


@dataclass(eq=False, slots=True)
class _Frontier:
    """The trie nodes reachable from a prefix, each with its minimum edit count, and the terms the prefix matches.

    ``swaps`` holds pending transpositions as (expected next character, target node, resulting edit count).
    """

    states: tuple[tuple[int, int], ...]
    swaps: tuple[_Swap, ...]
    stems: tuple[tuple[Term, int], ...]
    words: tuple[tuple[Term, int], ...]
    steps: dict[str, "_Frontier"] = field(default_factory=dict)


class Lexicon:
    """A trie of terms that supports fuzzy lookup."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = tuple(terms)
        self._nodes = [_Node()]
        for term in self.terms:
            path = [self._nodes[0]]
            for char in term.text:
                if char not in path[-1].children:
                    path[-1].children[char] = len(self._nodes)
                    self._nodes.append(_Node())
                path.append(self._nodes[path[-1].children[char]])
            path[-1].terms.append(term)
            for node in path:
                node.most_edits = max(node.most_edits, term.edits)
        self._forget_steps()

    def match(self, word: str) -> dict[Term, int]:
        """Return each matching term with its edit distance. Stems use the distance to the word's closest prefix."""
        if self._remembered_steps > MAX_CACHED_TRANSITIONS:
            self._forget_steps()
        frontier, matches = self._start, ()
        for char in word:
            frontier = frontier.steps.get(char) or self._step(frontier, char)
            if not frontier.states:
                break
            matches += frontier.stems
        matches += frontier.words
        return dict(sorted(matches, key=lambda hit: -hit[1])) if matches else {}

    def _forget_steps(self) -> None:
        self._frontiers: dict[tuple, _Frontier] = {}
        self._remembered_steps = 0
        self._start = self._frontier([(0, 0)], ())

    def _step(self, frontier: _Frontier, char: str) -> _Frontier:
        """Compute and cache the transition on ``char`` as an insertion, transposition, match or substitution."""
        candidates = [
            (node, edits)
            for expected, node, edits in frontier.swaps
            if expected == char
        ]
        swaps = []
        for node, edits in frontier.states:
            candidates.append((node, edits + 1))
            for label, child in self._nodes[node].children.items():
                candidates.append((child, edits + (label != char)))
                grandchild = self._nodes[child].children.get(char)
                if (
                    grandchild is not None
                    and edits < self._nodes[grandchild].most_edits
                ):
                    swaps.append((label, grandchild, edits + 1))
        frontier.steps[char] = self._frontier(candidates, tuple(swaps))
        self._remembered_steps += 1
        return frontier.steps[char]

    def _frontier(
        self, candidates: list[tuple[int, int]], swaps: tuple[_Swap, ...]
    ) -> _Frontier:
        """Build a frontier by pruning states over the edit limit and adding those reachable through deletions."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._nodes[node].most_edits + 1):
                min_edits[node] = edits
                candidates += [
                    (child, edits + 1) for child in self._nodes[node].children.values()
                ]
        states = tuple(sorted(min_edits.items()))
        if (states, swaps) not in self._frontiers:
            hits = [
                (term, edits)
                for node, edits in states
                for term in self._nodes[node].terms
                if edits <= term.edits
            ]
            stems = tuple(hit for hit in hits if hit[0].is_stem)
            words = tuple(hit for hit in hits if not hit[0].is_stem)
            self._frontiers[states, swaps] = _Frontier(states, swaps, stems, words)
        return self._frontiers[states, swaps]
