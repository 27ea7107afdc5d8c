"""Fuzzy-match words against a lexicon by intersecting a Levenshtein automaton with the lexicon's trie."""

from collections.abc import Mapping

from roadrate.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_STATES = 50_000


class _AutomatonState:
    """A DFA state: the minimum edit distance to each reachable trie node, the best match and cached transitions."""

    __slots__ = ("edits", "match", "following")

    def __init__(self, edits: dict[int, int], match: tuple[int, str] | None):
        self.edits = edits
        self.match = match
        self.following = {}


class FuzzyLexicon:
    """A lazily built DFA for the product of a term trie and a Levenshtein automaton.

    `max_edits` maps each term to its maximum number of insertions, deletions and substitutions. Once the
    states are cached, matching costs one lookup per character regardless of lexicon size, and most words
    are rejected after a few characters.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        self.allowed = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.tolerance = [max(max_edits.values(), default=0)]
        self.terms: dict[int, str] = {}
        for term, edits in max_edits.items():
            node = 0
            for char in term:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.tolerance.append(edits)
                self.tolerance[node] = max(self.tolerance[node], edits)
            self.terms[node] = term
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest term within its edit limit, or None. Ties break by term."""
        if len(self.states) > MAX_STATES:
            self._forget_states()
        state = self.start
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self.states: dict[frozenset, _AutomatonState] = {}
        self.start = self._state([(0, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (edge_char != char))
                for edge_char, child in self.children[node].items()
            ]
        state.following[char] = self._state(frontier)
        return state.following[char]

    def _state(self, frontier: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for the epsilon closure (skipped term characters) of the (node, edits) pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.tolerance[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self.children[node].values()
                ]
        key = frozenset(min_edits.items())
        if key not in self.states:
            candidates = [
                (edits, self.terms[node])
                for node, edits in min_edits.items()
                if node in self.terms
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self.allowed[term]
            ]
            self.states[key] = _AutomatonState(min_edits, min(matches, default=None))
        return self.states[key]
