"""Find the minimum-cost edits that make one chunk of a conversation follow the turn order ``(s?(ua)+)?``.

A chunk is encoded as a string with one symbol per row: ``s``, ``u`` or ``a`` for the role's initial and ``o`` for any
other role, in upper case if the row is truncated, or ``UNUSABLE_SYMBOL``. A *cost vector* holds the minimum remaining
cost from each dialogue state. Vectors that differ by a constant produce the same edits, so each is normalised to have
a first entry of 0, which makes equivalent vectors compare equal.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# For each state, the expected next role and the state after that turn.
EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)
UNUSABLE_SYMBOL = "-"
STEP_CACHE_SIZE = 1 << 14

type Vector = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type; keeping a row is free. ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                f"no cost may be negative, and an insertion may not be free: {self}"
            )


class EditTransition(NamedTuple):
    """An edit's one-letter code, cost and target state, and the role it assigns, if any."""

    letter: str
    cost: int
    target: int
    role: str | None = None


class EditScript(NamedTuple):
    """The edits for a chunk. Each output turn has a source row (None if inserted) and a new role (None if unchanged)."""

    audit: str
    cost: int
    sources: list[int | None]
    roles: list[str | None]


def level(vector: Sequence[float]) -> Vector:
    return tuple(cost - vector[START] for cost in vector)


def only(state: int) -> Vector:
    """Return a cost vector that is zero for ``state`` and infinite for every other state."""
    return tuple(0.0 if other == state else math.inf for other in STATES)


class Lattice:
    """The Viterbi recurrence, run backwards so that a forward pass can choose edits, breaking ties in ASCII order."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self.end = self._with_insertions([0.0, math.inf, math.inf, 0.0])
        # Normalised vectors have few distinct values, so nearly every row is a cache hit.
        memoise = functools.lru_cache(STEP_CACHE_SIZE)
        self._step = memoise(
            lambda symbol, costs_after: level(self._before(symbol, costs_after))
        )
        self._choice = memoise(self._choose)

    def backward(self, symbols: str, costs_after: Sequence[float]) -> list[Vector]:
        """Return the normalised cost vector before each row, followed by the normalised ``costs_after``."""
        vectors = [level(costs_after)]
        for symbol in reversed(symbols):
            vectors.append(self._step(symbol, vectors[-1]))
        return vectors[::-1]

    def fix_up(
        self,
        symbols: str,
        guessed_after: Sequence[float],
        costs_before: Sequence[float],
        costs_after: Sequence[float],
    ) -> Vector:
        """Correct ``costs_before``, which was computed from ``guessed_after``, stopping early if both passes converge."""
        speculative = level(guessed_after)
        corrected = level(costs_after)
        for symbol in reversed(symbols):
            if corrected == speculative:
                return tuple(costs_before)
            speculative = self._step(symbol, speculative)
            corrected = self._step(symbol, corrected)
        return corrected

    def transfer(self, symbols: str) -> list[Vector]:
        """Return the chunk's transfer matrix: the minimum cost between each pair of states, one vector per exit state."""
        cached_step = functools.lru_cache(STEP_CACHE_SIZE)(self._before)
        return [
            functools.reduce(
                lambda acc, symbol: cached_step(symbol, acc),
                reversed(symbols),
                only(exit_state),
            )
            for exit_state in STATES
        ]

    def exits(self, symbols: str, costs_after: Sequence[float]) -> list[int]:
        """Return, for each entry state, the exit state reached by the chunk's optimal edits."""
        states = list(STATES)
        for symbol, vector in zip(
            symbols, self.backward(symbols, costs_after)[1:], strict=True
        ):
            states = [
                self._choice(symbol, state, vector)[-1].target for state in states
            ]
        return states

    def trace(
        self, symbols: str, costs_after: Sequence[float] | None, state: int
    ) -> EditScript:
        """Return the minimum-cost edits from ``state``, breaking ties by the lexicographically smallest audit string.

        ``costs_after`` is None for the last chunk of a conversation.
        """
        path: list[tuple[EditTransition, int | None]] = []
        for row, vector in enumerate(
            self.backward(symbols, costs_after or self.end)[1:]
        ):
            for edit in self._choice(symbols[row], state, vector):
                path.append((edit, None if edit.letter == "I" else row))
                state = edit.target
        while costs_after is None and self.end[state]:
            path.append((self._insertion(state), None))
            state = path[-1][0].target
        output_turns = [(edit, row) for edit, row in path if edit.letter != "D"]
        return EditScript(
            audit="".join(edit.letter for edit, _ in path),
            cost=sum(edit.cost for edit, _ in path),
            sources=[row for _, row in output_turns],
            roles=[edit.role for edit, _ in output_turns],
        )

    def _insertion(self, state: int) -> EditTransition:
        role, target = EXPECTED_TRANSITIONS[state]
        return EditTransition("I", self._costs.insert, target, role)

    def _moves(self, symbol: str, state: int) -> Iterator[EditTransition]:
        """Yield the edits that consume an input row."""
        yield EditTransition("D", self._costs.delete, state)
        if symbol != UNUSABLE_SYMBOL:
            (role, target), penalty = (
                EXPECTED_TRANSITIONS[state],
                self._costs.truncated * symbol.isupper(),
            )
            if symbol.lower() == role[0]:
                yield EditTransition("K", penalty, target)
            elif symbol.lower() == "s" and state == START:
                yield EditTransition("K", penalty, AFTER_SYSTEM)
            yield EditTransition("R", self._costs.rerole + penalty, target, role)

    def _with_insertions(self, costs: list[float]) -> Vector:
        for state in reversed(STATES):
            costs[state] = min(
                costs[state], self._costs.insert + costs[EXPECTED_TRANSITIONS[state][1]]
            )
        return tuple(costs)

    def _before(self, symbol: str, costs_after: Vector) -> Vector:
        direct_costs = [
            min(
                edit.cost + costs_after[edit.target]
                for edit in self._moves(symbol, state)
            )
            for state in STATES
        ]
        return self._with_insertions(direct_costs)

    def _choose(
        self, symbol: str, state: int, costs_after: Vector
    ) -> tuple[EditTransition, ...]:
        """Return any insertions before a row, followed by the row's own edit.

        An edit's letter determines the next state, so ties can be broken greedily by the smallest letter.
        """
        costs_before = self._before(symbol, costs_after)
        insertion = self._insertion(state)
        candidates = [
            (edit.cost + costs_after[edit.target], edit)
            for edit in self._moves(symbol, state)
        ]
        _, best = min(
            [*candidates, (insertion.cost + costs_before[insertion.target], insertion)]
        )
        return (
            (best, *self._choose(symbol, best.target, costs_after))
            if best is insertion
            else (best,)
        )
