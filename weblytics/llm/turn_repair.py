"""The cheapest edits that make a sequence of turns alternate between user and assistant.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept (K), given the expected role (R)
or deleted (D), and empty turns may be inserted (I) anywhere.

Costs to the end are computed backwards, one number per state of the grammar.
Only every square-root-th vector of costs is stored. The walk forward computes
those in between again, block by block, and takes the first letter in ASCII
order that still reaches the least cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

KEEP_COST, REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 0, 2, 2, 3, 1

# A turn as one byte: 4 times the role, plus the fault.
ROLES = ["s", "u", "a", ""]  # initials; the last stands for all others
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# What the turns so far end with: nothing yet, a system, a user or an assistant turn.
START = 0
_COMPLETE = (True, False, False, True)
_EXPECTED = ("user", "user", "assistant", "user")
_AFTER_EXPECTED = (2, 2, 3, 2)
_AFTER_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}

Costs = tuple[float, ...]


def _with_inserts(costs: Costs) -> Costs:
    for _ in range(len(costs) - 1):
        costs = tuple(min(c, INSERT_COST + costs[_AFTER_EXPECTED[state]]) for state, c in enumerate(costs))
    return costs


_AT_END = _with_inserts(tuple(0 if complete else inf for complete in _COMPLETE))


def _choices(turn: int, state: int, following: Costs) -> Iterator[tuple[str, float, int]]:
    """(letter, cost to the end, next state) of everything that can be done with a turn."""
    role, fault = ROLES[turn >> 2], turn & 3
    yield "D", DELETE_COST + following[state], state
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (role, state) in _AFTER_KEPT:
            kept = _AFTER_KEPT[role, state]
            yield "K", KEEP_COST + extra + following[kept], kept
        renamed = _AFTER_EXPECTED[state]
        yield "R", REROLE_COST + extra + following[renamed], renamed


@lru_cache(maxsize=None)  # costs relative to the least one take few values
def _before(turn: int, following: Costs) -> tuple[Costs, float]:
    """Costs before a turn, relative to the least of them, and that least cost."""
    costs = _with_inserts(tuple(min(c for _, c, _ in _choices(turn, state, following)) for state in range(len(following))))
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=None)
def _step(turn: int, state: int, following: Costs) -> tuple[tuple[tuple[str, str], ...], int]:
    """The edits up to and including a turn, each with the role that it gives, and the state after them."""
    relative, least = _before(turn, following)
    edits = []
    while True:
        inserted = _AFTER_EXPECTED[state]
        options = [(letter, after) for letter, cost, after in _choices(turn, state, following)
                   if cost == relative[state] + least]
        if relative[inserted] + INSERT_COST == relative[state]:
            options.append(("I", inserted))
        letter, after = min(options)
        edits.append((letter, _EXPECTED[state] if letter in "IR" else ""))
        state = after
        if letter != "I":
            return tuple(edits), state


def _closing(state: int) -> tuple[tuple[str, str], ...]:
    edits = []
    while not _COMPLETE[state]:
        edits.append(("I", _EXPECTED[state]))
        state = _AFTER_EXPECTED[state]
    return tuple(edits)


class RepairPlan:
    """The cheapest edits of one conversation, given as one byte per turn."""

    def __init__(self, turns: bytes | bytearray) -> None:
        self.turns = turns
        self.block = isqrt(len(turns)) + 1
        self._checkpoints = {len(turns): _AT_END}
        costs, total = _AT_END, 0
        for place in range(len(turns) - 1, -1, -1):
            costs, least = _before(turns[place], costs)
            total += least
            if place % self.block == 0:
                self._checkpoints[place] = costs
        self.cost = int(total + costs[START])

    def edits(self) -> Iterator[tuple[tuple[str, str], ...]]:
        """For every turn the edits that end with it, then those after the last turn.

        An edit is a letter and the role that it gives (for inserted turns and changed roles).
        """
        state = START
        for first in range(0, len(self.turns), self.block):
            end = min(first + self.block, len(self.turns))
            costs = [self._checkpoints[end]]
            for place in range(end - 1, first, -1):
                costs.append(_before(self.turns[place], costs[-1])[0])
            for place in range(first, end):
                edits, state = _step(self.turns[place], state, costs.pop())
                yield edits
        yield _closing(state)
