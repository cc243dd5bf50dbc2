"""Minimum-cost repair of chat role sequences using dynamic programming.

The automaton's state is the role of the current message. Each turn has a matrix of minimum
transition costs between states, and a repair is the minimum-cost path through those matrices. The
matrices compose by min-plus multiplication, so a long conversation can be solved in chunks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Maps each role to the roles that may follow it.
ALLOWED_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", "end"),
    "tool": ("assistant", "tool"),
    "end": (),
}
STATES = tuple(ALLOWED_TRANSITIONS)
ROLES = STATES[1:-1]
START = STATES.index("start")
END = STATES.index("end")

# Turns are never relabelled or inserted as system or tool messages.
_SPEAKERS = ("user", "assistant")


@dataclass(frozen=True)
class RepairCosts:
    """Cost per repair operation. `label` applies to turns with a missing or unknown role."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    label: int = 1


class RepairAction(NamedTuple):
    """A turn's repair: empty turns inserted before it, or a merge into the current message."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states through `cost_matrices` in order."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost state path, including endpoints. Ties go to the lowest state index."""
    costs = np.where(np.arange(len(STATES)) == start_state, 0, math.inf)
    backpointers = []
    for matrix in cost_matrices:
        totals = costs[:, None] + matrix
        backpointers.append(totals.argmin(axis=0))
        costs = totals.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_filler_turns(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of empty turns that lets `role` follow `state`, if any."""
    for fillers in ((), _SPEAKERS[:1], _SPEAKERS[1:], _SPEAKERS, _SPEAKERS[::-1]):
        if all(
            dst in ALLOWED_TRANSITIONS[src]
            for src, dst in pairwise((state, *fillers, role))
        ):
            return fillers
    return None


class TurnAutomaton:
    """Precomputed repair actions for each input role, an unknown role (None) and "end"."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self._moves = {
            input_role: [
                [self._move(input_role, state, role) for role in STATES]
                for state in STATES
            ]
            for input_role in (*ROLES, None, "end")
        }
        self._tables = {
            input_role: np.array(
                [[action.cost for action in row] for row in actions], float
            )
            for input_role, actions in self._moves.items()
        }

    def tables(self, roles: Sequence[str | None]) -> list[np.ndarray]:
        return [self._tables[role] for role in roles]

    def repair(
        self, roles: Sequence[str | None], start_state: int, end_state: int
    ) -> list[tuple[str, RepairAction]]:
        """Return each turn's new role and action on the minimum-cost path between the two states."""
        transitions = pairwise(
            find_min_cost_path(self.tables(roles), start_state, end_state)
        )
        return [
            (STATES[dst], self._moves[input_role][src][dst])
            for input_role, (src, dst) in zip(roles, transitions, strict=True)
        ]

    def _move(self, input_role: str | None, state: str, role: str) -> RepairAction:
        candidates = [RepairAction(math.inf)]
        if role == input_role or (role in _SPEAKERS and input_role != "end"):
            label_cost = (
                0
                if role == input_role
                else self._costs.relabel if input_role else self._costs.label
            )
            if (fillers := _find_filler_turns(state, role)) is not None:
                candidates.append(
                    RepairAction(
                        label_cost + self._costs.insert * len(fillers), fillers
                    )
                )
            if state == role:
                candidates.append(
                    RepairAction(label_cost + self._costs.merge, merged=True)
                )
        return min(candidates)
