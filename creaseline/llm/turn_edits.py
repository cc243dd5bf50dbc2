"""Minimum-cost edits that make a conversation valid, by dynamic programming over runs of turns.

Each turn is encoded as a symbol for its role and defect. Each symbol has a table of minimum costs
between all pairs of states in the turn-order automaton. Tables compose by min-plus multiplication,
so a run of n equal symbols needs one cached power per set bit of n. Along with its cost, each path
stores the lexicographic rank of its edits among paths from the same state. This breaks ties without
storing edit strings, which are reconstructed only for the optimal path.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce, wraps
from itertools import groupby, pairwise

EDIT_COSTS = {"K": 0, "R": 3, "I": 3, "D": 4}
TRUNCATION_COST = 3

# Automaton states and their transitions, keyed by role initial.
START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_NEXT_STATE = (
    {"s": INSTRUCTED, "u": ASKED},
    {"u": ASKED},
    {"a": ANSWERED},
    {"u": ASKED},
)

# A symbol is a role initial followed by one of these markers. END_SYMBOL transitions back to START.
SOUND, TRUNCATED, UNUSABLE = ".", "~", "x"
END_SYMBOL = "$"

# The (cost, rank) of the best path to each state.
PathCosts = tuple[tuple[float, int], ...]
CostTable = tuple[PathCosts, ...]

_CACHE_SIZE = 4096


def _memoize(compute: Callable) -> Callable:
    """Cache results in place of `functools.lru_cache`, which cannot be serialised to executors."""
    cache = {}

    @wraps(compute)
    def wrapper(*args):
        if (result := cache.get(args)) is None:
            if len(cache) >= _CACHE_SIZE:
                cache.clear()
            result = cache[args] = compute(*args)
        return result

    return wrapper


@_memoize
def find_min_cost_edits(
    symbols: tuple[str, ...], first: int, last: int
) -> tuple[int, str]:
    """Return the minimum cost from state `first` to `last` and the edits that achieve it.

    Ties go to the lexicographically smallest edit string.
    """
    powers = list(_split_power_of_two_runs(symbols))
    cost, states = find_min_cost_path(
        [_cost_table_power(*power) for power in powers], first, last
    )
    steps = zip(powers, pairwise(states), strict=True)
    return cost, "".join(_reconstruct_run_edits(*power, *step) for power, step in steps)


def build_cost_table(symbols: Sequence[str]) -> CostTable:
    """Build the cost table for a segment of turns, so segments can be solved independently."""
    return min_plus_product(
        [_cost_table_power(*power) for power in _split_power_of_two_runs(symbols)]
    )


def min_plus_product(tables: Sequence[CostTable]) -> CostTable:
    return reduce(
        lambda left, right: tuple(_advance_path_costs(row, right)[0] for row in left),
        tables,
    )


def find_min_cost_path(
    tables: Sequence[CostTable], first: int, last: int
) -> tuple[int, list[int]]:
    """Return the cost of the optimal path and its states before, between and after the `tables`."""
    path_costs = tables[0][first]
    backpointers = []
    states = [last]
    for table in tables[1:]:
        path_costs, predecessors = _advance_path_costs(path_costs, table)
        backpointers.append(predecessors)
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return path_costs[last][0], [first, *reversed(states)]


def apply_turn_edits(symbols: Sequence[str], edits: str, state: int) -> Iterator[tuple]:
    """Yield (original index, new role) for each turn after applying `edits`.

    The index is None for an inserted turn, and the role is None for a turn that is kept as is.
    """
    turn_idx = 0
    for edit in edits:
        if edit != "D":
            role = None if edit == "K" else _get_next_role(state)
            state = _NEXT_STATE[state][(role or symbols[turn_idx])[0]]
            yield None if edit == "I" else turn_idx, role
        turn_idx += edit != "I"


def _split_power_of_two_runs(symbols: Sequence[str]) -> Iterator[tuple[str, int]]:
    """Yield (symbol, bit) for every set bit in the length of each run of equal symbols."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def _get_next_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _advance_path_costs(
    path_costs: PathCosts, table: CostTable
) -> tuple[PathCosts, list[int]]:
    """Extend `path_costs` through `table`, returning the new costs and each state's predecessor."""
    best_paths = [
        min(
            (path_costs[src][0] + cost, path_costs[src][1], rank, src)
            for src, (cost, rank) in enumerate(column)
        )
        for column in zip(*table, strict=True)
    ]
    lex_order = sorted(path[1:] for path in best_paths)
    return tuple((path[0], lex_order.index(path[1:])) for path in best_paths), [
        path[-1] for path in best_paths
    ]


@_memoize
def _moves(symbol: str, state: int) -> list[tuple[float, str]]:
    """Return the best (cost, edits) for one turn from `state` to each target state."""
    candidates = []
    for insertions in ("", "I", "II"):
        next_state = _NEXT_STATE[state][_get_next_role(state)[0]]
        if symbol == END_SYMBOL:
            candidates.append(
                (START if state in (START, ANSWERED) else None, insertions)
            )
        else:
            candidates.append((state, insertions + "D"))
            if not symbol.endswith(UNUSABLE):
                state_if_kept = _NEXT_STATE[state].get(symbol[0])
                candidates += [
                    (state_if_kept, insertions + "K"),
                    (next_state, insertions + "R"),
                ]
        state = next_state

    def score_edits(edits: str) -> tuple[int, str]:
        stays_truncated = symbol.endswith(TRUNCATED) and not edits.endswith("D")
        return (
            sum(map(EDIT_COSTS.get, edits)) + TRUNCATION_COST * stays_truncated,
            edits,
        )

    return [
        min(
            (
                score_edits(edits)
                for end_state, edits in candidates
                if end_state == target
            ),
            default=(math.inf, ""),
        )
        for target in STATES
    ]


@_memoize
def _cost_table_power(symbol: str, bit: int) -> CostTable:
    """Return the cost table for a run of 2^`bit` turns with the same symbol."""
    if bit:
        return min_plus_product([_cost_table_power(symbol, bit - 1)] * 2)
    rows = (_moves(symbol, state) for state in STATES)
    return tuple(
        tuple((cost, sum(other < edits for _, other in row)) for cost, edits in row)
        for row in rows
    )


@_memoize
def _reconstruct_run_edits(symbol: str, bit: int, first: int, last: int) -> str:
    if not bit:
        return _moves(symbol, first)[last][1]
    _, states = find_min_cost_path(
        [_cost_table_power(symbol, bit - 1)] * 2, first, last
    )
    return "".join(
        _reconstruct_run_edits(symbol, bit - 1, *step) for step in pairwise(states)
    )
