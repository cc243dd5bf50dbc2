"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
import subprocess
import sys
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark import cloudpickle

from creaseline.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from creaseline.llm.turn_edits import END_SYMBOL, START, find_min_cost_edits
from creaseline.runtime import create_local_df
from tests.llm.corpus import with_edge_case_columns
from tests.support import records

SCHEMA = "conv_id long, turn long, role string, text string"
AUDIT_SYMBOLS = {None: ".", "truncated": "~", "blank": "x", "duplicate": "x"}


def reference_edits(symbols: list[str]) -> tuple[int, str, str]:
    """Return the cost, audit string and role initials of the cheapest repair, by brute force."""

    @cache
    def search(index: int, prefix: str, num_inserted: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", prefix):
            return float("inf"), "", ""
        prefix, candidates = prefix.replace("uaua", "ua"), []
        if num_inserted < 2:
            candidates += [(3, "I", role, index, num_inserted + 1) for role in "ua"]
        if index < len(symbols):
            initial, fault_code = symbols[index]
            candidates.append((4, "D", "", index + 1, 0))
            keep_or_relabel = (
                [(0, "K", initial), (3, "R", "u"), (3, "R", "a")]
                if fault_code != "x"
                else []
            )
            for cost, edit, role in keep_or_relabel:
                candidates.append(
                    (cost + 3 * (fault_code == "~"), edit, role, index + 1, 0)
                )
        elif re.fullmatch("(s?(ua)+)?", prefix):
            return 0, "", ""
        outcomes = [
            (*step[:3], search(step[3], prefix + step[2], step[4]))
            for step in candidates
        ]
        solutions = [
            (a + rest[0], b + rest[1], c + rest[2]) for a, b, c, rest in outcomes
        ]
        return min(solutions, default=(float("inf"), "", ""))

    return search(0, "", 0)


def reference_repair(turns: list[tuple]) -> dict:
    """Return the counts, audit string and repaired turns for a conversation's (turn, role, text)."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1:]))
    faults = []
    messages = [turn[1:] for turn in turns]
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in messages[:index]}
        checks["truncated"] = last_char not in ".!?"
        faults.append(
            next((name for name, has_fault in checks.items() if has_fault), None)
        )
    initials = [role[:1] or "?" for role, _ in messages]
    cost, audit, roles = reference_edits(
        [a + AUDIT_SYMBOLS[b] for a, b in zip(initials, faults, strict=True)]
    )
    repaired = []
    message_iter = iter(messages)
    roles = iter(roles)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(roles))
            repaired.append((role if edit == "K" else new_role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


def random_turns(rng: random.Random, min_turns: int) -> list[tuple]:
    turns = []
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "agent", None]
    while len(turns) < min_turns:
        role = rng.choice(roles)
        ending = rng.choice([".", "? \n", "!", ""])
        for _ in range(rng.choice([1, 1, 1, 2, 7])):
            turn_number = rng.choice([None, len(turns) // 2, *[2 * len(turns)] * 8])
            text = rng.choice([None, " \t", "Again.", *[f"é{len(turns)}{ending}"] * 12])
            turns.append((turn_number, role, text))
    return turns + turns[: rng.randrange(2)]


def test_edits_minimize_cost_and_break_ties_alphabetically():
    rng = random.Random(0)
    symbols = ["s.", "s~", "u.", "u~", "a.", "a~", "?.", "ux"]
    cases = [case for length in range(4) for case in product(symbols, repeat=length)]
    for _ in range(150):
        cases.append(
            [s for s in rng.choices(symbols, k=5) for _ in range(rng.randint(1, 13))]
        )
    for case in cases:
        assert (
            find_min_cost_edits((*case, END_SYMBOL), START, START)
            == reference_edits(case)[:2]
        ), case


def test_solver_handles_very_long_run_of_one_role():
    assert find_min_cost_edits(("u.",) * 1_000_001 + (END_SYMBOL,), START, START) == (
        3 * 500_001,
        "KI" + "KR" * 500_000,
    )


def test_pickled_solver_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)(('u.', '$'), 0, 0))"
    )
    command = [sys.executable, "-E", "-c", script]
    solver = cloudpickle.dumps(find_min_cost_edits)
    assert (
        subprocess.check_output(command, input=solver, cwd=tmp_path).strip()
        == b"(3, 'KI')"
    )


@pytest.mark.parametrize("part_turns", [1024, 6])
def test_repair_matches_reference_regardless_of_part_size(spark, part_turns):
    rng = random.Random(part_turns)
    chats = {conv_id: random_turns(rng, rng.randint(1, 9)) for conv_id in range(60)}
    chats |= {None: random_turns(rng, 25), 60: random_turns(rng, 90)}
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    turns = with_edge_case_columns(
        create_local_df(spark, rows, SCHEMA), "part", "count", "fault", "position"
    )
    parts = sorted(
        records(repair_conversations(turns, part_turns)), key=lambda row: row["part"]
    )
    for conv_id, input_turns in chats.items():
        conv_parts = [part for part in parts if part["conv_id"] == conv_id]
        assert [part["n_parts"] for part in conv_parts] == [len(conv_parts)] * -(
            -len(input_turns) // part_turns
        )
        assert reference_repair(input_turns) == {
            **{name: sum(part[name] for part in conv_parts) for name in COUNT_COLUMNS},
            "audit": "".join(part["audit"] for part in conv_parts),
            "repaired": [
                (turn["role"], turn["text"])
                for part in conv_parts
                for turn in part["repaired"]
            ],
        }


def test_handles_very_long_turn_and_empty_input(spark):
    text = "word " * 400_000
    (row,) = records(
        repair_conversations(
            create_local_df(spark, [(1, 5, "user", f"{text}.")], SCHEMA)
        )
    )
    expected = [(5, "user", f"{text}."), (None, "assistant", "")]
    assert [tuple(turn.values()) for turn in row["repaired"]] == expected
    assert records(repair_conversations(create_local_df(spark, [], SCHEMA))) == []
