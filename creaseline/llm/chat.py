"""Render chat logs as training text after a minimum-cost repair of their role sequences.

Conversations are split into bounded-length chunks, so no conversation has to fit in a single task.
For a multi-chunk conversation, each chunk is reduced to a small cost matrix, the matrices are
merged by tree reduction, and the optimal boundary states are propagated back down. The repair is
therefore optimal for the whole conversation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import ddl_to_arrow_type
from creaseline.llm.role_repair import (
    END,
    ROLES,
    START,
    STATES,
    RepairCosts,
    TurnAutomaton,
    find_min_cost_path,
    min_plus_product,
)
from creaseline.operators.ordered import with_position
from creaseline.runtime import checkpoint

TURNS_PER_CHUNK = 1024

# Maps role aliases found in chat logs to canonical role names.
ROLE_SYNONYMS = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_RENDERED_SCHEMA = """struct<
    text: string, roles: array<string>, assistant_spans: array<struct<start: long, end: long>>,
    n_turns: int, merges: int, relabels: int, insertions: int, cost: long
>"""
_BOUNDARY_STATES_SCHEMA = "array<struct<part: long, first: int, last: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, ChatML by default. Any `marker` in turn text is escaped as `defused`."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    marker: str = "<|im_"
    defused: str = "< |im_"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    A valid conversation has an optional system message, then alternating user and assistant
    messages, with tool outputs between assistant messages, and ends with the assistant. A turn can
    be merged into the previous one, relabelled, or preceded by an inserted empty turn; the edits
    are chosen to minimise the total of `costs`. No text is dropped.

    Returns one row per `conv_id` and `part` (the zero-based chunk index), covering at most
    `part_turns` turns. Concatenating `text` across all `n_parts` gives the full conversation. Each
    row also has the `roles` of the messages that start in it, the `assistant_spans` of its text as
    code point offsets (excluding inserted messages), and its `n_turns`, `merges`, `relabels`,
    `insertions` and `cost`.

    Input rows are deduplicated. Ties on turn number are broken by role and text, and null turn
    numbers sort last. Null text is treated as empty, a null or unknown role is assigned the best
    fit, and rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input returns an empty result.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    automaton = TurnAutomaton(costs)
    chunks_df = _chunk_conversations(turns_df, part_turns)
    max_chunks = chunks_df.agg(F.max("part") + 1).first()[0] or 1
    cost_matrix = _apply_row_udf(
        partial(_build_cost_matrix, automaton), "array<double>", "roles"
    )
    matrices_df = chunks_df.filter("n_parts > 1").select(
        "conversation", "part", cost_matrix.alias("table")
    )
    rendered = _apply_row_udf(
        partial(_render_chunk, automaton, template),
        _RENDERED_SCHEMA,
        "roles",
        "texts",
        F.coalesce("first", F.lit(START)),
        F.coalesce("last", F.lit(END)),
    )
    return (
        chunks_df.join(
            _compute_boundary_states(matrices_df, max_chunks, part_turns),
            ["conversation", "part"],
            "left",
        )
        .select("conversation.conv_id", "part", "n_parts", rendered.alias("rendered"))
        .select("conv_id", "part", "n_parts", "rendered.*")
    )


def _apply_row_udf(row_fn: Callable, ddl: str, *input_cols: Column | str) -> Column:
    result_type = ddl_to_arrow_type(ddl)

    @F.arrow_udf(ddl)
    def map_rows(rows: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in rows.flatten())
        return pa.array(list(map(row_fn, *columns)), result_type)

    return map_rows.asNondeterministic()(F.struct(*input_cols))


def _chunk_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Collect each chunk's `roles` and `texts`, appending "end" to the last chunk's roles."""
    canonical_roles = {role: role for role in ROLES} | ROLE_SYNONYMS
    role_map = F.create_map(
        [F.lit(name) for pair in canonical_roles.items() for name in pair]
    )
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.try_element_at(role_map, F.lower(F.trim("role"))).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    numbered_df = with_position(
        normalized_df, ["conversation"], ["unnumbered", "turn", "role", "text"]
    )
    chunk_idx = F.expr(f"(position - 1) div {part_turns}").alias("part")
    chunks_df = numbered_df.groupBy("conversation", chunk_idx).agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        ),
        F.max(F.col("position") == F.col("group_size")).alias("is_last"),
        F.ceil(F.max("group_size") / part_turns).alias("n_parts"),
    )
    roles_sql = "if(is_last, array_append(turns.role, 'end'), turns.role) AS roles"
    return checkpoint(
        chunks_df.selectExpr(
            "conversation", "part", "n_parts", roles_sql, "turns.text AS texts"
        )
    )


def _compute_boundary_states(
    matrices_df: DataFrame, max_chunks: int, fan_in: int
) -> DataFrame:
    """Return each chunk's `first` and `last` state on its conversation's minimum-cost path."""
    if max_chunks == 1:
        return matrices_df.selectExpr(
            "conversation", "part", f"{START} AS first", f"{END} AS last"
        )
    members = F.sort_array(F.collect_list(F.struct("member", "table"))).alias("members")
    groups_df = checkpoint(
        matrices_df.selectExpr(
            "conversation", "table", "part AS member", f"part div {fan_in} AS part"
        )
        .groupBy("conversation", "part")
        .agg(members)
    )
    merged_df = groups_df.withColumn(
        "table", _apply_row_udf(_merge_cost_matrices, "array<double>", "members")
    )
    group_states_df = _compute_boundary_states(
        merged_df, math.ceil(max_chunks / fan_in), fan_in
    )
    member_states = _apply_row_udf(
        _compute_inner_boundaries, _BOUNDARY_STATES_SCHEMA, "members", "first", "last"
    ).alias("inner")
    boundaries_df = groups_df.join(group_states_df, ["conversation", "part"]).select(
        "conversation", member_states
    )
    return boundaries_df.select("conversation", F.inline("inner"))


def _build_cost_matrix(automaton: TurnAutomaton, roles: list[str | None]) -> np.ndarray:
    return min_plus_product(automaton.tables(roles)).ravel()


def _reshape_cost_matrices(members: list[dict]) -> list[np.ndarray]:
    return [np.reshape(member["table"], (len(STATES), -1)) for member in members]


def _merge_cost_matrices(members: list[dict]) -> np.ndarray:
    return min_plus_product(_reshape_cost_matrices(members)).ravel()


def _compute_inner_boundaries(
    members: list[dict], first: int, last: int
) -> list[tuple[int, int, int]]:
    state_pairs = pairwise(
        find_min_cost_path(_reshape_cost_matrices(members), first, last)
    )
    return [
        (member["member"], *pair)
        for member, pair in zip(members, state_pairs, strict=True)
    ]


def _render_chunk(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    given_roles: list[str | None],
    texts: list[str],
    first: int,
    last: int,
) -> tuple:
    repaired = automaton.repair(given_roles, first, last)
    text, message_roles, assistant_spans = "", [], []
    for i, (role, transition) in enumerate(repaired):
        for next_role in () if transition.merged else (*transition.inserted, role):
            if message_roles or first != START:
                text += template.closing
            if next_role != "end":
                text += template.opening.format(role=next_role)
                message_roles.append(next_role)
        if role != "end" and (
            content := texts[i].replace(template.marker, template.defused)
        ):
            text += template.merge_separator + content if transition.merged else content
            if role == "assistant":
                assistant_spans.append((len(text) - len(content), len(text)))
    roles, transitions = zip(*repaired, strict=True)
    return (
        text,
        message_roles,
        assistant_spans,
        len(texts),
        sum(transition.merged for transition in transitions),
        sum(
            role != given_role
            for role, given_role in zip(roles, given_roles, strict=True)
        ),
        sum(len(transition.inserted) for transition in transitions),
        sum(transition.cost for transition in transitions),
    )
