"""Detect structural defects in logged conversations and repair them at minimum cost.

Conversations are processed in bounded-length chunks. Most fit in one chunk, and their text is
shuffled once. Longer ones are numbered using range partitions; their chunks are reduced to min-plus
cost matrices, the matrices are multiplied by tree reduction, and the optimal boundary states are
propagated back down. The edits are therefore optimal for the whole conversation. The Python UDFs
receive one symbol per turn, never the text.
"""

import math
from collections.abc import Callable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm import turn_edits
from creaseline.llm.batches import ddl_to_arrow_type
from creaseline.llm.turn_edits import (
    END_SYMBOL,
    SOUND,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    CostTable,
)
from creaseline.operators.ordered import with_position
from creaseline.runtime import (
    checkpoint,
    apply_join_hint,
    lookup,
    scratch_table,
    broadcast_size_expr,
)

TURNS_PER_CHUNK = 1024

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "text"]
_WHITESPACE = " \t\n\v\f\r"
_REPAIR_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<place: int, role: string>>>"
)
_BOUNDARY_STATES_SCHEMA = "array<struct<part: long, first: int, last: int>>"


def repair_conversations(
    turns_df: DataFrame, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Audit and repair conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Roles are identified by their first letter. A valid conversation is either empty or an optional
    system turn followed by user/assistant pairs. A turn is assigned the first defect that applies:
    `blank` (only whitespace), `duplicate` (same role and text as an earlier turn) or `truncated`
    (does not end in `.`, `!` or `?`). Each turn is kept (K), relabelled (R) or deleted (D), and
    empty turns can be inserted (I), at the costs in `turn_edits`. Blank and duplicate turns are
    always deleted. Ties between equal-cost repairs are broken lexicographically.

    Returns one row per `conv_id` and `part` (the chunk index, 0 to `n_parts` - 1), covering at most
    `part_turns` turns. For a whole conversation, concatenate the `audit` edit codes and `repaired`
    turns across chunks and sum the `COUNT_COLUMNS`: the defect counts, the `gaps` in the turn
    numbering, the `illegal` role transitions and the `cost`.

    Null turn numbers sort first and ties are broken by role and text, so a repeated row is flagged
    as a duplicate. Null text is blank, a null role is invalid in any position, and rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input returns an empty
    result.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in _SORT_COLUMNS[1:]
        ),
    )
    turn_counts_df = normalized_df.groupBy("conversation").count()
    long_conversations_df = checkpoint(
        turn_counts_df.filter(F.col("count") > part_turns)
    )
    broadcast_size, max_turns = long_conversations_df.agg(
        broadcast_size_expr(), F.max("count")
    ).first()
    if not max_turns:
        return _repair_chunks(_chunk_short_conversations(normalized_df))
    long_conversations_df = apply_join_hint(long_conversations_df, broadcast_size)
    single_chunk_df = _chunk_short_conversations(
        normalized_df.join(long_conversations_df, "conversation", "left_anti")
    )
    multi_chunk_df = _chunk_long_conversations(
        normalized_df.join(long_conversations_df, "conversation", "left_semi"),
        part_turns,
        max_turns,
    )
    return _repair_chunks(single_chunk_df.unionByName(multi_chunk_df))


def _aggregate_chunk_turns(turns_df: DataFrame, is_duplicate: Column) -> DataFrame:
    """Collect each chunk's sorted `turns` and `symbols`, adding `END_SYMBOL` to the last chunk."""
    last_char = F.right(F.btrim("text", F.lit(_WHITESPACE)), F.lit(1))
    defect = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, "is_repeat", "fault"))
    ).alias("turns")
    flagged_df = turns_df.withColumn("is_repeat", is_duplicate).withColumn(
        "fault", defect
    )
    by_chunk = flagged_df.groupBy("conversation", "part", "n_parts")

    def encode_turn(turn: Column) -> Column:
        role_initial = F.left(turn["role"], F.lit(1))
        status_code = F.when(F.isnull(turn["fault"]), SOUND).when(
            turn["fault"] == "truncated", TRUNCATED
        )
        role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("?")
        return F.concat(role_code, status_code.otherwise(UNUSABLE))

    end_marker = F.array_repeat(F.lit(END_SYMBOL), F.expr("int(part + 1 = n_parts)"))
    symbols = F.concat(F.transform("turns", encode_turn), end_marker)
    return by_chunk.agg(sorted_turns).withColumn("symbols", symbols)


def _chunk_short_conversations(turns_df: DataFrame) -> DataFrame:
    single_chunk_df = turns_df.repartition("conversation").selectExpr(
        "*", "0L AS part", "1L AS n_parts"
    )
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    return _aggregate_chunk_turns(
        single_chunk_df, F.row_number().over(duplicate_window) > 1
    ).selectExpr(
        "*",
        "CAST(NULL AS struct<turn: long, role: string>) AS previous",
        f"{START} AS first",
        f"{START} AS last",
    )


def _chunk_long_conversations(
    turns_df: DataFrame, part_turns: int, max_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with its `previous` turn and boundary states."""
    dedup_key = F.struct(
        "conversation", "role", F.sha2("text", 256).alias("digest")
    ).alias("said")
    numbered_df = with_position(turns_df, ["conversation"], _SORT_COLUMNS).select(
        "*",
        dedup_key,
        F.expr(f"(position - 1) div {part_turns} AS part"),
        F.expr(f"(group_size - 1) div {part_turns} + 1 AS n_parts"),
    )
    first_seen_df = lookup(
        numbered_df.groupBy("said").agg(F.min("position").alias("earliest"))
    )
    chunks_df = _aggregate_chunk_turns(
        numbered_df.join(first_seen_df, "said"), F.expr("position > earliest")
    )
    chunks_df = scratch_table(chunks_df, "conversation-parts")

    join_keys = ["conversation", "part"]
    cost_matrix = _apply_row_udf(_build_cost_matrix, "array<double>", "symbols")
    boundaries_df = _compute_boundary_states(
        chunks_df.select(*join_keys, cost_matrix.alias("table")),
        max_turns / part_turns,
        part_turns,
    )
    last_turns_df = chunks_df.selectExpr(
        "conversation", "part + 1 AS part", "inline(slice(turns, -1, 1))"
    )
    previous_turns_df = last_turns_df.select(
        *join_keys, F.struct("turn", "role").alias("previous")
    )
    return chunks_df.join(
        boundaries_df.join(previous_turns_df, join_keys, "left"), join_keys
    )


def _compute_boundary_states(
    matrices_df: DataFrame, max_chunks: float, fan_in: int
) -> DataFrame:
    """Return each chunk's `first` and `last` state on its conversation's minimum-cost path."""
    if max_chunks <= 1:
        return matrices_df.selectExpr(
            "conversation", "part", f"{START} AS first", f"{START} AS last"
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
        merged_df, math.ceil(max_chunks) / fan_in, fan_in
    )
    member_states = _apply_row_udf(
        _compute_inner_boundaries, _BOUNDARY_STATES_SCHEMA, "members", "first", "last"
    ).alias("inner")
    boundaries_df = groups_df.join(group_states_df, ["conversation", "part"]).select(
        "conversation", member_states
    )
    return boundaries_df.select("conversation", F.inline("inner"))


def _repair_chunks(chunks_df: DataFrame) -> DataFrame:
    def build_lag_sql(field: str) -> str:
        return f"if(i = 0, previous.{field}, turns[i - 1].{field})"

    def build_sum_sql(value_sql: str, alias: str) -> str:
        return f"aggregate(transform(turns, (t, i) -> {value_sql}), 0L, (a, b) -> a + b) AS {alias}"

    role_pair_sql = f"left({build_lag_sql('role')}, 1) || left(t.role, 1)"
    return chunks_df.withColumn(
        "plan",
        _apply_row_udf(_plan_repair, _REPAIR_PLAN_SCHEMA, "symbols", "first", "last"),
    ).selectExpr(
        "conversation.conv_id",
        "part",
        "n_parts",
        build_sum_sql(f"greatest(t.turn - {build_lag_sql('turn')} - 1, 0)", "gaps"),
        *(
            build_sum_sql(f"int(t.fault <=> '{defect}')", defect)
            for defect in DEFECT_TYPES
        ),
        build_sum_sql(
            f"if({role_pair_sql} NOT IN ('su', 'ua', 'au'), 1, 0)", "illegal"
        ),
        "plan.cost",
        "plan.audit",
        """transform(plan.turns, t -> struct(
            get(turns, t.place).turn AS turn,
            coalesce(t.role, get(turns, t.place).role) AS role,
            coalesce(get(turns, t.place).text, '') AS text
        )) AS repaired""",
    )


def _apply_row_udf(row_fn: Callable, ddl: str, *input_cols: str) -> Column:
    result_type = ddl_to_arrow_type(ddl)

    @F.arrow_udf(ddl)
    def map_rows(rows: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in rows.flatten())
        return pa.array(list(map(row_fn, *columns)), result_type)

    return map_rows(F.struct(*input_cols))


def _plan_repair(symbols: list[str], first: int, last: int) -> tuple:
    cost, edit_codes = turn_edits.find_min_cost_edits(tuple(symbols), first, last)
    return (
        cost,
        edit_codes,
        list(turn_edits.apply_turn_edits(symbols, edit_codes, first)),
    )


def _build_cost_matrix(symbols: list[str]) -> np.ndarray:
    return np.array(turn_edits.build_cost_table(symbols), float).ravel()


def _tables(members: list[dict]) -> list[CostTable]:
    return [
        tuple(batched(batched(member["table"], 2), len(STATES))) for member in members
    ]


def _merge_cost_matrices(members: list[dict]) -> np.ndarray:
    return np.array(turn_edits.min_plus_product(_tables(members)), float).ravel()


def _compute_inner_boundaries(
    members: list[dict], first: int, last: int
) -> list[tuple[int, int, int]]:
    state_pairs = pairwise(
        turn_edits.find_min_cost_path(_tables(members), first, last)[1]
    )
    return [
        (member["member"], *pair)
        for member, pair in zip(members, state_pairs, strict=True)
    ]
