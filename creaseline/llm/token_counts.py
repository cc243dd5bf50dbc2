"""Incremental token counting for an edited corpus, without re-encoding whole documents."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import (
    ddl_to_arrow_type,
    iter_chunk_slices,
    configure_arrow_batch_size,
)
from creaseline.llm.packing import pack_row, unpack_rows
from creaseline.llm.token_tree import LEAF_CHARS, TokenCountFn, TokenTree

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
TOKEN_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_COUNT_RESULT_SCHEMA = f"""struct<
    text: string, token_tree: {TOKEN_TREE_SCHEMA}, tokens_before: long, n_tokens: long, reencoded_chars: long
>"""

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a non-whitespace run with an optional leading whitespace character, or the rest of a
# whitespace run. Python treats the four separator control characters as whitespace, but the
# pre-token pattern does not. Splitting words this way removes the need for the tokenizer's
# lookahead, which overflows its stack on long runs.
_WORD_PATTERN = re.compile(
    r"[^\S\x1c-\x1f]?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])"
)
_WORD_PRE_TOKEN_PATTERN = PRE_TOKEN_PATTERN.replace(r"|\s+(?!\S)", "")
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of a byte-level BPE tokenizer, serialised to executors in the task closure."""

    ranks: dict[bytes, int]

    @staticmethod
    def read(path: str | None = None) -> "Vocabulary":
        """Read a `.tiktoken` rank file, defaulting to the 50k vocabulary in `TOKENIZER_DIR`."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a vocabulary, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = (
            line.partition(b" ") for line in file.read_bytes().splitlines() if line
        )
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}
        )

    def encoding(self, pattern: str = PRE_TOKEN_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def counter(self) -> TokenCountFn:
        encode = self.encoding(_WORD_PRE_TOKEN_PATTERN).encode_ordinary
        count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(lambda word: len(encode(word)))
        return lambda text: sum(map(count_word_tokens, _WORD_PATTERN.findall(text)))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    edits_col: str | None = None,
    tree_col: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply the edits in `edits_col` to each `text` and update its token count.

    `tree_col` names a column holding the `token_tree` from an earlier call with the same
    vocabulary. When it is given, only the leaves affected by an edit are re-encoded. A tree that is
    null or does not match the text length is rebuilt first. Edits are applied in order: each
    replaces `length` code points at the zero-based `start` with `replacement`, relative to the text
    produced by the preceding edits.

    Sets `text`, `token_tree`, `tokens_before` (count before the edits), `n_tokens` (count after
    them) and `reencoded_chars` (characters re-encoded for the edits); other columns pass through.
    A null text, edit list or replacement is treated as empty, and a null length as 0. Edits with a
    null start are skipped, and out-of-range edits are clamped to the text. Each row, including
    duplicates, is processed independently, without a shuffle.
    """
    configure_arrow_batch_size(docs.sparkSession)
    result_type = ddl_to_arrow_type(_COUNT_RESULT_SCHEMA)

    @F.arrow_udf(_COUNT_RESULT_SCHEMA)
    def count_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_fn = vocabulary.counter()
        for columns in batches:
            for chunk in iter_chunk_slices(columns[0]):
                rows = zip(
                    *(column[chunk].to_pylist() for column in columns), strict=True
                )
                yield pa.array(
                    [
                        _apply_edits_and_recount(*row, count_fn, leaf_chars)
                        for row in rows
                    ],
                    result_type,
                )

    result = count_udf.asNondeterministic()(
        F.make_valid_utf8(F.coalesce("text", F.lit(""))),
        (F.col(tree_col) if tree_col else F.lit(None)).cast(TOKEN_TREE_SCHEMA),
        (F.col(edits_col) if edits_col else F.lit(None)).cast(EDITS_SCHEMA),
    )
    packed_df = docs.select(pack_row(), result.alias("counted"))
    return unpack_rows(
        packed_df, **{field.name: F.col("counted")[field.name] for field in result_type}
    )


def _apply_edits_and_recount(
    text: str,
    stored_tree: dict | None,
    edits: list[dict | None] | None,
    count_fn: TokenCountFn,
    leaf_chars: int,
) -> tuple:
    if (
        stored_tree
        and stored_tree["tokens"]
        and (stored_tree["chars"] or [])[1:2] == [len(text)]
    ):
        tree = TokenTree(text, **stored_tree)
    else:
        tree = TokenTree.build(text, count_fn, leaf_chars)
    tokens_before, reencoded_chars = tree.total, 0
    for edit in edits or ():
        if edit and edit["start"] is not None:
            length = edit["length"] or 0
            replacement = edit["replacement"] or ""
            reencoded_chars += tree.replace(
                edit["start"], length, replacement, count_fn, leaf_chars
            )
    return (
        tree.text,
        (tree.chars, tree.tokens),
        tokens_before,
        tree.total,
        reencoded_chars,
    )
