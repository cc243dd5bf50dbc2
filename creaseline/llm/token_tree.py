"""Segment tree of token counts, updated incrementally by re-encoding the text around each edit.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. Whitespace
after a non-whitespace character always starts a pre-token, regardless of the surrounding text.
Leaves are runs of pre-tokens split at these boundaries, so their counts sum to the text's total.
"""

import re
from collections.abc import Callable
from operator import add

LEAF_CHARS = 256

_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \t\n\r])")

TokenCountFn = Callable[[str], int]


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split `text` at pre-token boundaries. All leaves but the last have length >= `leaf_chars`."""
    leaves, start = [], 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + leaf_chars - 1):
        leaves.append(text[start : boundary.end()])
        start = boundary.end()
    return [*leaves, text[start:]]


def _summed(leaves: list[int]) -> list[int]:
    """Build the node array of a sum tree over `leaves`, zero-padded to a power of two."""
    level = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


class TokenTree:
    """Segment tree of character and token counts.

    The root is node 1, and node i has children 2i and 2i + 1.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @staticmethod
    def build(
        text: str, count_fn: TokenCountFn, leaf_chars: int = LEAF_CHARS
    ) -> "TokenTree":
        leaves = split_into_leaves(text, leaf_chars)
        return TokenTree(
            text, _summed(list(map(len, leaves))), _summed(list(map(count_fn, leaves)))
        )

    @property
    def total(self) -> int:
        return self.tokens[1]

    def replace(
        self,
        start: int,
        length: int,
        replacement: str,
        count_fn: TokenCountFn,
        leaf_chars: int = LEAF_CHARS,
    ) -> int:
        """Replace a span of the text and return the number of characters re-encoded.

        A split point depends on the character on each side of it, so the re-encoded leaves extend
        at least one character past both ends of the edit. This keeps their outer boundaries valid.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, first_offset = self._leaf_at(start - 1)
        last_leaf, last_offset = self._leaf_at(end)
        region = (
            self.text[first_offset:start]
            + replacement
            + self.text[end : last_offset + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        capacity = last_leaf - first_leaf + 1
        leaves = (
            [region]
            if len(region) < 3 * leaf_chars
            else split_into_leaves(region, leaf_chars)
        )
        leaves += [""] * (capacity - len(leaves))
        for nodes, size_fn in ((self.chars, len), (self.tokens, count_fn)):
            values = list(map(size_fn, leaves))
            if len(values) > capacity:
                nodes[:] = _summed(
                    nodes[len(nodes) // 2 : first_leaf]
                    + values
                    + _get_nonempty_leaves(nodes, last_leaf + 1)
                )
            else:
                _update_leaves(nodes, first_leaf, values)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at or nearest to `position`."""
        position = max(min(position, len(self.text) - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start, node = start + self.chars[node], node + 1
        return node, start


def _get_nonempty_leaves(nodes: list[int], first_leaf: int) -> list[int]:
    """Return leaf values from `first_leaf` on, skipping empty leaves (zero chars and tokens)."""
    return [value for value in nodes[first_leaf:] if value]


def _update_leaves(nodes: list[int], first_leaf: int, values: list[int]) -> None:
    for node, value in enumerate(values, first_leaf):
        delta = value - nodes[node]
        while delta and node:
            nodes[node] += delta
            node //= 2
