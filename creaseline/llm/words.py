"""Vectorised 64-bit hashing of words and shingles, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np

from creaseline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

_SPACE = ord(" ")
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def _build_normalisation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    uppercase = string.ascii_uppercase.encode()
    lowercase = string.ascii_lowercase.encode()
    return bytes.maketrans(uppercase + separators, lowercase + b" " * len(separators))


WHITESPACE_SPLIT_TABLE = _build_normalisation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = _build_normalisation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class HashedWords:
    """Hashed words for a batch of texts. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    first_eight_bytes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def split_words(texts: list[bytes], normalisation_table: bytes) -> HashedWords:
    """Apply `normalisation_table`, split on spaces and hash each word in eight-byte chunks."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(normalisation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))

    prefixes = uint64_windows[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = uint64_windows[starts[word_idx] + chunk_offsets]
    tail_chunks &= BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    np.add.at(
        hashes,
        word_idx,
        mix64(tail_chunks - chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
    )

    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return HashedWords(hashes, lengths, prefixes, offsets)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes`."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    ngram_hashes = hash_ngrams(words.hashes, width)
    shingle_sets = []
    for start, count in zip(
        words.offsets.tolist(), words.counts.tolist(), strict=False
    ):
        if count >= width:
            shingles = np.sort(ngram_hashes[start : start + count - width + 1])
            shingles = np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )
        else:
            shingles = hash_ngrams(words.hashes[start : start + count], max(count, 1))
        shingle_sets.append(shingles.view(np.int64))
    return shingle_sets
