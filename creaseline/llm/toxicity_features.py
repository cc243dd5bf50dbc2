"""Dense text features for the toxicity model."""

import string

import numpy as np

from creaseline.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    get_parent_indices,
    mix64,
)
from creaseline.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    BYTE_PREFIX_MASKS,
    HashedWords,
    split_words,
)

# Common English insults and swear words.
INSULTS = """
    asshole bastard bitch clown crap cretin dickhead disgusting dumb dumbass fool freak fuck fucking
    garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag
    shit stupid trash ugly useless vile worthless
"""
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes
"""
# Leetspeak digits and symbols, paired with the letters they replace.
LOOKALIKE_DIGITS = (b"013457", b"oieast")
LOOKALIKE_SIGNS = (b"@$!*", b"asiu")

STEM_BYTES = (4, 5, 6, 7)
STRONG_EVIDENCE = 0.55

FEATURES = (
    "insults",
    "insult_density",
    "strong_terms",
    "strong_term_density",
    "evidence_density",
    "top_evidence",
    "flagged",
    "flagged_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lookalike_rate",
    "stretch_rate",
    "single_letter_rate",
)

_NORMALISATION_TABLE = PUNCTUATION_SPLIT_TABLE.translate(
    bytes.maketrans(*LOOKALIKE_DIGITS)
)
_SYMBOL_TO_LETTER_TABLE = np.frombuffer(bytes.maketrans(*LOOKALIKE_SIGNS), np.uint8)


def _byte_membership_mask(text: bytes, chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return np.frombuffer(text.translate(table.tobytes()), bool)


class TokenizedTexts:
    """A batch of texts stored as one byte buffer and as hashed words with leetspeak normalised."""

    def __init__(self, texts: list[bytes]):
        self.joined = b" ".join([*texts, b""])
        self.sizes = np.array([len(text) for text in texts])
        self.offsets = lengths_to_offsets(self.sizes + 1)
        data = np.frombuffer(self.joined, np.uint8)
        is_letter = _byte_membership_mask(self.joined, string.ascii_letters.encode())
        is_lookalike = _byte_membership_mask(
            self.joined, LOOKALIKE_DIGITS[0] + LOOKALIKE_SIGNS[0]
        )
        self.disguised = (
            np.flatnonzero(is_letter[:-2] & is_lookalike[1:-1] & is_letter[2:]) + 1
        )
        is_repeat = data[1:] == data[:-1]
        self.stretched = np.flatnonzero(is_letter[2:] & is_repeat[1:] & is_repeat[:-1])
        normalised = data.copy()
        normalised[self.disguised] = _SYMBOL_TO_LETTER_TABLE[data[self.disguised]]
        text_buffers = np.split(normalised, self.offsets[1:-1])
        self.words = split_words(
            [buffer.tobytes() for buffer in text_buffers], _NORMALISATION_TABLE
        )

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte `positions` in each text. `positions` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def rate(self, chars: str) -> np.ndarray:
        positions = np.flatnonzero(_byte_membership_mask(self.joined, chars.encode()))
        return self.count(positions) / np.maximum(self.sizes, 1)


def terms(words: HashedWords) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word positions, hashes) for whole words and for each stem length.

    A stem is a fixed-length prefix of a longer word, which lets inflected forms share evidence.
    """
    term_groups = [(np.arange(len(words.hashes)), words.hashes)]
    for size in STEM_BYTES:
        positions = np.flatnonzero(words.lengths > size)
        term_groups.append(
            (
                positions,
                mix64(words.first_eight_bytes[positions] & BYTE_PREFIX_MASKS[size]),
            )
        )
    return term_groups


def extract_distinct_terms(texts: list[bytes]) -> list[np.ndarray]:
    words = TokenizedTexts(texts).words
    hashes_by_group = (
        np.split(hashes.view(np.int64), np.searchsorted(positions, words.offsets[1:-1]))
        for positions, hashes in terms(words)
    )
    return [
        np.unique(np.concatenate(text_hashes))
        for text_hashes in zip(*hashes_by_group, strict=True)
    ]


def _build_word_index(words: str) -> HashIndex:
    return HashIndex(split_words([words.encode()], _NORMALISATION_TABLE).hashes)


class Lexicon:
    """Fixed word lists plus learned terms and their evidence, an estimate of P(toxic | term)."""

    def __init__(self, hashes: np.ndarray, evidence: np.ndarray):
        self._terms = HashIndex(hashes)
        self._evidence = evidence[np.argsort(hashes)]
        self._insults = _build_word_index(INSULTS)
        self._second_person = _build_word_index(SECOND_PERSON)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Return one row of `FEATURES` per text. An empty text gives all zeros."""
        tokenized = TokenizedTexts(texts)
        words = tokenized.words
        text_idx = get_parent_indices(words.counts)
        n_words = np.maximum(words.counts, 1)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(text_idx[positions], minlength=len(texts))

        def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
            result = np.zeros(len(texts))
            np.maximum.at(result, text_idx[positions], values)
            return result

        evidence = np.zeros(len(text_idx))
        for positions, hashes in terms(words):
            hits, term_idx = self._terms.find(hashes)
            np.maximum.at(evidence, positions[hits], self._evidence[term_idx])
        matched_terms = np.flatnonzero(evidence)
        strong_terms = np.flatnonzero(evidence >= STRONG_EVIDENCE)
        insults, _ = self._insults.find(words.hashes)
        pronouns, _ = self._second_person.find(words.hashes)
        flagged = np.union1d(insults, strong_terms)

        columns = {
            "insults": count_per_text(insults),
            "insult_density": count_per_text(insults) / n_words,
            "strong_terms": count_per_text(strong_terms),
            "strong_term_density": count_per_text(strong_terms) / n_words,
            "evidence_density": np.bincount(text_idx, evidence**4, len(texts))
            / n_words,
            "top_evidence": max_per_text(matched_terms, evidence[matched_terms]),
            "flagged": count_per_text(flagged),
            "flagged_density": count_per_text(flagged) / n_words,
            "second_person_density": count_per_text(pronouns) / n_words,
            "second_person_proximity": max_per_text(
                *_second_person_proximity(flagged, pronouns, text_idx)
            ),
            "capital_rate": tokenized.rate(string.ascii_uppercase),
            "punctuation_rate": tokenized.rate(string.punctuation),
            "exclamation_rate": tokenized.rate("!?"),
            "lookalike_rate": tokenized.count(tokenized.disguised) / n_words,
            "stretch_rate": tokenized.count(tokenized.stretched) / n_words,
            "single_letter_rate": count_per_text(np.flatnonzero(words.lengths == 1))
            / n_words,
        }
        return np.column_stack([columns[name] for name in FEATURES])


def _second_person_proximity(
    flagged: np.ndarray, pronouns: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flagged word positions and their inverse distances to second-person pronouns.

    Each word is paired with the nearest pronoun on each side. A pronoun in another text scores 0.
    """
    if not len(pronouns):
        return flagged[:0], np.empty(0)
    next_idx = np.searchsorted(pronouns, flagged)
    neighbours = pronouns[
        np.clip(np.append(next_idx - 1, next_idx), 0, len(pronouns) - 1)
    ]
    flagged = np.tile(flagged, 2)
    return flagged, (text_idx[neighbours] == text_idx[flagged]) / np.maximum(
        np.abs(neighbours - flagged), 1
    )
