"""Vectorised tokenization of text batches into arrays of code points and hashed words."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from tallybridge.llm.arrays import RollingHash, mark_run_starts, sizes_to_offsets, mix64

SPACE, SYMBOL, IDEOGRAPH, DIGIT, LOWER, UPPER = KINDS = range(6)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdigit():
        return DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return SYMBOL
    if unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return UPPER if character.isupper() else LOWER


# Lookup tables for the Basic Multilingual Plane. Higher code points use the last entry, a symbol.
_BMP_CHARACTERS = [chr(code) for code in range(2**16)]
_CHARACTER_CLASSES = np.array(
    [_classify_character(character) for character in _BMP_CHARACTERS], np.uint8
)
_CASE_BITS = np.array(
    [ord(char) ^ ord(char.lower()[0]) for char in _BMP_CHARACTERS], np.uint16
)


@dataclass(frozen=True)
class WordBatch:
    """A batch's words in order: character spans, hashes, text indices and word counts per text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    per_text: np.ndarray


class CharacterBatch:
    """Texts concatenated into one array of code points, each followed by a line feed."""

    def __init__(self, texts: list[str]):
        joined = "\n".join([*texts, ""]).encode("utf-32-le", "replace")
        self.codes = np.frombuffer(joined, np.uint32)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        lookup_indices = self.codes.astype(np.intp)
        self.kinds = _CHARACTER_CLASSES.take(lookup_indices, mode="clip")
        self._lower_case = RollingHash(
            self.codes ^ _CASE_BITS.take(lookup_indices, mode="clip")
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return case-insensitive 64-bit hashes of the given character spans."""
        return mix64(self._lower_case.of(starts, ends))

    def among(self, characters: str) -> np.ndarray:
        """Return a boolean mask of the positions that match any of ``characters``."""
        return np.logical_or.reduce(
            [self.codes == ord(character) for character in characters]
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, symbols: bool = False) -> WordBatch:
        """Tokenize into alphanumeric runs, single ideographs and, optionally, runs of symbols."""
        classes = np.minimum(self.kinds, DIGIT)
        boundaries = np.flatnonzero(mark_run_starts(classes) | (classes == IDEOGRAPH))
        word_runs = np.flatnonzero(classes[boundaries] > (SPACE if symbols else SYMBOL))
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        word_counts = np.diff(np.searchsorted(starts, self.offsets))
        text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        return WordBatch(starts, ends, self.hashes(starts, ends), text_idx, word_counts)
