"""Character class counts for text in any Unicode script."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Punctuation common in prose. Other ASCII punctuation, except "!", is counted as symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-"

# Nearly all code points at or above this value are ideographs.
_MAX_TABLE_CODE_POINT = 0x20000


class CharacterCounts(NamedTuple):
    """Per-class character counts for a text."""

    capitals: int
    other_letters: int
    digits: int
    spaces: int
    exclamations: int
    punctuation: int
    symbols: int

    @property
    def letters(self) -> int:
        """The total number of uppercase, lowercase and caseless letters."""
        return self.capitals + self.other_letters


def count_characters(text: str) -> CharacterCounts:
    """Count the characters in ``text`` by class."""
    class_ids = _build_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    return CharacterCounts(
        *np.bincount(class_ids, minlength=len(CharacterCounts._fields)).tolist()
    )


@cache
def _build_class_table() -> np.ndarray:
    return np.array(
        [
            CharacterCounts._fields.index(_classify_character(chr(code)))
            for code in range(_MAX_TABLE_CODE_POINT + 1)
        ],
        np.uint8,
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capitals" if category == "Lu" else "other_letters"
    if category[0] == "N":
        return "digits"
    if character.isspace():
        return "spaces"
    if character == "!":
        return "exclamations"
    is_prose = character in PROSE_PUNCTUATION or (
        category[0] == "P" and not character.isascii()
    )
    return "punctuation" if is_prose else "symbols"
