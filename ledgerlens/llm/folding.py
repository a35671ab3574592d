"""Text folding that normalizes obfuscated spellings, such as ``1d!0t`` and ``ÍDIОT``."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np

from ledgerlens.llm.arrays import changes, find_segment_bounds

# Homoglyphs of each Latin letter: digits, symbols, and Cyrillic, Greek and other letters.
# "l" maps to "i" because "1" and "|" can substitute for either.
HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вβ",
    "c": "сϲ¢",
    "d": "ԁđ",
    "e": "3еεє€",
    "g": "9ɡ",
    "h": "һнΗ",
    "i": "1lıłіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "0оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "ζ",
}
# Punctuation that maps to "i", but only inside a word.
WORD_INTERNAL_HOMOGLYPHS = "!|"

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SPACE, _SEPARATOR = ord(" "), "\0"
_UNKNOWN, _INVISIBLE, _INNER, _BETWEEN_TEXTS = range(4)

# Split long texts at spaces into chunks of about a million characters to bound array sizes.
_PORTION = re.compile(r".{1,1000000}+[^ ]*+", re.DOTALL)

# Lazily populated code point lookup tables, one per ``keep_accents`` setting.
_tables = {
    keep_accents: np.zeros(0x110000, np.uint32) for keep_accents in (False, True)
}


def fold(texts: Sequence[str], keep_accents: bool = False) -> list[str]:
    """Normalize each text to folded words, with a single space before, between and after them.

    Folds case and homoglyphs, and strips accents and invisible characters. Standalone numbers are
    dropped because they are not obfuscated words. Character offsets in the result are the same
    with and without ``keep_accents``.
    """
    normalized = (
        unicodedata.normalize("NFKC", text).replace(_SEPARATOR, " ") for text in texts
    )
    joined = "".join(f" {text} {_SEPARATOR}" for text in normalized)
    chunks = (f"{match[0]} " for match in _PORTION.finditer(joined))
    folded = "".join(_fold_chunk(chunk, keep_accents)[:-1] for chunk in chunks)
    return folded.split(chr(_BETWEEN_TEXTS))[:-1]


def _fold_chunk(text: str, keep_accents: bool) -> str:
    """Fold a chunk of text that starts and ends with a space."""
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    table = _tables[keep_accents]
    folded = table.take(code_points)
    if not folded.all():
        for code_point in np.unique(code_points[folded == _UNKNOWN]).tolist():
            table[code_point] = _fold_character(chr(code_point), keep_accents)
        folded = table.take(code_points)
    if (is_invisible := folded == _INVISIBLE).any():
        code_points = code_points[~is_invisible]
        folded = folded[~is_invisible]

    punct_indices = np.flatnonzero(folded == _INNER)
    is_in_word = (folded[punct_indices - 1] > _SPACE) & (
        folded[punct_indices + 1] > _SPACE
    )
    folded[punct_indices] = np.where(is_in_word, ord("i"), _SPACE)
    _mask_standalone_numbers(code_points, folded)

    is_space = folded == _SPACE
    single_spaced = folded[~is_space | changes(is_space)]
    return single_spaced.astype("<u4").tobytes().decode("utf-32-le")


def _fold_character(character: str, keep_accents: bool) -> int:
    if character == _SEPARATOR:
        return _BETWEEN_TEXTS
    if character in WORD_INTERNAL_HOMOGLYPHS:
        return _INNER
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    base, *marks = unicodedata.normalize("NFD", character)
    if not all(map(unicodedata.combining, marks)):
        base = character
    lower = base.lower()[0]
    letter = _HOMOGLYPH_TO_LATIN.get(base) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    if unicodedata.category(letter)[0] not in "LMN":
        return _SPACE
    return ord(character.lower()[0] if keep_accents and base != character else letter)


def _mask_standalone_numbers(code_points: np.ndarray, folded: np.ndarray) -> None:
    """Replace runs of digits and dollar signs with spaces, in place, unless next to a letter."""
    digit_indices = np.flatnonzero(
        (code_points - ord("0") < 10) | (code_points == ord("$"))
    )
    starts, ends = find_segment_bounds(
        changes(digit_indices - np.arange(len(digit_indices)))
    )
    is_standalone = (folded[digit_indices[starts] - 1] == _SPACE) & (
        folded[digit_indices[ends - 1] + 1] == _SPACE
    )
    folded[digit_indices[np.repeat(is_standalone, ends - starts)]] = _SPACE
