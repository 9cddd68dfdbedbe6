"""Normalization of obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from reelrank.llm.batches import offsets, run_offsets

# Cyrillic, Greek and other characters that resemble each Latin letter.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВЬьΒβ",
    "c": "СсϹϲ",
    "d": "ԁđ",
    "e": "ЕеЄєΕε",
    "g": "ɡ",
    "h": "НһΗ",
    "i": "ІіӀӏΙιıł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοσØø",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. Since 1 can stand for either i or l, l is also normalized to i.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}

HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | {"l": "i"}
INVISIBLE, BORDER, SPACE = "\0", "\n", " "


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces.

    Accents and invisible characters are removed. Digits map to letters only next to a letter, and
    symbols only inside a word, so numbers and punctuation do not turn into words.
    """
    joined = "".join(f" {text} {BORDER}" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    lookup = np.bincount(codes).astype(np.uint32)
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [
        ord(_normalize_character(chr(code))) for code in unique_codes
    ]
    codes = lookup[codes]
    codes[offsets([len(text) + 3 for text in texts])[1:] - 1] = ord(BORDER)
    codes = codes[codes != ord(INVISIBLE)]

    leet_positions = np.flatnonzero((codes > ord(SPACE)) & (codes < ord("a")))
    is_digit = (codes[leet_positions] >= ord("0")) & (codes[leet_positions] <= ord("9"))
    symbols = leet_positions[~is_digit]
    digits = leet_positions[is_digit]
    before, after = _adjacent_characters(codes, symbols)
    in_word = ((before > ord(SPACE)) | (codes[symbols] == ord("$"))) & (
        after > ord(SPACE)
    )
    codes[symbols] = np.where(
        in_word, _translate_codes(LEET_SYMBOLS, codes[symbols]), ord(SPACE)
    )
    digits = digits[np.maximum(*_adjacent_characters(codes, digits)) >= ord("a")]
    codes[digits] = _translate_codes(LEET_DIGITS, codes[digits])

    keep_mask = codes != ord(SPACE)
    keep_mask |= np.roll(keep_mask, 1)
    return codes[keep_mask].tobytes().decode("utf-32-le").split(BORDER)[:-1]


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mc", "Me", "Mn"):
        return INVISIBLE
    base = unicodedata.normalize("NFKD", HOMOGLYPH_TO_LATIN.get(character, character))[
        0
    ]
    if not (base.isalnum() or base in LEET_SYMBOLS):
        return SPACE
    return HOMOGLYPH_TO_LATIN.get(base) or HOMOGLYPH_TO_LATIN.get(
        base.lower(), base.lower()[0]
    )


def _adjacent_characters(
    codes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each position, return the code points bordering its run of consecutive positions."""
    bounds = run_offsets(positions - np.arange(len(positions)))
    before = codes[positions[bounds[:-1]] - 1]
    after = codes[positions[bounds[1:] - 1] + 1]
    return np.repeat(before, np.diff(bounds)), np.repeat(after, np.diff(bounds))


def _translate_codes(mapping: dict[str, str], codes: np.ndarray) -> np.ndarray:
    return np.array(
        [ord(mapping.get(chr(code), chr(code))) for code in range(ord("a"))]
    )[codes]
