"""Normalize obfuscated text: case, accents, homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and rare Latin letters, keyed by the ASCII letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑАΑ",
    "b": "вβВΒ",
    "c": "сϲС",
    "d": "ԁđ",
    "e": "еεєЕΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іιıІΙ",
    "j": "јЈ",
    "k": "кκКΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηпΝ",
    "o": "оοσøОΟ",
    "p": "рρРΡ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тτТΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχХΧ",
    "y": "уγУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. "1" is ambiguous (i or l), so it is left for the matcher to resolve.
DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "1", "|": "1"}
I_OR_L = "1"

_CANONICAL_CHARS = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | DIGIT_SUBSTITUTIONS
# Symbols are substituted only before a letter or digit. Standalone numbers do not count as words.
_SYMBOL_OR_NUMBER = re.compile(
    r"[@$!|\d](?:(?<=\D)(?=[^\W_])|(?<=\d)(?<!\w\d)\d*+(?![\w@$]))"
)


class TextNormalizer(dict):
    """Text normalizer that caches the translation of each character."""

    def words(self, text: str) -> list[str]:
        """Return the normalized words of `text`, split on non-alphanumeric characters."""
        substituted = _SYMBOL_OR_NUMBER.sub(
            lambda match: SYMBOL_SUBSTITUTIONS.get(match[0], " "), text
        )
        return substituted.translate(self).split()

    def __missing__(self, code_point: int) -> str:
        normalized = (
            _CANONICAL_CHARS.get(chr(code_point))
            or unicodedata.normalize("NFKD", chr(code_point)).casefold()
        )
        base_chars = (
            char
            for char in normalized
            if unicodedata.category(char) not in ("Mn", "Mc", "Cf")
        )
        self[code_point] = "".join(
            _CANONICAL_CHARS.get(char, char) if char.isalnum() else " "
            for char in base_chars
        )
        return self[code_point]
