"""Spellings that should count as one."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabets whose accented letters are single characters: Latin, Greek, Cyrillic and their extensions.
_ACCENTED_RANGES = ((0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x2000))


def _letters_without_accents() -> dict[str, str]:
    """Accented lower-case letters and what is left of them without combining marks."""
    letters = {}
    for first, end in _ACCENTED_RANGES:
        for letter in map(chr, range(first, end)):
            plain = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
            if plain != letter and len(plain) == 1 and letter == letter.lower():
                letters[letter] = plain
    return letters


_PLAIN = _letters_without_accents()


def fold_spelling(text: Column | str) -> Column:
    """``text`` in lower case, without accents and outer white space, inner white space as one space."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    plain = F.translate(lower, "".join(_PLAIN), "".join(_PLAIN.values()))
    unmarked = F.regexp_replace(plain, r"\p{M}+", "")
    return F.trim(F.regexp_replace(unmarked, r"[\s\p{Z}]+", " "))
