"""String functions: cell cleaning, space trimming and case/accent folding.

All of them build Catalyst expressions, so they run inside whole-stage
codegen on the executors; nothing here calls back into Python per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargegrid.schemas import MISSING_VALUE_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def _whitespace_class() -> str:
    """A regex character class of every character Python's str.strip removes.

    Built from the Unicode database rather than listed by hand, so it follows
    the same definition of whitespace as the staging-file loader.
    """
    chars = [chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


@lru_cache(maxsize=1)
def _whitespace_chars() -> str:
    """Every character Python's str.strip removes, from the Unicode database."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, NBSP, ideographic space...).

    A character-set trim, no regular expression: it only looks at the ends.
    """
    return F.btrim(_col(c), F.lit(_whitespace_chars()))


def clean_cell(c) -> Column:
    """Null for NULL or a missing-value token; otherwise stripped, and null if empty.

    The token test applies to the raw text, so ``" N/A "`` becomes ``"N/A"``
    while ``"N/A"`` becomes NULL, matching how the staging reader behaves.
    """
    c = _col(c)
    stripped = strip_whitespace(c)
    return F.when(c.isNull() | c.isin(*MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(
        F.nullif(stripped, F.lit(""))
    )


def trim_spaces(c) -> Column:
    """Trim leading and trailing U+0020 only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


@lru_cache(maxsize=1)
def _accent_translation() -> tuple[str, str]:
    """Pairs (composed character, base character) from canonical decomposition.

    For every code point whose canonical decomposition is one base character
    plus combining marks, map it to that base character.  Derived from the
    Unicode database at import, so no table is maintained by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if dec == ch:
            continue
        base = "".join(x for x in dec if not unicodedata.category(x).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold(c) -> Column:
    """Case- and accent-insensitive comparison key.

    Lower-cases, replaces each composed character by its base character
    (canonical decomposition) and drops any remaining combining marks, so
    ``Škyra``, ``SKYRA`` and ``skyra`` share one key.  Hangul syllables are
    spelled out in their letters, as canonical decomposition does.
    """
    src, dst = _accent_translation()
    lowered = F.lower(_col(c))
    spelled = F.when(lowered.rlike("[가-힣]"), _hangul_letters(lowered)).otherwise(lowered)
    return F.regexp_replace(F.translate(spelled, src, dst), r"\p{M}+", "")


def _hangul_letters(text: Column) -> Column:
    """Each Hangul syllable as its letters: 19 initials by 21 vowels by 28 finals, the first final being none."""
    initials, vowels, finals = ("".join(chr(first + i) for i in range(n)) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def letters(char: Column) -> Column:
        place = F.ascii(char) - 0xAC00
        final = place % 28
        spelled = F.concat(
            F.lit(initials).substr(F.floor(place / 588).cast("int") + 1, F.lit(1)),
            F.lit(vowels).substr(F.floor(place % 588 / 28).cast("int") + 1, F.lit(1)),
            F.when(final > 0, F.lit(finals).substr(final, F.lit(1))).otherwise(""),
        )
        return F.when(char.between("가", "힣"), spelled).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), letters), "")


def fold_py(value: str | None) -> str | None:
    """Python twin of :func:`fold`, for tests."""
    if value is None:
        return None
    dec = unicodedata.normalize("NFD", value.lower())
    return "".join(x for x in dec if not unicodedata.category(x).startswith("M"))


def clean_py(value: str | None) -> str | None:
    """Python twin of :func:`clean_cell`."""
    if value is None or value in MISSING_VALUE_TOKENS:
        return None
    s = value.strip()
    return s or None


