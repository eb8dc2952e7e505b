"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """No-break space to space, every white-space run to one space, trimmed; null stays null."""
    s = F.regexp_replace(_col(c), "\u00a0", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.regexp_replace(s, r"^ | $", "")


def _fold_table() -> tuple[str, str]:
    """Single-letter accent folds, derived by rule from Unicode decompositions.

    Every Latin letter in U+00C0-U+024F and U+1E00-U+1EFF whose canonical
    decomposition starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()
# Letters without a decomposition, folded as a transliteration would fold them.
_FOLD_EXTRA = [("ß", "ss"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"),
               ("ø", "o"), ("Ø", "O"), ("đ", "d"), ("Đ", "D"), ("ł", "l"), ("Ł", "L"),
               ("þ", "th"), ("Þ", "Th"), ("ð", "d"), ("Ð", "D")]


def fold_ascii(c: Column | str) -> Column:
    """Fold Latin accents to ASCII letters (``é`` to ``e``, ``ß`` to ``ss``)."""
    s = _col(c)
    for a, b in _FOLD_EXTRA:
        s = F.regexp_replace(s, a, b)
    return F.translate(s, _FOLD_SRC, _FOLD_DST)


def norm_name(c: Column | str) -> Column:
    """Folded, lower-cased, runs outside a-z0-9 as one space, trimmed."""
    s = F.lower(fold_ascii(c))
    s = F.regexp_replace(s, r"[^a-z0-9]+", " ")
    return F.regexp_replace(s, r"^ | $", "")


def fold_ascii_py(text: str) -> str:
    """Python twin of :func:`fold_ascii`, for helpers that run inside tasks."""
    for a, b in _FOLD_EXTRA:
        text = text.replace(a, b)
    return text.translate(str.maketrans(_FOLD_SRC, _FOLD_DST))


def norm_name_py(text: str | None) -> str | None:
    """Python twin of :func:`norm_name`."""
    if text is None:
        return None
    s = fold_ascii_py(text).lower()
    return re.sub(r"[^a-z0-9]+", " ", s).strip()


def snake_header(name: str) -> str:
    """Header to snake case: ``'Quantity (Clean)'`` becomes ``'quantity_clean'``."""
    s = name.strip().replace("(Clean)", "clean")
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).lower()
    return s.strip("_")


def literal_pattern(words: list[str]) -> str:
    """A regex alternation matching any of ``words`` literally."""
    return "|".join(re.escape(w) for w in words)
