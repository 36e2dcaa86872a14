"""Text folding for key comparisons under the store's collation rule: letter
case, diacritics and trailing blanks are ignored; leading and inner blanks
count.

Diacritics are removed with one ``translate``: the table is built by rule
from Unicode decompositions (every character of any script whose canonical
decomposition is a base character plus combining marks maps to that base), and
loose combining marks are deleted.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    src, dst, marks = [], [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        base = unicodedata.normalize("NFD", ch)
        if unicodedata.combining(ch):
            marks.append(ch)
        elif len(base) > 1 and all(unicodedata.combining(m) for m in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src + marks), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c: Column) -> Column:
    return F.translate(c, ACCENTED, UNACCENTED)


def fold_key(c: Column) -> Column:
    """Comparison key: lower case, accents removed, trailing spaces removed."""
    return strip_accents(F.lower(F.rtrim(c)))
