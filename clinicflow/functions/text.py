"""Text keys and rendering helpers.

Keys that must compare "ignoring case, accents and trailing spaces" are built JVM-side:
lower-case, map each precomposed letter to its base letter, drop combining marks (so
composed and decomposed accents agree), then trim.
"""

from __future__ import annotations

import html
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Precomposed characters and their base letters, derived from Unicode canonical decomposition."""
    src, dst = [], []
    for cp in [*range(0xC0, 0xD800), *range(0xE000, 0x30000)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


# Letters that Korean syllables are made of, by position in the syllable; the last may be absent.
_JAMO = [[chr(first + i) for i in range(n)] for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))]


def _spelled_out(col: Column) -> Column:
    """Korean syllables as their letters, so that composed and decomposed text agree."""
    lead, vowel, tail = (F.array(*map(F.lit, letters)) for letters in (*_JAMO[:2], ["", *_JAMO[2]]))

    def letters(c: Column) -> Column:
        n = F.ascii(c) - 0xAC00
        return F.when(c.between("가", "힣"), F.concat(F.get(lead, F.floor(n / 588).cast("int")),
                                                    F.get(vowel, F.floor(n % 588 / 28).cast("int")), F.get(tail, n % 28))).otherwise(c)

    def spelled(c: Column) -> Column:
        return F.when(c.rlike("[가-힣]"), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)

    return F.transform(F.array(col), spelled)[0]  # the text is folded once, though it is used three times


def strip_accents(col: Column) -> Column:
    return _spelled_out(F.regexp_replace(F.translate(col, _ACCENTED, _BASE), r"\p{Mn}+", ""))


def folded_key(col: str | Column, trim: str = "right") -> Column:
    """Lower-cased, accent-free key; ``trim`` is 'right' (trailing spaces) or 'both'."""
    c = F.col(col) if isinstance(col, str) else col
    folded = strip_accents(F.lower(c))
    return F.rtrim(folded) if trim == "right" else F.trim(folded)


def email_key(col: str | Column = "email") -> Column:
    return folded_key(col, "right")


def specialty_key(col: str | Column = "specialite") -> Column:
    return folded_key(col, "both")


def is_blank(col: Column) -> Column:
    """NULL, '' and '0' all count as empty in the reminder text."""
    return col.isNull() | col.isin("", "0")


def hhmm(secs: str | Column) -> Column:
    """Seconds since midnight as zero-padded 'HH:MM', seconds dropped."""
    s = F.col(secs) if isinstance(secs, str) else secs
    return F.format_string("%02d:%02d", F.floor(s / 3600).cast("int"),
                           F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"))


# French month names, January to December, lower-case.
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin",
                 "juillet", "août", "septembre", "octobre", "novembre", "décembre"]


def date_fr(date_col: str | Column) -> Column:
    """'1 août 2025': unpadded day, lower-case French month, four-digit year."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.concat(F.dayofmonth(d).cast("string"), F.lit(" "), F.element_at(months, F.month(d)),
                    F.lit(" "), F.format_string("%04d", F.year(d)))


def html_escape(col: Column) -> Column:
    """Escape &, <, >, double and single quotes, as ``html.escape`` does."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw in ("<", ">", '"', "'"):
        out = F.replace(out, F.lit(raw), F.lit(html.escape(raw, quote=True)))
    return out


def concat_or_null(*cols: Column) -> Column:
    """SQL ``||``: NULL when any part is NULL."""
    return F.concat(*cols)
