"""Cleaning and parsing expressions for raw roll text.

Every helper returns a Column built from Spark built-ins, so the work stays
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (the White_Space property, plus the ASCII file, group,
# record and unit separators that Python's str.strip also removes):
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII control characters that are not white space; number parsing would skip them.
_CONTROLS = "".join(map(chr, [*range(0x09), *range(0x0E, 0x1C), 0x7F]))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Strip surrounding Unicode whitespace; an empty result becomes NULL.

    `btrim` with an explicit character set keeps the generated code small and
    avoids a regular expression per field.
    """
    return F.nullif(F.btrim(_col(c), F.lit(UNICODE_WHITESPACE)), F.lit(""))


def clean_upper(c: str | Column) -> Column:
    """`clean`, then Unicode upper case."""
    return F.upper(clean(c))


def parse_long(c: str | Column, already_clean: bool = False) -> Column:
    """Text to a long: an optional sign and ASCII digits, else NULL.

    `007` is 7 and `+5` is 5, while `1,000`, `12.7`, `1e3` and values beyond
    the long range are NULL. An ANSI `try_cast` accepts exactly that form but
    for control characters around the digits, which first become letters.
    """
    x = F.translate(_col(c), _CONTROLS, "x" * len(_CONTROLS))
    return (x if already_clean else clean(x)).try_cast("long")


def split_city_state(c: str | Column) -> tuple[Column, Column]:
    """Split cleaned "CITY NAME ST" text at its last space.

    Returns (city, state). The last token is the state; the cleaned rest is the
    city, NULL when there is a single token.
    """
    x = clean(c)
    state = F.substring_index(x, " ", -1)
    city = clean(F.regexp_extract(x, r"(?s)^(.*) [^ ]*$", 1))
    return F.when(x.isNotNull(), city), state


def contains_text(haystack: Column, needle: Column) -> Column:
    """Case-sensitive substring test that is false, never NULL, on missing input."""
    return F.coalesce(F.contains(haystack, needle), F.lit(False))
