"""Whitespace handling that matches Unicode white space, not only ASCII blanks.

Spark's ``trim`` strips spaces only, and the ``\\s`` class of Java regular expressions is ASCII
unless asked otherwise, so both would leave tabs, no-break spaces or ideographic spaces behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space: tab, LF, VT, FF, CR, the information separators
# U+001C..U+001F, space, NEL (U+0085), no-break space (U+00A0), Ogham space mark (U+1680),
# U+2000..U+200A, line and paragraph separators (U+2028, U+2029), narrow no-break space (U+202F),
# medium mathematical space (U+205F) and ideographic space (U+3000).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# The same characters as a plain string, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_RUNS = f"{WHITESPACE_CLASS}+"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL, blank becomes ''."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def collapse_whitespace(col: Column) -> Column:
    """Turn every run of white space into one ASCII space, then strip the ends."""
    return strip_whitespace(F.regexp_replace(col, _RUNS, " "))
