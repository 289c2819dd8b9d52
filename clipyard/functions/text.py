"""Whitespace-aware word counting and stripping.

A word is a maximal run of characters that are not whitespace, where whitespace is the
Unicode White_Space property plus the four information separators U+001C..U+001F. This
is the set that Python's ``str.split()`` and ``str.strip()`` use, so counts agree with
text tools built on them. Spark's ``trim`` removes only spaces and plain ``\\S`` misses most
of these characters, hence the explicit class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, then U+001C..U+001F, as one Java regex class body.
WHITESPACE_CHARS = (
    "\\t\\n\\x0B\\f\\r\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
    "\\x1C-\\x1F"
)
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
EDGE_SPACE_PATTERN = f"^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null or blank text has 0 words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("int")


def strip_ws(text: Column) -> Column:
    """``text`` without leading and trailing whitespace; null stays null."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")
