"""Text predicates with JVM semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Java white space.  \p{javaWhitespace} is
# Character.isWhitespace: space, tab, CR, LF, U+3000 and the other Unicode
# spaces, but not the no-break spaces U+00A0, U+2007 and U+202F.
_NON_SPACE = r"\P{javaWhitespace}"


def non_blank(col: Column | str) -> Column:
    """True when the value holds a character other than Java white space.

    NULL, '' and white-space-only values are blank; the result is never NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_NON_SPACE), F.lit(False))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's String.length (an emoji is 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_empty(col: Column | str, separator_regex: str) -> Column:
    """Split at every separator, keeping empty pieces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, separator_regex, -1)


def non_empty_pieces(col: Column | str, separator_regex: str) -> Column:
    """Split and drop empty pieces (Java's split with trailing-empty removal
    and the callers' empty checks); NULL stays NULL."""
    return F.filter(split_keep_empty(col, separator_regex), lambda x: x != F.lit(""))
