"""Number parsing that follows the JVM parsers the ad log was typed with.

Integer.parseInt accepts an optional sign and decimal digits, nothing else;
a bad or out-of-range value becomes 0.  Only ASCII digits are accepted
here: Java also reads other Unicode decimal digits, which give 0 instead.  Double.parseDouble trims control
characters and spaces, accepts NaN, Infinity, hexadecimal floats and a d/f
suffix, and rejects Spark-only spellings such as 'inf' and 'nan'; a bad value
becomes 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: Java's $ also matches before a final line terminator.
_JVM_INT = r"^[+-]?[0-9]+\z"
_SPARK_ONLY_SPECIAL = r"(?i)^[\x00- ]*[+-]?(inf|infinity|nan)[\x00- ]*\z"
_JVM_SPECIAL = r"^[\x00- ]*[+-]?(Infinity|NaN)[\x00- ]*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def readable_int(col: Column | str) -> Column:
    """Text as a 32-bit integer the way Integer.parseInt reads it, else NULL."""
    c = _c(col)
    return F.when(c.rlike(_JVM_INT), c.try_cast("int"))


def readable_double(col: Column | str) -> Column:
    """Text as a double the way Double.parseDouble reads it, else NULL."""
    c = _c(col)
    rejected = c.rlike(_SPARK_ONLY_SPECIAL) & ~c.rlike(_JVM_SPECIAL)
    return F.when(~rejected, c.try_cast("double"))


def jvm_int(col: Column | str) -> Column:
    """Parse text as a 32-bit integer the way Integer.parseInt does, else 0."""
    return F.coalesce(readable_int(col), F.lit(0)).cast("int")


def jvm_double(col: Column | str) -> Column:
    """Parse text as a double the way Double.parseDouble does, else 0.0."""
    return F.coalesce(readable_double(col), F.lit(0.0)).cast("double")
