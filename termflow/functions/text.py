"""Column expressions for text and number normalisation.

All are JVM-side expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tabs, line breaks, no-break and other
# spaces); Spark's trim() only removes the ASCII space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits, optional fraction: the accepted spelling of a period.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    Most texts begin and end with a visible ASCII character: they stay as they are, which
    is much cheaper to see than to trim.
    """
    c = F.col(c) if isinstance(c, str) else c
    bare = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(UNICODE_WHITE_SPACE)))


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as missing: map it to NULL (Spark keeps the two apart)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def decimal_text_to_long(c: Column) -> Column:
    """Parse an optionally signed decimal numeral, truncating its fraction."""
    return F.regexp_extract(c, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1).try_cast("long")  # no match gives "", which is no number
