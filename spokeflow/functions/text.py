"""Trimming and empty-value checks for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(cell: Column | str) -> Column:
    """Strip leading and trailing whitespace; null becomes the empty string.

    Trimming by a character set is slow, so values that begin and end in visible ASCII skip it.
    """
    cell = F.col(cell) if isinstance(cell, str) else cell
    last_byte = F.substring(cell.cast("binary"), -1, 1)
    is_trimmed = cell.between("!", "~") & last_byte.between(b"!", b"~")
    return F.coalesce(
        F.when(is_trimmed, cell), F.btrim(cell, F.lit(WHITE_SPACE)), F.lit("")
    )


def non_empty(first_column: str, *other_columns: str) -> Column:
    """Check that none of the named columns is null or ''. Whitespace-only values pass."""
    condition = F.col(first_column) != ""
    for name in other_columns:
        condition &= F.col(name) != ""
    return condition
