"""Column expressions for parsing a CSV line into cells.

Spark's CSV reader applies one header to all files and cannot distinguish a truncated line from one
with empty cells, so lines are split with expressions instead. A cell may be double-quoted, with
inner quotes escaped by doubling. Backslashes and quotes that do not start a cell are literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def split_raw_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes and stopping at the first unclosed quote."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def has_unclosed_quote(line: Column, cells: Column) -> Column:
    """Detect an unclosed quote by checking whether the rejoined raw cells differ from the line."""
    return line.contains('"') & (F.array_join(cells, ",") != line)


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a raw cell. Any text after the closing quote is preserved as is."""
    inner_text = F.substr(cell, F.lit(2), F.length(cell) - 2)
    unescaped_text = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~cell.startswith('"'), cell)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(F.concat(unescaped_text, F.regexp_extract(cell, _QUOTED_CELL, 2)))
    )
