"""JSON serialization that matches the event producers byte for byte, and JSON type checks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII without the quote and the backslash: the characters that need no escaping.
_PLAIN = r"[ !#-\[\]-~]"

# A string literal as defined by the JSON grammar.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# JSON's two-character escapes. The forward slash is left unescaped.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def _is_plain(text: Column) -> Column:
    return text.rlike(rf"\A{_PLAIN}*+\z")


def _escape_piece(piece: Column) -> Column:
    escaped = F.when(_is_plain(piece), piece)
    for character, escape in _SHORT_ESCAPES.items():
        escaped = escaped.when(piece == character, escape)
    utf16_units = F.lower(F.hex(F.encode(piece, "UTF-16BE")))
    return escaped.otherwise(F.regexp_replace(utf16_units, "(....)", r"\\u$1"))


def ascii_escaped(text: Column) -> Column:
    """Escape the text for an ASCII-only JSON string, without adding the surrounding quotes."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s){_PLAIN}++|\P{{ASCII}}++|."), 0)
    escaped = F.array_join(F.transform(pieces, _escape_piece), "")
    return F.when(_is_plain(text), text).otherwise(escaped)


def json_object(escaped_fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from escaped strings, using ``", "`` and ``": "`` as separators."""
    parts = []
    for name, value in escaped_fields.items():
        prefix = '", ' if parts else "{"
        parts += [F.lit(f'{prefix}"{name}": "'), value]
    return F.concat(*parts, F.lit('"}'))


def is_object_of_strings(text: Column) -> Column:
    """Check for a single JSON object with only string values and only spaces as whitespace."""
    member_pattern = f" *+{_STRING} *+: *+{_STRING} *+"
    return text.rlike(rf"\A\{{{member_pattern}(?:,{member_pattern})*+\}}\z")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or 'absent' for a SQL null."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(value.isNull(), "absent")
        .when(sql_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(sql_type))
        .when(sql_type == "VOID", "null")
        .otherwise("number")
    )


def string_or_null(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_empty_variant(value: Column) -> Column:
    """Check whether a variant is absent, null, '', zero, false, [] or {}."""
    empty_literals = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")
    return value.isNull() | F.to_json(value).isin(*empty_literals)
