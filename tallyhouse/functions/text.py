"""Helpers for decoding, trimming, parsing and formatting text from the source feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    decode,
    greatest,
    length,
    lit,
    lpad,
    sort_array,
    translate,
    when,
)

# CP1252 matches ISO-8859-1 except for the printable characters it defines in the range 0x80-0x9F.
_CP1252_EXTRAS = {
    chr(code): letter
    for code in range(0x80, 0xA0)
    if (letter := bytes([code]).decode("cp1252", errors="ignore"))
}


def decode_cp1252(content: Column) -> Column:
    """Decode a binary column as CP1252, a charset Spark's built-in `decode` rejects by default."""
    return translate(
        decode(content, "ISO-8859-1"),
        "".join(_CP1252_EXTRAS),
        "".join(_CP1252_EXTRAS.values()),
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex. A `$` anchor would allow a trailing line terminator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks; Spark's `trim` strips only spaces."""
    return btrim(text, lit(" \t\r\n"))


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, dropping leading zeros. Return null for any other input."""
    return when(is_full_match(text, r"\d{1,18}"), text.try_cast("bigint"))


def parse_postal_code(text: Column) -> Column:
    """Parse 1 to 9 digits as an int. Return null for any other input."""
    return when(is_full_match(text, r"\d{1,9}"), text.try_cast("int"))


def parse_quantity(text: Column) -> Column:
    """Parse an optional minus sign followed by 1 to 9 digits as an int. Return null for any other input."""
    return when(is_full_match(text, r"-?\d{1,9}"), text.try_cast("int"))


def zero_padded(code: Column, width: int = 5) -> Column:
    """Left-pad a numeric code to `width`, restoring leading zeros lost on load. Longer codes are not truncated."""
    digits = code.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), lit("0"))


def format_id_list(ids: Column) -> Column:
    """Format an array of IDs as a comma-separated string in ascending numeric order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
