"""Text trimming and number parsing. The parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches characters with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"

COUNT = r"[0-9]{1,9}"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def trim_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def filled_lines(text: Column) -> Column:
    """Split text into trimmed, non-blank lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"[^{WHITE_SPACE}](?:[^\n]*[^{WHITE_SPACE}])?"), 0
    )


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return F.regexp_substr(text, F.lit(rf"\A{COUNT}\z")).cast("int")


def parse_money(text: Column) -> Column:
    """Parse an integer with a currency symbol and thousands separators: `$10,500` becomes 10500."""
    return parse_count(F.regexp_replace(text, r"(?s)\A.|,", ""))


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed decimal with no exponent as a double."""
    return F.regexp_substr(text, F.lit(rf"\A{PLAIN_DECIMAL}\z")).cast("double")


def parse_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation as a double."""
    return F.regexp_substr(
        text, F.lit(rf"\A{PLAIN_DECIMAL}(?:[eE][+-]?[0-9]+)?\z")
    ).cast("double")


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number such as `12` or `12.0` as an int, returning null on overflow."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?[0-9]+(?=(?:\.0*)?\z)")).try_cast("int")
