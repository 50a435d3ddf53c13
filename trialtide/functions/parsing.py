"""Strict parsers for exported text fields. Input is not trimmed, and invalid values become null.

A plain cast is too permissive: it accepts "yes" as a boolean, "2024" as a timestamp and "NaN" as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"-?\d+(\.0)?"
_NUMBER_PATTERN = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
_FRACTIONAL_SECONDS_PATTERN = r"(\.\d{1,6})?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer with an optional ".0" suffix. Avoids casting via float, so long IDs keep full precision."""
    digits = F.substring_index(text, ".", 1)
    return F.when(is_full_match(text, _INTEGER_PATTERN), digits.try_cast(sql_type))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent."""
    return F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings "True" and "False"."""
    return F.when(text == "True", True).when(text == "False", False)


def parse_time(text: Column, coerce: bool = True, fractions: bool = False) -> Column:
    """Parse "YYYY-MM-DD hh:mm:ss", or a date alone as midnight; `fractions` allows fractional seconds.

    Invalid values become null, or fail the job if `coerce` is false.
    """
    parsed = F.when(
        is_full_match(
            text, _TIMESTAMP_PATTERN + _FRACTIONAL_SECONDS_PATTERN * fractions
        ),
        text.try_cast("timestamp_ntz"),
    )
    if coerce:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a valid time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


# The parser for each SQL type that a spec may declare.
PARSERS = {
    "bigint": parse_integer,
    "int": lambda text: parse_integer(text, "int"),
    "double": parse_double,
    "boolean": parse_boolean,
    "timestamp_ntz": parse_time,
    "string": lambda text: text,
}
