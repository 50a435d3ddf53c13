"""Encode data values as column names and decode them again."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

# Characters that Spark parses as syntax in a column name, or that would break a CSV header.
_UNSAFE_CHARS = re.compile(r"[%.`*\x00-\x1f]")


def _escape(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def _case_insensitive_key(text: str) -> str:
    """Normalise case so that names Spark resolves to the same column compare equal."""
    return text.lower().upper().replace("\N{COMBINING DOT ABOVE}", "")


def value_columns(prefix: str, values: Iterable[str]) -> dict[str, str]:
    """Map each value to a column name like `channel=Direct`.

    Unsafe characters are percent-encoded. So is a whole value that differs from an earlier one
    only in case, since Spark would take the two names for the same column.
    """
    columns, seen = {}, set()
    for value in values:
        encoded = _UNSAFE_CHARS.sub(lambda match: _escape(match.group()), value)
        if _case_insensitive_key(encoded) in seen:
            encoded = _escape(value)
        seen.add(_case_insensitive_key(encoded))
        columns[value] = f"{prefix}={encoded}"
    return columns


def feature_name(column: str) -> str:
    """Decode a column name produced by `value_columns`."""
    return unquote(column)


def columns_by_value(prefix: str, columns: Iterable[str]) -> dict[str, str]:
    """Rebuild the `value_columns` mapping from a table's column names."""
    name_prefix = f"{prefix}="
    return {
        feature_name(name[len(name_prefix) :]): name
        for name in columns
        if name.startswith(name_prefix)
    }


def quoted(column: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + column.replace("`", "``") + "`"


def display_name(column: str) -> str:
    """Format a column name as a title: `churn_prob` as "Churn Prob", `watch_day_m1` as "Watch Day -1"."""
    return re.sub(r"_m(\d+)$", r"_-\1", column).replace("_", " ").title()


def parse_day_number(column: str) -> int:
    """Parse the signed day number from a feature name: 2 for `watch_day_2`, -1 for `watch_day_m1`."""
    return int(column.rsplit("_", 1)[1].replace("m", "-"))
