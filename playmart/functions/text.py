"""Expressions that parse raw strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"[+-]?[0-9]+"

# The accepted format for each type. A plain cast would also accept '1999-07' as a date.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse the string as the given type, returning null if it is invalid."""
    if type_name == "string":
        return text
    return F.when(
        is_full_match(text, _PATTERNS_BY_TYPE[type_name]), text.try_cast(type_name)
    )


def parse_release_date(text: Column) -> Column:
    """Parse a full date, or a bare year as 1 January of that year. Anything else is null."""
    normalized = F.when(
        is_full_match(text, _YEAR_PATTERN), F.concat(text, F.lit("-01-01"))
    ).otherwise(text)
    return parse_as(normalized, "date")


def is_invalid_date(text: Column) -> Column:
    """Check for a string in year or date format that is not valid, such as 0000 or 2023-02-30."""
    return is_full_match(text, "[0-9]{4}(-[0-9]{2}-[0-9]{2})?") & F.isnull(
        parse_release_date(text)
    )


def split_comma_separated(text: Column) -> Column:
    """Split a comma-separated string, trimming ASCII spaces and dropping empty items."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda item: F.trim(item)), ""
    )
