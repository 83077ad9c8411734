"""Strict string parsers that return null for malformed input instead of coercing it."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, try_to_date, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from cohortsmith.functions.numeric import finite_or_null

ISO_FORMAT = "YYYY-MM-DD"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
_ISO_REPLACEMENT = "${YYYY}-${MM}-${DD}"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a string column as a date, returning null for invalid values.

    Without a format, the entire string must be a valid ``YYYY-MM-DD`` date in year 1 or later. A
    plain cast would also accept ``2024-3-4``, ``2024`` and a date followed by a time.
    """
    if date_format is not None:
        return try_to_date(text, date_format)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def date_pattern(date_format: str) -> str:
    """Build a regex from a format where ``YYYY``, ``MM`` and ``DD`` match zero-padded digits."""
    parts = re.split("(YYYY|MM|DD)", date_format)
    if sorted(parts[1::2]) != ["DD", "MM", "YYYY"]:
        raise ValueError(
            f"The date format {date_format!r} needs YYYY, MM and DD once each"
        )
    parts[::2] = map(re.escape, parts[::2])
    parts[1::2] = [f"(?<{field}>[0-9]{{{len(field)}}})" for field in parts[1::2]]
    return rf"\A{''.join(parts)}\z"


def normalize_date_string(text: Column, date_formats: Sequence[str]) -> Column:
    """Normalize a string to ``YYYY-MM-DD`` using the first format that yields a valid date.

    Unparsed values are kept for manual review, or set to null if ``parse_date`` would accept them.
    """
    if list(date_formats) == [ISO_FORMAT]:
        return text
    parsed_dates = [
        when(
            text.rlike(pattern),
            parse_date(regexp_replace(text, pattern, _ISO_REPLACEMENT)),
        )
        for pattern in map(date_pattern, date_formats)
    ]
    unparsed_text = when(parse_date(text).isNull(), text)
    return coalesce(*[date.cast("string") for date in parsed_dates], unparsed_text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as a date, long, finite double or boolean. ``StringType`` is a no-op."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_date(text)
        case LongType():
            return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
        case DoubleType():
            return when(
                text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
            )
        case BooleanType():
            return when(lower(text).isin("true", "false"), text.try_cast(data_type))
    raise ValueError(f"Text cannot be parsed as {data_type.simpleString()}")
