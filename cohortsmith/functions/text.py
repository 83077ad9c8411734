"""Column expressions for regex matching, label lookup and string formatting."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    create_map,
    format_string,
    lit,
    translate,
    try_element_at,
    when,
)

from cohortsmith.functions.numeric import round_half_even

_ESCAPE_CLASS_OR_DOLLAR = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL)
_MULTILINE_FLAG = re.compile(r"\(\?[a-zA-Z]*m[a-zA-Z]*[-:)]")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text. Anchor it to require a full match.

    Classes such as ``\\d`` are Unicode-aware. Outside multiline mode, ``$`` matches only at the end
    of the text. Java's default also matches before a trailing newline, accepting malformed IDs.
    """
    if not _MULTILINE_FLAG.search(pattern):
        pattern = _ESCAPE_CLASS_OR_DOLLAR.sub(
            lambda token: r"\z" if token[0] == "$" else token[0], pattern
        )
    return text.rlike(f"(?U){pattern}")


def map_code_to_label(code: Column, labels: Mapping[object, str]) -> Column:
    """Return the label for a code, or null if it is unmapped. Codes are compared as strings."""
    entries = [lit(str(item)) for pair in labels.items() for item in pair]
    return try_element_at(
        create_map(*entries).cast("map<string,string>"), code.cast("string")
    )


def normalize_key(key: Column) -> Column:
    """Fix common ID typos: trim whitespace, uppercase ASCII letters and change ``-`` to ``_``."""
    trimmed = btrim(key, lit(" \t\r\n"))
    return translate(
        trimmed, string.ascii_lowercase + "-", string.ascii_uppercase + "_"
    )


def format_one_decimal(value: Column) -> Column:
    """Format a number with one decimal place, rounding half to even and preserving nulls."""
    return when(value.isNotNull(), format_string("%.1f", round_half_even(value)))


def fill_template(template: str, *values: Column) -> Column:
    """Replace each ``{}`` placeholder with the next value. Return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), lit(suffix)]
    return concat(*parts)
