"""Column expressions for parsing raw text: comma-separated fields, fixed-width fields and numbers.

Comma-separated fields are 0-indexed and quoting is not supported. Trailing empty fields are
ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_trailing_commas(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. A blank line yields an empty array."""
    trimmed = _strip_trailing_commas(line)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",")
    )


def leading_fields(line: Column, count: int) -> Column:
    """Return the first ``count`` fields as an array, without splitting the rest of the line."""
    return F.split(F.substring_index(line, ",", count), ",")


def field_at(line: Column, position: int) -> Column:
    """Extract the field at ``position`` without splitting the line. The field must exist."""
    return F.substring_index(F.substring_index(line, ",", position + 1), ",", -1)


def has_fields(line: Column, count: int) -> Column:
    """Check whether a line has at least ``count`` fields, without splitting it."""
    prefix = F.substring_index(line, ",", count - 1)
    # Trim only when needed: it scans the whole line, and most lines have no trailing commas.
    trimmed = F.when(line.endswith(","), _strip_trailing_commas(line)).otherwise(line)
    return F.octet_length(trimmed) > F.octet_length(prefix)


def fixed_width_field(line: Column, start: int, end: int) -> Column:
    """Extract and trim characters ``start`` to ``end`` (1-based, inclusive).

    Returns null if the line is too short.
    """
    return F.when(
        F.length(line) >= end, F.trim(F.substring(line, start, end - start + 1))
    )


def to_int(text: Column) -> Column:
    """Parse a decimal number as a 32-bit float and truncate toward zero; null on failure."""
    return text.try_cast("float").try_cast("int")


def to_count(text: Column) -> Column:
    """Parse a digits-only string as a BIGINT; null for anything else."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a DOUBLE; null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def first_remark(remarks: Column) -> Column:
    """Extract the observer's first remark: the untrimmed text before the first semicolon."""
    return F.substring_index(remarks, ";", 1)
