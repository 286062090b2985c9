"""Strict CSV parsing.

Spark's CSV parser repairs stray quotes, and its casts accept padded or partial values. An audit
trail has to reject such lines instead, so these expressions return null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

# An RFC 4180 field and record. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"

# The accepted format for each data type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_STRICT_TYPE_PATTERNS = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN
    + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
}
# Also accept spreadsheet and DataFrame library output: date-only timestamps, exponents and NaN.
_LENIENT_TYPE_PATTERNS = {
    DateType(): _DATE_PATTERN + "([ T]00:00:00)?",
    TimestampNTZType(): _DATE_PATTERN
    + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?",
    DoubleType(): r"(?i:[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity)|nan)",
}
# Lines that close or open a multiline quoted field.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CLOSING_LINE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,(?>{_FIELD_PATTERN}))*+\r?\z'
_OPENING_LINE_PATTERN = rf'\A(?:(?>{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}\z'


def strip_bom(line: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, preserving quotes. Return null if it is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def has_stray_quotes(line: Column) -> Column:
    """Return whether a line contains a quote that is not part of a complete quoted field."""
    return line.contains('"') & ~line.rlike(_RECORD_PATTERN)


def has_unbalanced_quotes(line: Column) -> Column:
    """Return whether a line contains an odd number of quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def can_start_multiline_record(line: Column) -> Column:
    """Return whether a line can start a record with a line break inside a quoted field."""
    return line.rlike(_OPENING_LINE_PATTERN)


def can_end_multiline_record(line: Column) -> Column:
    """Return whether a line can end a record with a line break inside a quoted field."""
    return line.rlike(_CLOSING_LINE_PATTERN)


def format_plain_decimal(value: Column) -> Column:
    """Format a double at full precision without scientific notation."""
    text = value.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    point_pos = F.substring_index(text, "E", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
    large_text = F.concat(
        F.left(padded, point_pos), F.lit("."), F.substr(padded, point_pos + 1)
    )
    small_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(sign, F.when(point_pos > 0, large_text).otherwise(small_text))
    return F.when(text.contains("E"), expanded).otherwise(text)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_record``."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_value(text: Column, data_type: DataType, strict: bool = True) -> Column:
    """Parse text as ``data_type``. Return null for malformed text or an invalid date or time."""
    if data_type == StringType():
        return text
    pattern = (_STRICT_TYPE_PATTERNS if strict else _LENIENT_TYPE_PATTERNS)[data_type]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
