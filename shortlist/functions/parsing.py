"""Parse text into CSV fields, numbers, dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from shortlist.functions.numeric import finite

# Accepted formats. Spark's built-in casts also accept values such as "1d", "0x1p3" or "2025-5".
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP = rf"{_DATE} {_TIME}(?:\.[0-9]{{1,6}})?"
_ISO_DATE_OR_TIMESTAMP = rf"{_DATE}(?:[ T]{_TIME}(?:\.[0-9]++)?Z?)?"

# Null markers that common tools write for a missing number or date.
_NULL_PATTERN = r"(?i:|nan|nat|na|n/a|<na>|null|none)"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV record, keeping quotes; null unless it has ``num_fields`` well-formed fields."""
    well_formed = _full_match(
        line, f"(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD})){{{num_fields - 1}}}"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(well_formed, fields)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_csv_fields`."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def stated(text: Column) -> Column:
    """Trim the text, returning null if it is blank or ``NaN``."""
    trimmed = trim(text)
    return when(~trimmed.isin("", "NaN"), trimmed)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Strictly parse trimmed text, returning null if invalid. Decimals are parsed as doubles."""
    if isinstance(data_type, IntegralType):
        return when(_full_match(text, _INTEGER), text.try_cast(data_type))
    if isinstance(data_type, NumericType):
        return when(_full_match(text, _NUMBER), finite(text.try_cast("double")))
    if isinstance(data_type, DateType):
        return when(_full_match(text, _DATE), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return when(_full_match(text, _TIMESTAMP), text.try_cast(data_type))
    raise TypeError(f"Text cannot be parsed as {data_type.simpleString()}")


def parse_or_fail(text: Column, data_type: DataType, col_name: str) -> Column:
    """Parse a string column written by another tool, failing the job on malformed values.

    Unlike :func:`try_parse`, this also accepts common null markers, infinities, integers ending
    in ``.0`` and ISO timestamps with a ``T`` separator.
    """
    text = trim(text)
    if isinstance(data_type, IntegralType):
        digits = substring_index(text, ".", 1)
        value = when(
            _full_match(text, _INTEGER + r"(?:\.0*+)?"), digits.try_cast(data_type)
        )
    elif isinstance(data_type, NumericType):
        value = when(
            _full_match(text, _NUMBER + "|[+-]?(?i:inf|infinity)"),
            text.try_cast("double"),
        )
    else:
        value = when(
            _full_match(text, _ISO_DATE_OR_TIMESTAMP), text.try_cast(data_type)
        )
    error_msg = concat(
        lit(f"Column {col_name} holds a malformed {data_type.simpleString()}: "), text
    )
    return coalesce(
        value, when(~_full_match(text, _NULL_PATTERN), raise_error(error_msg))
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
