"""Expressions that parse numbers, timestamps and CSV fields. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_CSV_FIELD_PATTERN = r',("[^"]*+"(?=,|\z)|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'\A"([^"]*+)"\z'


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double. Unlike a cast, rejects 'NaN', 'Infinity', '1d' and hexadecimal."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in day/month/year format."""
    day, month, year = (F.split(text, "/")[index] for index in range(3))
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_timestamp(date: Column, text: Column) -> Column:
    """Combine a date and an HH:mm:ss time string into a ``timestamp_ntz``."""
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.concat(date.cast("string"), F.lit(" "), text).try_cast("timestamp_ntz"),
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields. A fully quoted field may contain commas, and its quotes are stripped."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
