"""Lenient value conversions that return null for invalid input instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats. Spark's casts are more permissive and also accept "1d" or "NaN".
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DAY_FIRST_TIMESTAMP_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d:\d\d)\z"


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quote_identifier(name))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(number) < math.inf, number)


def finite_or_null_sql(number: str) -> str:
    """Return ``finite_or_null`` as SQL, so one call can build an expression over a wide table."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; return null for any other string."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse a string like ``2024-01-05 09:30:00`` as ``timestamp_ntz``; otherwise return null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_first_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse strings like ``1/2/2024`` (1 February) and ``0:05:00`` as one ``timestamp_ntz``."""
    text = F.concat(date_text, F.lit(" "), time_text)
    year_first = F.regexp_replace(text, DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return F.when(
        text.rlike(DAY_FIRST_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")
