"""Strict type conversions from strings. Each returns null for invalid input instead of raising.

Spark's casts are too permissive on their own: they accept `NaN`, `1f`, non-ASCII digits, `yes` and `2024-3-5`. Every
cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted formats. The quantifiers are possessive, so long runs of digits match in linear time.
INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?"
BOOLEAN = r"(?i:true|false)"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

WIDEST_INTEGER = DecimalType(38, 0)


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of any size, ignoring surrounding spaces."""
    return _may_be_numeric(text) & _matches_pattern(text, INTEGER)


def is_number(text: Column) -> Column:
    """Like `is_integer`, but also accept a fractional part and an exponent of up to three digits."""
    return _may_be_numeric(text) & _matches_pattern(text, NUMBER)


def is_boolean(text: Column) -> Column:
    """Check whether the text is `true` or `false`, ignoring case and surrounding spaces."""
    return (F.octet_length(F.trim(text)) <= len("false")) & _matches_pattern(
        text, BOOLEAN
    )


def to_decimal(text: Column, decimal_type: DecimalType = WIDEST_INTEGER) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it is invalid or does not fit the type."""
    # The cast treats zero with a large exponent, such as 0e99, as an overflow.
    zero_fallback = F.when(
        text.rlike(r"\A *+[+-]?[0.]++[eE]"), F.lit(0).cast(decimal_type)
    )
    return F.when(
        is_number(text), F.coalesce(text.try_cast(decimal_type), zero_fallback)
    )


def to_integer(text: Column, integer_type: IntegralType) -> Column:
    """Like `to_decimal`, but for an integer type. Plain integers are cast directly, which is much cheaper."""
    rounded = to_decimal(text).try_cast(integer_type)
    return F.when(is_integer(text), text.try_cast(integer_type)).otherwise(rounded)


def to_finite(text: Column, float_type: FractionalType) -> Column:
    """Parse a floating-point number. Return null if it is invalid or overflows."""
    value = text.try_cast(float_type)
    return F.when(is_number(text) & (F.abs(value) < float("inf")), value)


def convert(text: Column, data_type: DataType) -> Column:
    """Convert text to `data_type`. Strings are returned unchanged; other types ignore surrounding spaces."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, data_type)
        case DecimalType():
            return to_decimal(text, data_type)
        case DoubleType() | FloatType():
            return to_finite(text, data_type)
        case BooleanType():
            return F.when(is_boolean(text), text.try_cast(data_type))
        case DateType():
            return parse_strict_date(F.trim(text))
        case TimestampNTZType():
            return F.when(_matches_pattern(text, TIMESTAMP), text.try_cast(data_type))
    raise ValueError(f"text cannot be loaded as {data_type.simpleString()}")


def parse_strict_date(text: Column) -> Column:
    """Parse `text` as a date. Return null unless it is a valid date in exactly the yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{DATE}\z"), text.try_cast("date"))


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def is_at_or_after(timestamp: Column, cutoff: str) -> Column:
    """Check whether a timestamp without time zone is at or after `cutoff`; false for null."""
    return timestamp.isNotNull() & (timestamp >= F.lit(cutoff).cast("timestamp_ntz"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full bigint range, unlike `/`, which casts to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def _may_be_numeric(text: Column) -> Column:
    """Pre-filter to skip the regex for most words: spaces, signs, the decimal point and digits all sort before `:`."""
    return text < ":"
