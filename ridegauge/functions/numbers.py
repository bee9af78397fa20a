"""Expressions for validating and parsing numbers. NaN and infinities are treated as missing."""

from ridegauge.functions.literals import quoted
from ridegauge.schema import RANGES

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL_PATTERN = rf"(?U)\A\s*+({DECIMAL_PATTERN})\s*+\z"


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. The result is never null."""
    return f"({value} IS NOT NULL AND abs(double({value})) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Cast the value to a double, returning null if it is not finite."""
    return f"IF(abs(double({value})) < double('Infinity'), double({value}), NULL)"


def in_range(column: str, value: str | None = None) -> str:
    """Check a column, or ``value`` if given, against the column's valid range: false for NaN, null for null."""
    (low, high), value = RANGES[column], value or column
    return (
        f"({value} >= {low})"
        if high is None
        else f"({value} >= {low} AND {value} <= {high})"
    )


def in_range_or_null(column: str) -> str:
    """Return the column's value, or null if it is out of range."""
    return f"IF({in_range(column)}, {column}, NULL)"


def clip_to_unit_interval(value: str) -> str:
    """Clip the value to [0, 1], preserving nulls instead of replacing them with a bound."""
    return f"CASE WHEN {value} < 0 THEN 0D WHEN {value} > 1 THEN 1D ELSE {value} END"


def decimal_value(text: str) -> str:
    """Parse a trimmed decimal string as a double; null if invalid, infinite on overflow.

    A plain cast is too permissive: it also accepts '1d', 'NaN' and hexadecimal floats.
    """
    return f"try_cast({_extract_decimal_text(text)} AS double)"


def number(text: str) -> str:
    """Parse a trimmed decimal string as a double; null if invalid or not finite."""
    value = decimal_value(text)
    # Infinity times zero is NaN. Unlike a conditional, this form lets Spark parse the text only once.
    return f"nanvl({value} + {value} * 0, NULL)"


def parse_integer(text: str, data_type: str = "int") -> str:
    """Parse a string as an integer, accepting forms like '3.0'; null if it is fractional or overflows."""
    decimal_text = _extract_decimal_text(text)
    cast_via_decimal = (
        f"try_cast(try_cast({decimal_text} AS decimal(38, 0)) AS {data_type})"
    )
    return (
        f"coalesce(try_cast({text} AS {data_type}), "
        f"IF(try_cast({decimal_text} AS double) % 1 = 0, {cast_via_decimal}, NULL))"
    )


def _extract_decimal_text(text: str) -> str:
    return f"regexp_extract({text}, {quoted(_PADDED_DECIMAL_PATTERN)}, 1)"
