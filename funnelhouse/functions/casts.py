"""Strict casts from strings. Each takes a column name and returns null for invalid input.

Spark's built-in casts are too permissive here: they accept a bare year, or a time of day that
defaults to today's date. Values are therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,6)"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_TIME = rf"^\s*{_DATE}(?:[T ]\d\d:\d\d:\d\d(?:[.,]\d+)?{_OFFSET})?\s*\z"
_TIME_WITHOUT_SECONDS = rf"^\s*({_DATE}[T ]\d\d:\d\d)({_OFFSET})\s*\z"
_COMPACT_TIME = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?" + rf"{_OFFSET})\z"
_AMOUNT = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER = r"^\s*[+-]?\d+\s*\z"

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_STRINGS = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


def parse_timestamp(text: str) -> Column:
    """Parse an ISO-8601 timestamp, truncated to microseconds. Assume UTC if it has no offset."""
    return F.expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE r'{_TIME}' THEN replace({text}, ',', '.')
            WHEN {text} RLIKE r'{_TIME_WITHOUT_SECONDS}'
                THEN regexp_replace({text}, r'{_TIME_WITHOUT_SECONDS}', '$1:00$2')
            WHEN {text} RLIKE r'{_COMPACT_TIME}'
                THEN regexp_replace({text}, r'{_COMPACT_TIME}', '$1-$2-$3T$4:$5:$6')
        END AS timestamp)""")


def parse_amount(text: str) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to six places."""
    # For extreme exponents, Spark's cast would compute a huge power of ten, or reject the value
    # even if the mantissa is zero.
    exponent = f"try_cast(regexp_extract({text}, '[eE](.*)') AS double)"
    return F.expr(f"""
        try_cast(CASE
            WHEN {text} NOT RLIKE r'{_AMOUNT}' THEN NULL
            WHEN {text} NOT ILIKE '%e%' THEN {text}
            WHEN {text} RLIKE '^[^1-9]*[eE]' OR {exponent} < -length({text}) - 7 THEN '0'
            WHEN {exponent} < length({text}) + 38 THEN {text}
        END AS {MONEY_TYPE})""")


def parse_integer(text: str) -> Column:
    """Parse a 32-bit integer."""
    return F.expr(f"try_cast(if({text} RLIKE r'{_INTEGER}', {text}, NULL) AS int)")


def parse_boolean(text: str) -> Column:
    """Parse any accepted boolean string, ignoring case and surrounding whitespace."""
    return F.expr(rf"""CASE
        WHEN {text} RLIKE r'(?i)^\s*({"|".join(TRUE_STRINGS)})\s*\z' THEN true
        WHEN {text} RLIKE r'(?i)^\s*({"|".join(FALSE_STRINGS)})\s*\z' THEN false
    END""")


def blank_to_null(text: str) -> Column:
    """Convert empty strings to null, without trimming."""
    return F.expr(f"nullif({text}, '')")
