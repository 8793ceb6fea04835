"""Text tests and parsers for raw complaint values.

Every value arrives as text. These helpers turn the informal tests of the cleaning rules into
Column expressions that run inside Spark's generated code: no Python runs per row. Regular
expressions use Java syntax; ``\\z`` anchors at the very end so a trailing newline never passes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the checks understand it: space, tab, LF, vertical tab, form feed and CR.
NON_SPACE = r"[^ \t\n\x0B\f\r]"
# An integer: optional surrounding whitespace and one sign around ASCII digits.
INT_PATTERN = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"
# A decimal number: optional surrounding whitespace, sign, digits with optional point and
# fraction (or a point and fraction), optional exponent. No nan, inf, hex or type suffix.
NUMBER_PATTERN = (
    r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"
)
# A date as month/day/four-digit year, one or two digits for month and day.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A time of day: hour 0-23, minute 0-59, second 0-60, one or two digits each.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|60)\z"
# A midnight written as hour 24 with zero minutes and seconds.
MIDNIGHT_PATTERN = r"^24:(00?:00?)\z"
# A time that is valid once midnight is repaired: a valid time, or an hour-24 midnight.
REPAIRABLE_TIME_PATTERN = r"^(?:([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|60)|24:00?:00?)\z"


def as_text(name_or_col) -> Column:
    """The value as text, with null read as empty text."""
    c = F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col
    return F.coalesce(c, F.lit(""))


def blank(c: Column) -> Column:
    """True when the text is empty or only whitespace."""
    return ~c.rlike(NON_SPACE)


def is_int(c: Column) -> Column:
    """True when the text is an integer, whatever its size."""
    return c.rlike(INT_PATTERN)


def is_number(c: Column) -> Column:
    """True when the text is a plain decimal number."""
    return c.rlike(NUMBER_PATTERN)


def number(c: Column) -> Column:
    """The text as a double, or null when it is not a plain decimal number."""
    return F.when(is_number(c), c.try_cast("double"))


def is_date_text(c: Column) -> Column:
    """True when the text has the month/day/year shape and its year is not 0000."""
    return c.rlike(DATE_PATTERN) & ~c.endswith("/0000")


def parse_date(c: Column) -> Column:
    """The text as a date, or null when it is not a real month/day/year calendar date."""
    return F.when(is_date_text(c), F.try_to_date(c, "M/d/yyyy"))


def is_time(c: Column) -> Column:
    """True when the whole text is a valid time of day."""
    return c.rlike(TIME_PATTERN)


def is_repairable_time(c: Column) -> Column:
    """True when the text is a valid time after midnight repair (without doing the repair)."""
    return c.rlike(REPAIRABLE_TIME_PATTERN)


def repair_midnight(c: Column) -> Column:
    """Rewrite an hour-24 midnight ('24:00:00', '24:0:0') to hour 00; other text is unchanged."""
    return F.regexp_replace(c, MIDNIGHT_PATTERN, "00:$1")


def hour_of(c: Column) -> Column:
    """The integer before the first colon of a time, or null."""
    return F.split_part(c, F.lit(":"), F.lit(1)).try_cast("int")
