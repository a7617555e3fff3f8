"""Numbers from text and as text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent and optional spaces on both sides.
NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_NONZERO_MANTISSA_PATTERN = r"\A[^eE]*[1-9]"


def to_number(text: Column) -> Column:
    """The finite number that `text` spells, or null for junk.

    A bare cast would accept `1d`, `NaN` and `Infinity`, and NaN would then win every maximum.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(NUMERIC_PATTERN) & (F.abs(number) < math.inf), number)


def to_whole_number(text: Column) -> Column:
    """The 64-bit integer that `text` spells (`12`, `12.0`, `1.2e1`), or null.

    The value passes through a decimal, because a double loses digits of long ids.
    """
    magnitude = F.abs(to_number(text))
    is_zero = (magnitude == 0) & ~text.rlike(_NONZERO_MANTISSA_PATTERN)
    # Even `try_cast` raises on an extreme negative exponent, so small values never reach it.
    exact = F.when(magnitude >= 1, text).try_cast("decimal(38, 19)")
    return F.when(is_zero, 0).when(exact == F.floor(exact), exact.try_cast("bigint"))


def format_plain_decimal(number: Column) -> Column:
    """A double as text that reads back exactly, never with an exponent: 1.25E7 is 12500000.0."""
    text = number.cast("string")
    digits = F.regexp_replace(text, r"-|\.?0?E.*|\.", "")
    places = F.substring_index(text, "E", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), places + 1), "0")
    large = F.overlay(padded, F.lit("."), places + 1, 0)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places), digits)
    sign = F.when(number < 0, "-").otherwise("")
    plain = F.concat(sign, F.when(places > 0, large).otherwise(small))
    return F.when(text.contains("E"), plain).otherwise(text)
