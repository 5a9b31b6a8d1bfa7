"""Row-wise arithmetic. Every function returns null when there is no finite result."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    cos,
    lit,
    pmod,
    radians,
    regexp_extract,
    sin,
    try_divide,
    when,
)

from tabwright.functions.sql_text import as_column

# Matches a signed decimal with an optional exponent, after any leading spaces, tabs and newlines.
LEADING_NUMBER = r"\A[ \t\r\n]*([-+]?(?:[0-9]*\.)?[0-9]+(?:[eE][-+]?[0-9]+)?)"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite_or_null(try_divide(as_column(numerator), as_column(denominator)))


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even to two decimal places.

    Uses decimal division because floating point cannot distinguish exact rounding ties from near ties.
    """
    percentage = try_divide(
        as_column(count).cast("decimal(16,0)") * 100,
        as_column(total).cast("decimal(16,0)"),
    )
    return bround(percentage, 2).cast("double")


def wrap_periodic(value: Column | str, period: int = 360) -> Column:
    """Truncate toward zero and wrap into ``[0, period)``: -5.7 becomes 355."""
    return pmod(
        (finite_or_null(as_column(value).cast("double")) % period).cast("int"),
        lit(period),
    )


def polar_to_cartesian(
    degrees: Column | str, radius: Column | str
) -> tuple[Column, Column]:
    """Convert an angle in degrees and a radius to Cartesian (x, y) coordinates."""
    angle = radians(as_column(degrees))
    radius = as_column(radius)
    return radius * cos(angle), radius * sin(angle)


def extract_leading_number(text: Column | str) -> Column:
    """Extract the number at the start of a string, ignoring any later numbers."""
    return finite_or_null(
        regexp_extract(as_column(text), LEADING_NUMBER, 1).try_cast("double")
    )
