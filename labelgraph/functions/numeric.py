"""Numeric expressions that stay exact or safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directed-propagation weights are held as integers in units of 1e-9, so sums
# of votes do not depend on the order in which they are added.
WEIGHT_SCALE = 1_000_000_000


def safe_ratio(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``when_zero`` when the denominator is 0."""
    return F.when(den == 0, F.lit(when_zero).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def weight_to_fixed(weight: Column) -> Column:
    """``floor(weight * 1e9 + 0.5)`` as a bigint."""
    return F.floor(weight * F.lit(float(WEIGHT_SCALE)) + F.lit(0.5)).cast("bigint")


def decimal_text(value: Column) -> Column:
    """Text that reads back as the same double; whole numbers have no fraction.

    Very small and very large values are written with an exponent.
    """
    return F.regexp_replace(value.cast("double").cast("string"), r"\.0$", "")
