"""Exact half-up rounding to one decimal.

Speeds, delay rates and their means are reported to one decimal, rounded
half up. Floating-point means can land a hair below a .x5 tie and round the
wrong way, so means of values that already carry one decimal are computed
on integer tenths: mean = (2 * sum + n) div (2 * n) tenths, which is the
exact half-up rounding of sum / n for non-negative sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(x: Column) -> Column:
    """A value with one decimal as a whole number of tenths."""
    return F.round(x * 10).cast("long")


def mean_of_tenths(tenths_sum: Column, n: Column) -> Column:
    """Half-up mean to one decimal from a sum of tenths and a count; NULL if n = 0."""
    rounded = F.floor((tenths_sum * 2 + n) / (n * 2))
    return F.when(n > 0, rounded / F.lit(10.0))


def half_up_ratio_tenths(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """scale * numerator / denominator rounded half up to one decimal, exactly.

    For non-negative whole numbers, as for a delay percentage from counts.
    """
    num = numerator.cast("long") * (scale * 10 * 2) + denominator
    return F.when(denominator > 0, F.floor(num / (denominator * 2)) / F.lit(10.0))
