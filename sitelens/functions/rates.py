"""Exactly rounded rates.

Rounding a floating-point quotient can land on the wrong side of a tie
(57/800 is 0.07125 exactly, but the nearest double lies just below it). The
rates here are computed on whole numbers instead:

    ratio(n, d, s) = floor((2 * |n| * 10^s + d) / (2 * d)) / 10^s

which is n / d rounded half away from zero to s places, for d > 0. Measures
that are stored as doubles (seconds, rounded positions) are turned back into
whole milliseconds or hundredths before summing, so sums are exact and do not
depend on the order of rows. Long arithmetic raises under ANSI mode instead of
wrapping if a numerator ever exceeds about 4.6e14 at four places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(n: Column, d: Column, places: int) -> Column:
    """n / d rounded half up to `places` as a double; NULL when d is 0 or NULL."""
    scale = 10**places
    n = n.cast("long")
    d = F.nullif(d.cast("long"), F.lit(0))
    num = F.abs(n) * (2 * scale) + d
    den = d * 2
    whole = F.call_function("div", num, den)
    signed = F.when(n < 0, -whole).otherwise(whole)
    return signed / F.lit(scale)


def rate_or(n: Column, d: Column, places: int, fallback) -> Column:
    """`ratio` when d > 0, else `fallback` (a value or NULL)."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback).cast("double")
    return F.when(F.coalesce(d, F.lit(0)) > 0, ratio(n, d, places)).otherwise(fb)


def to_millis(seconds: Column) -> Column:
    """Whole milliseconds of a seconds value that came from ms / 1000."""
    return F.round(seconds * 1000).cast("long")


def to_hundredths(value: Column) -> Column:
    """Whole hundredths of a value already rounded to two places."""
    return F.round(value * 100).cast("long")


def plain_ratio(n: Column, d: Column) -> Column:
    """Unrounded n / d as a double; NULL when d is 0 or NULL."""
    return n.cast("double") / F.nullif(d.cast("double"), F.lit(0.0))
