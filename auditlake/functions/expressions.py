"""Native column expressions used across operators.

Everything here builds a Catalyst expression, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (0.1125 -> 0.112).

    ``rint`` rounds half to even on the scaled value, which is what report
    rounding needs; ``F.round`` would round half up.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_rate(num: Column, den: Column, empty: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``empty`` when the denominator is 0."""
    value = num.cast("double") / den.cast("double")
    fallback = F.lit(empty).cast("double")
    return F.when(den == 0, fallback).otherwise(value)


def sigmoid(margin: Column) -> Column:
    """Logistic function of a log-odds margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def split_hash(seed: int, key: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``; a partition-independent row order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def percent_text(share: Column, digits: int = 1) -> Column:
    """A share as a percentage for people to read, such as ``37.4%``."""
    return F.format_string(f"%.{digits}f%%", share * 100)
