"""Percent shares and labels."""

from pyspark.sql import Column, functions as F

VERIFIED = "VERIFIED ACCOUNT"
NON_VERIFIED = "NON-VERIFIED ACCOUNT"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_pct(part, whole) -> Column:
    """100 * part / whole to one decimal, exact halves away from zero.

    Computed in integer arithmetic as floor((2000 * part + whole) / (2 * whole)) / 10,
    so no binary rounding error can move a half; both inputs are non-negative
    counts. The floor is taken by removing the remainder first, which leaves an
    exact integer quotient. A share of nothing is 0.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    numerator, denominator = part * 2000 + whole, F.greatest(whole, F.lit(1)) * 2
    tenths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return tenths / F.lit(10.0)


def verification_label(flag) -> Column:
    """``VERIFIED ACCOUNT`` for true, ``NON-VERIFIED ACCOUNT`` for false, null for null."""
    flag = _col(flag)
    return F.when(flag, F.lit(VERIFIED)).when(~flag, F.lit(NON_VERIFIED))
