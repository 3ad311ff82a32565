"""Cut rate against the target.

The cut rate is ``cut_value * 100 / revenue`` in percent, NULL when revenue
is 0. Comparisons with the target are done exactly in decimal arithmetic, by
cross-multiplying, so a rate of 0.0300000001 % is above target and a rate of
exactly 0.03 % is on it whatever the binary rounding of the double result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_PCT = Decimal("0.03")

ABOVE, BELOW, ON = "ABOVE", "BELOW", "ON"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_pct(cut_value: str | Column, revenue: str | Column) -> Column:
    """Cut value as a percentage of revenue (double); NULL when revenue is 0 or NULL."""
    cv, rev = _c(cut_value), _c(revenue)
    return F.when(rev != 0, (cv * 100).cast("double") / rev.cast("double"))


def rate_decimal(cut_value: str | Column, revenue: str | Column) -> Column:
    """The same rate as a decimal with 12 fractional digits, for display rounding."""
    cv, rev = _c(cut_value).cast("decimal(20,2)"), _c(revenue).cast("decimal(20,2)")
    return F.try_divide(cv * 100, rev).cast("decimal(30,12)")


def _side(cut_value: Column, revenue: Column, threshold: Decimal) -> Column:
    """Sign of ``rate - threshold`` (-1, 0, 1); NULL when revenue is 0 or NULL."""
    lhs = cut_value * 100 - revenue * F.lit(threshold)
    return F.when(revenue != 0, F.signum(lhs) * F.signum(revenue))


def rate_status(cut_value: str | Column, revenue: str | Column, target: Decimal = TARGET_PCT) -> Column:
    """ABOVE / BELOW / ON comparing the exact rate with ``target``; NULL rate is ON."""
    s = _side(_c(cut_value), _c(revenue), target)
    return F.when(s > 0, F.lit(ABOVE)).when(s < 0, F.lit(BELOW)).otherwise(F.lit(ON))


def rounded_rate_status(
    cut_value: str | Column, revenue: str | Column, target: Decimal = TARGET_PCT
) -> Column:
    """Status of the rate rounded to 2 decimals (half away from zero) against ``target``.

    ``round(rate, 2) > target`` holds exactly when ``rate >= target + 0.005``
    and ``round(rate, 2) < target`` exactly when ``rate < target - 0.005``
    (for a target with at most 2 decimals), so both are exact comparisons.
    """
    cv, rev = _c(cut_value), _c(revenue)
    half = Decimal("0.005")
    up = _side(cv, rev, target + half)
    down = _side(cv, rev, target - half)
    return F.when(up >= 0, F.lit(ABOVE)).when(down < 0, F.lit(BELOW)).otherwise(F.lit(ON))


def deviation_pct(rate: str | Column, target: Decimal = TARGET_PCT) -> Column:
    """Rate minus target, in percentage points; NULL with the rate."""
    return _c(rate) - F.lit(float(target))


def percent_text(rate: str | Column) -> Column:
    """Rate rounded to 2 decimals with a comma mark and a ``%`` sign: ``0,03%``.

    A NULL rate gives a bare ``%``, as the report's number mask leaves it empty.
    """
    r = F.round(_c(rate), 2).cast("decimal(32,2)").cast("string")
    return F.concat(F.coalesce(F.translate(r, ".", ","), F.lit("")), F.lit("%"))


def deviation_text(status: str | Column, rate: str | Column, target: Decimal = TARGET_PCT) -> Column:
    """``+x% ACIMA`` above target, ``-x% ABAIXO`` below it, ``0% (NA META)`` otherwise.

    ``x`` is the absolute gap between the exact rate and the target, rounded
    to 2 decimals and written like :func:`percent_text`.
    """
    gap = F.abs(_c(rate) - F.lit(target))
    gap_text = F.translate(F.round(gap, 2).cast("decimal(32,2)").cast("string"), ".", ",")
    st = _c(status)
    return (
        F.when(st == ABOVE, F.concat(F.lit("+"), gap_text, F.lit("% ACIMA")))
        .when(st == BELOW, F.concat(F.lit("-"), gap_text, F.lit("% ABAIXO")))
        .otherwise(F.lit("0% (NA META)"))
    )
