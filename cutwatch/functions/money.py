"""Money and quantity expressions.

All money stays decimal: a line value is ``qty * unit_price`` (exact
``decimal(29,9)``), sums are exact, and rounding to cents happens only where
the report rounds (half away from zero, which is what ``round`` does on
decimals; ``bround`` is half to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutwatch.sources.schemas import MONEY


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """Unrounded value of a cut line; NULL when the price is NULL."""
    return _c(qty) * _c(price)


def round_money(c: str | Column, dtype=MONEY) -> Column:
    """Round to cents, half away from zero, and cast to ``dtype``."""
    return F.round(_c(c), 2).cast(dtype)


def sum_money(c: str | Column, dtype=MONEY) -> Column:
    """Aggregate: sum (NULLs add nothing), 0 when nothing is summed, rounded to cents."""
    return round_money(F.coalesce(F.sum(_c(c)), F.lit(0)), dtype)


def number(c: str | Column) -> Column:
    """The value of text that is a number with a decimal point, blanks around it ignored; NULL for other text."""
    text = F.trim(_c(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), text).try_cast("decimal(38,6)")


def money_text(c: str | Column) -> Column:
    """Brazilian money text: ``R$ 1.234,56``, ``R$ -1.234,56``; NULL and what is no number give ``R$ 0,00``.

    The value is rounded half away from zero first, because ``format_number``
    itself rounds half to even.
    """
    v = F.coalesce(F.round(number(c), 2), F.lit(0).cast("decimal(38,2)"))
    return F.concat(F.lit("R$ "), F.translate(F.format_number(v, 2), ",.", ".,"))


def whole_units(c: str | Column) -> Column:
    """Whole number with halves to the even neighbour (2.5 -> 2); NULL gives 0."""
    return F.coalesce(F.bround(_c(c), 0), F.lit(0)).cast("long")
