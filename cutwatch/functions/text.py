"""Text columns of the reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Portuguese month names, January to December, for report labels.
MONTH_NAMES_PT = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_name(code: str | Column, name: str | Column) -> Column:
    """``'<code> - <name>'`` where a NULL part is empty text (so no data gives ``' - '``)."""
    return F.concat(
        F.coalesce(_c(code).cast("string"), F.lit("")),
        F.lit(" - "),
        F.coalesce(_c(name), F.lit("")),
    )


def date_text(c: str | Column) -> Column:
    """Day/month/year text, ``dd/MM/yyyy``."""
    return F.date_format(_c(c), "dd/MM/yyyy")


def month_label(d: str | Column) -> Column:
    """Portuguese month and year of a date, e.g. ``Março/2024``."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.concat(F.element_at(names, F.month(_c(d))), F.lit("/"), F.year(_c(d)).cast("string"))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each text; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalized_description(c: str | Column) -> Column:
    """Description with composed accents, trimmed, single-spaced and upper case."""
    composed = nfc(_c(c))
    spaced = F.regexp_replace(composed, r"(?U)\s+", " ")
    return F.upper(F.trim(spaced))


def report_title(run_ts: str | Column, is_closing: str | Column, prefix: str) -> Column:
    """Report title: ``<prefix> · Fechamento - <month>/<year>`` on a month close, else with ``dd/MM/yyyy HH:mm``."""
    t = _c(run_ts)
    closed_month = month_label(F.date_sub(F.to_date(t), 1))
    return F.when(_c(is_closing), F.concat(F.lit(f"{prefix} · Fechamento - "), closed_month)).otherwise(
        F.concat(F.lit(f"{prefix} - "), F.date_format(t, "dd/MM/yyyy HH:mm"))
    )


def export_name(run_ts: str | Column, is_closing: str | Column, prefix: str) -> Column:
    """Export name: ``<prefix> ddMMyyyy``, with ``Fechamento <month> <year>`` before the date on a close."""
    t = _c(run_ts)
    prev = F.date_sub(F.to_date(t), 1)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    month_words = F.concat(F.element_at(names, F.month(prev)), F.lit(" "), F.year(prev).cast("string"))
    stamp = F.date_format(t, "ddMMyyyy")
    return F.when(
        _c(is_closing), F.concat(F.lit(f"{prefix} Fechamento "), month_words, F.lit(" "), stamp)
    ).otherwise(F.concat(F.lit(f"{prefix} "), stamp))
