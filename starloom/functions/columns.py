"""Column expressions shared by the loads: keys, masking, banding, money and text.

All but the two text helpers are built-in Spark expressions and stay inside
whole-stage code generation. Unicode normalisation has no Spark built-in, so
``clean_name`` and ``fold_text`` are Arrow-batched pandas UDFs; they are applied to
dimension attributes (names, city spellings), never to fact-sized columns.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Prefix of a masked personal or company tax id; only the last two characters survive.
MASK_PREFIX = "***.***.***-"

# Income bands for people: (upper bound inclusive, label), then the label above the last bound.
INCOME_NOT_INFORMED = "Não informado"
INCOME_BANDS = [(3000, "Até R$ 3 mil"), (7500, "R$ 3 a 7,5 mil"), (15000, "R$ 7,5 a 15 mil")]
INCOME_TOP_BAND = "Acima de R$ 15 mil"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """Integer ``YYYYMMDD`` key of a date; NULL stays NULL."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def mask_identifier(col: Column | str, keep: int = 2, prefix: str = MASK_PREFIX) -> Column:
    """Constant prefix plus the last ``keep`` characters; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.right(c, F.lit(keep))))


def band_values(col: Column | str, bands=INCOME_BANDS, top: str = INCOME_TOP_BAND,
                missing: str = INCOME_NOT_INFORMED, exempt: Column | None = None) -> Column:
    """First matching band: exempt rows give NULL, NULL or <= 0 gives ``missing``."""
    c = _c(col)
    expr = F.when(c.isNull() | (c <= 0), F.lit(missing))
    for bound, label in bands:
        expr = expr.when(c <= bound, F.lit(label))
    expr = expr.otherwise(F.lit(top))
    if exempt is not None:
        expr = F.when(exempt, F.lit(None).cast("string")).otherwise(expr)
    return expr


def float_to_decimal(col: Column | str, scale: int = 2, precision: int = 12) -> Column:
    """Exact decimal of a float money value, rounded half away from zero.

    The float is first read to 6 significant digits, the precision a 4-byte float
    actually carries, so 123.79f (123.790000916...) becomes 123.79 and not 123.790001.
    """
    c = _c(col)
    six_digits = F.when(c.isNotNull(), F.format_string("%.5e", c.cast("double"))).try_cast("decimal(38,18)")
    return F.round(six_digits, scale).cast(f"decimal({precision},{scale})")


def round_money(col: Column | str, scale: int = 2, precision: int = 14) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(_c(col), scale).cast(f"decimal({precision},{scale})")


def line_measures(quantity: Column | str, unit_price: Column | str,
                  discount_pct: Column | str) -> dict[str, Column]:
    """Gross, discount and net of a line; the rounding order is part of the result.

    gross = round(quantity * unit, 2); discount = round(gross * pct, 2);
    net = gross - discount.
    """
    gross = round_money(_c(quantity).cast("decimal(10,0)") * _c(unit_price))
    discount = round_money(gross * _c(discount_pct))
    return {"gross": gross, "discount": discount,
            "net": (gross - discount).cast("decimal(14,2)")}


def lead_time_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL, negatives kept."""
    return F.datediff(_c(end), _c(start)).cast("int")


# Ship this module's UDF code to Python workers by value, so executors need not have
# the package installed to run the two text helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_strip(v):
    return unicodedata.normalize("NFC", v).strip()


def _fold(v):
    decomposed = unicodedata.normalize("NFD", v.strip())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(StringType())
def clean_name(s: pd.Series) -> pd.Series:
    """Outer white space removed and Unicode composed (NFC); case is kept."""
    return s.map(_nfc_strip, na_action="ignore")


@F.pandas_udf(StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Trimmed, accent-free, lower-case form used to match spellings of a name."""
    return s.map(_fold, na_action="ignore")


def rounded_ratio(numerator: Column, denominator: Column, places: int,
                  precision: int = 14) -> Column:
    """numerator / denominator rounded half away from zero to ``places``, exactly.

    Both inputs must be whole numbers (for money, pass amounts in cents and the
    matching ``places``). The rounding is done in integer arithmetic,
    ``(2|a|·10^p + b) div 2b``, so a tie is never decided by a truncated quotient.
    NULL when the denominator is 0 or NULL.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    scale = F.lit(10 ** places).cast("decimal(38,0)")
    den = F.abs(b) * 2
    q = (F.abs(a) * scale * 2 + F.abs(b)).cast("decimal(38,0)")
    whole = ((q - q % den) / den).cast("decimal(38,0)")
    sign = F.signum(a) * F.signum(b)
    value = (sign * whole).cast("decimal(38,0)") / scale
    return F.when(b.isNotNull() & (b != 0), value.cast(f"decimal({precision},{places})"))


def rounded_mean(total: Column, count: Column, total_scale: int, places: int,
                 precision: int = 14) -> Column:
    """Mean (total / count) rounded half away from zero to ``places`` (>= total_scale), exactly."""
    units = (total * F.lit(10 ** total_scale)).cast("decimal(38,0)")
    return rounded_ratio(units, count * F.lit(10 ** total_scale), places, precision)
