"""Calendar dimension with Brazilian legal holidays and optional days off.

One row per day; Easter-based holidays are computed with integer column arithmetic
(the anonymous Gregorian algorithm), so no UDF and no per-year table are needed.
The day count is bounded by the span, so the generator runs in one small task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import date_key

# Portuguese month names, January first.
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho",
               "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]
# Portuguese weekday names, Sunday first (weekday 1 = Sunday).
WEEKDAY_NAMES = ["domingo", "segunda-feira", "terça-feira", "quarta-feira",
                 "quinta-feira", "sexta-feira", "sábado"]

# Fixed national holidays: (month, day, name, first year observed).
FIXED_HOLIDAYS = [
    (1, 1, "Confraternização Universal", None),
    (4, 21, "Tiradentes", None),
    (5, 1, "Dia do Trabalho", None),
    (9, 7, "Independência do Brasil", None),
    (10, 12, "Nossa Senhora Aparecida", None),
    (11, 2, "Finados", None),
    (11, 15, "Proclamação da República", None),
    (12, 25, "Natal", None),
    (11, 20, "Consciência Negra", 2024),
]

# Easter-relative days: (offset in days, name, legal holiday?). Later rules overwrite the name.
MOVABLE_DAYS = [
    (-2, "Sexta-feira Santa (Paixão de Cristo)", True),
    (-47, "Carnaval (ponto facultativo)", False),
    (60, "Corpus Christi (ponto facultativo)", False),
]


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` as a date column."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451)
    month = F.floor((h + ell - 7 * m + 114) / 31)
    day = (h + ell - 7 * m + 114) % 31 + 1
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date,
                  month_names=MONTH_NAMES, weekday_names=WEEKDAY_NAMES) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    y, m, d = F.year("date"), F.month("date"), F.dayofmonth("date")
    wd = F.dayofweek("date")
    return days.select(
        date_key("date").alias("date_key"),
        F.col("date"),
        y.alias("year"),
        F.when(m <= 6, 1).otherwise(2).alias("half"),
        F.quarter("date").alias("quarter"),
        m.alias("month"),
        F.element_at(F.array(*[F.lit(n) for n in month_names]), m).alias("month_name"),
        d.alias("day"),
        wd.alias("weekday"),
        F.element_at(F.array(*[F.lit(n) for n in weekday_names]), wd).alias("weekday_name"),
        wd.isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(False).alias("is_optional_day"),
        F.lit(None).cast("string").alias("holiday_name"),
    )


def fixed_holidays(calendar: DataFrame, rules=FIXED_HOLIDAYS) -> DataFrame:
    """Flag and name the fixed-date legal holidays, each from its first observed year."""
    name = None
    for month, day, label, from_year in rules:
        cond = (F.col("month") == month) & (F.col("day") == day)
        if from_year is not None:
            cond = cond & (F.col("year") >= from_year)
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    if name is None:
        return calendar
    return calendar.withColumns({
        "is_holiday": F.col("is_holiday") | name.isNotNull(),
        "holiday_name": F.coalesce(name, F.col("holiday_name")),
    })


def movable_holidays(calendar: DataFrame, rules=MOVABLE_DAYS) -> DataFrame:
    """Flag Easter-relative days: legal holidays or optional days off.

    Rules apply in order; a later rule overwrites the name, while flags accumulate.
    """
    easter = easter_sunday(F.col("year"))
    out = calendar
    for offset, label, legal in rules:
        hit = F.col("date") == F.date_add(easter, offset)
        flag = "is_holiday" if legal else "is_optional_day"
        out = out.withColumns({
            flag: F.col(flag) | hit,
            "holiday_name": F.when(hit, F.lit(label)).otherwise(F.col("holiday_name")),
        })
    return out


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date,
                   fixed=FIXED_HOLIDAYS, movable=MOVABLE_DAYS,
                   month_names=MONTH_NAMES, weekday_names=WEEKDAY_NAMES) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with holiday flags."""
    days = calendar_days(spark, start, end, month_names, weekday_names)
    return movable_holidays(fixed_holidays(days, fixed), movable)


def calendar_span(*date_columns: tuple[DataFrame, list[str]]) -> tuple[dt.date, dt.date]:
    """Whole years covering every date of the given (DataFrame, columns) pairs.

    Each pair is reduced to one min/max row by partial aggregation, so only a few
    values reach the driver.
    """
    lows, highs = [], []
    for df, cols in date_columns:
        row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                     *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
        for i in range(len(cols)):
            if row[f"lo_{i}"] is not None:
                lows.append(row[f"lo_{i}"])
                highs.append(row[f"hi_{i}"])
    if not lows:
        today = dt.date.today()
        return dt.date(today.year, 1, 1), dt.date(today.year, 12, 31)
    return dt.date(min(lows).year, 1, 1), dt.date(max(highs).year, 12, 31)
