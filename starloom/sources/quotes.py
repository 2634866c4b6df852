"""Exchange-rate bulletins: one quote per day, then one rate for every calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import carry_forward


def daily_last_quote(quotes: DataFrame, ts_col: str = "quote_ts", order_col: str = "quote_id",
                     rate_cols: tuple[str, ...] = ("buy_rate", "sell_rate")) -> DataFrame:
    """Per quoted day, the quote last in payload order (greatest ``order_col``).

    The payload position wins over the bulletin time, because a corrected closing
    bulletin may carry an earlier time than the one it replaces.
    """
    packed = F.struct(*[F.col(c) for c in rate_cols])
    return (quotes.groupBy(F.to_date(ts_col).alias("quote_day"))
            .agg(F.max_by(packed, F.col(order_col)).alias("_q"))
            .select("quote_day", *[F.col(f"_q.{c}").cast("decimal(12,6)").alias(c) for c in rate_cols]))


def daily_rates(quotes: DataFrame) -> DataFrame:
    """One buy and sell rate for every day from the first to the last quoted day.

    Columns: rate_date, quote_day (latest quoted day on or before it), buy_rate and
    sell_rate as decimal(12,6) rounded half away from zero. Days outside the quoted
    range are absent; there is no staleness limit.
    """
    per_day = daily_last_quote(quotes)
    return carry_forward(per_day, "quote_day", ["buy_rate", "sell_rate"]).select(
        "rate_date", "quote_day", "buy_rate", "sell_rate")
