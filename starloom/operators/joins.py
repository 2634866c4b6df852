"""Join building blocks of the loads.

Only tables with a proven size bound are broadcast: the country crosswalk (a fixed
list), the census list and district geography (fixed reference data), and the daily
rate table (one row per calendar day). Everything else is left to the planner and
adaptive execution, which split skewed partitions of the fact side at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Country labels of the source systems mapped to the warehouse's Portuguese labels.
COUNTRY_CROSSWALK = [
    ("Brazil", "Brasil"), ("USA", "Estados Unidos"), ("UK", "Reino Unido"),
    ("Germany", "Alemanha"), ("France", "França"), ("Venezuela", "Venezuela"),
    ("Austria", "Áustria"), ("Sweden", "Suécia"), ("Canada", "Canadá"),
    ("Italy", "Itália"), ("Mexico", "México"), ("Spain", "Espanha"),
    ("Finland", "Finlândia"), ("Ireland", "Irlanda"), ("Belgium", "Bélgica"),
    ("Denmark", "Dinamarca"), ("Switzerland", "Suíça"), ("Argentina", "Argentina"),
    ("Portugal", "Portugal"), ("Poland", "Polônia"), ("Norway", "Noruega"),
]


# Row bounds under which reference tables are broadcast; above them a shuffle join is used.
DAY_TABLE_LIMIT = 200_000          # one row per calendar day: over five centuries
REFERENCE_TABLE_LIMIT = 1_000_000  # fixed geography and census lists

#: Rows that one task of a large load groups, joins, sorts or writes.
ROWS_PER_TASK = 500_000


def in_small_tasks(df: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Rows dealt by ``keys``, those that the next step groups or joins on, about ``rows`` to a task.

    What a task holds in memory follows its rows, and those would follow the size of the
    files. A load that the cluster's cores hold in one go is left to the planner.
    """
    tasks = -(-df.count() // rows)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and stops; a table over the bound
    is returned unchanged and joined by shuffle, so a reference table that outgrows
    its expected size degrades to a slower plan instead of exhausting memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_keys(df: DataFrame, members: DataFrame, ref_col: str, required: bool) -> DataFrame:
    """Swap a natural reference for a surrogate key of the current members.

    ``members`` holds ``ref_col`` and the key; required lookups drop unmatched rows
    (inner join), optional ones leave the key NULL (left join). Members are unique
    per reference, so rows are never multiplied.
    """
    return df.join(members, ref_col, "inner" if required else "left")


def convert_currency(df: DataFrame, daily_rates: DataFrame, date_col: str, rate_col: str = "fx_rate",
                     required: bool = False) -> DataFrame:
    """Attach the buy rate of ``date_col``'s day as ``rate_col``.

    The rate table has one row per calendar day, so it is broadcast behind a size
    check; amounts are multiplied by the caller in decimal arithmetic.
    """
    rates = bounded_broadcast(
        daily_rates.select(F.col("rate_date").alias(date_col), F.col("buy_rate").alias(rate_col)), DAY_TABLE_LIMIT)
    return df.join(rates, date_col, "inner" if required else "left")


def attach_child_aggregate(parent: DataFrame, child: DataFrame, key: str, aggs: list[Column]) -> DataFrame:
    """Aggregate ``child`` per ``key`` and left-join it; no children gives NULL, not 0."""
    return parent.join(child.groupBy(key).agg(*aggs), key, "left")


def enrich_reference(df: DataFrame, ref: DataFrame, on: list[str], cols: list[str],
                     max_rows: int = REFERENCE_TABLE_LIMIT) -> DataFrame:
    """Left join adding ``cols`` of a reference table matched exactly on ``on``; misses stay NULL.

    ``ref`` must be unique on ``on``; it is broadcast behind a row bound.
    """
    return df.join(bounded_broadcast(ref.select(*on, *cols), max_rows), on, "left")


def normalized_join(left: DataFrame, right: DataFrame, text_keys: list[tuple[str, str]],
                    nullable_keys: list[tuple[str, str]], guard: Column | None = None,
                    max_rows: int = REFERENCE_TABLE_LIMIT) -> DataFrame:
    """Left join ignoring accents, case and outer blanks, with NULL equal to empty text.

    ``text_keys`` and ``nullable_keys`` pair a left column with a right column. Left
    rows where ``guard`` is false never match but are kept. ``right`` must be unique
    on its folded keys and small (broadcast behind ``max_rows``); its key columns are
    not repeated in the result.
    """
    from starloom.functions.columns import fold_text
    names = [f"_k{i}" for i in range(len(text_keys) + len(nullable_keys))]
    left_keys = ([fold_text(a) for a, _ in text_keys] +
                 [F.coalesce(F.col(a), F.lit("")) for a, _ in nullable_keys])
    right_keys = ([fold_text(b) for _, b in text_keys] +
                  [F.coalesce(F.col(b), F.lit("")) for _, b in nullable_keys])
    right_cols = [c for c in right.columns if c not in {b for _, b in text_keys + nullable_keys}]
    g = F.coalesce(guard, F.lit(False)) if guard is not None else F.lit(True)
    lk = left.select("*", *[F.when(g, k).alias(n) for k, n in zip(left_keys, names)])
    rk = right.select(*[k.alias(n) for k, n in zip(right_keys, names)], *right_cols)
    return lk.join(bounded_broadcast(rk, max_rows), names, "left").drop(*names)


def crosswalk_frame(spark: SparkSession, pairs=COUNTRY_CROSSWALK) -> DataFrame:
    """The crosswalk as a two-column DataFrame (source label, standard label)."""
    return spark.createDataFrame(pairs, "label string, standard string")


def standardize_labels(col: Column | str, pairs=COUNTRY_CROSSWALK) -> Column:
    """Exact, case-sensitive relabelling; unmapped labels pass through.

    A fixed list of a few dozen pairs compiles to one map literal, which is cheaper
    than a broadcast join and keeps the expression inside code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return F.coalesce(F.element_at(mapping, c), c)


def preferred_child(child: DataFrame, key: str, flag: Column, order: list[str]) -> DataFrame:
    """At most one child row per ``key``: the flagged one first in ``order``.

    A per-key ``row_number`` over a filtered child table; the parent is then
    left-joined so it is never multiplied.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (child.where(flag).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_version(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per ``key``, the row with the greatest ``order_col``; rows equal in both must be copies.

    Spark keeps only the first row of each key before the shuffle as well as after it,
    so a key with many versions collapses early.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(newest_first)).where("_rn = 1").drop("_rn")


def carry_forward(quotes: DataFrame, day_col: str, value_cols: list[str]) -> DataFrame:
    """Backward as-of fill onto a daily spine from the first to the last quoted day.

    Each quoted day covers itself and every following day up to the next quoted day,
    so the as-of join becomes an interval expansion (no inequality join). The input
    holds at most one row per calendar day, which bounds the single ordered window.
    """
    w = Window.orderBy(day_col)
    nxt = F.lead(day_col).over(w)
    spans = quotes.select("*", F.coalesce(F.date_sub(nxt, 1), F.col(day_col)).alias("_until"))
    return spans.select(
        F.explode(F.sequence(F.col(day_col), F.col("_until"))).alias("rate_date"),
        F.col(day_col).alias("quote_day"), *value_cols)


def subset_dimension(dim: DataFrame, fact: DataFrame, dim_key: str,
                     fact_keys: list[str] | None = None) -> DataFrame:
    """Dimension rows whose key some fact row uses in any of ``fact_keys`` (semi join).

    Role-playing keys are first exploded into one distinct key column, so the OR of
    several roles becomes a single hash semi join instead of a nested-loop join.
    """
    fact_keys = fact_keys or [dim_key]
    if len(fact_keys) == 1:
        used = fact.select(F.col(fact_keys[0]).alias(dim_key))
    else:
        used = fact.select(F.explode(F.array(*[F.col(k) for k in fact_keys])).alias(dim_key))
    used = used.where(F.col(dim_key).isNotNull()).distinct()
    return dim.join(used, dim_key, "left_semi")


def count_rows(frames: dict[str, DataFrame], label: str = "table_name",
               count_name: str = "rows") -> DataFrame:
    """One row per named DataFrame with its row count, computed as one union job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
             .select(F.lit(name).alias(label), count_name) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
