"""Surrogate keys: dense, unique and stable across reruns.

A key is the row's position in natural-key order, offset by ``start``. The rows are
range-partitioned on the natural key, numbered inside each range with a window, and
shifted by the row counts of all lower ranges. No step gathers the table in one
task, and the result does not depend on how the input was partitioned.

The range-partitioned rows are checkpointed (written to the shared checkpoint
folder) before they are numbered and counted: range bounds come from sampling, and
two separate executions over input whose row order varies could otherwise disagree
on which range a row belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


ROWS_PER_RANGE = 1_000_000


def assign_surrogate_keys(df: DataFrame, order_cols: list[str | Column], key_col: str,
                          start: int | Column = 1, num_ranges: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start`` + 0-based rank of the row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely for the keys to be stable. Without
    ``num_ranges`` the rows are counted first and split into ranges of about
    ``ROWS_PER_RANGE`` rows, so small dimensions use one task and large ones spread.
    """
    spark = df.sparkSession
    n = num_ranges or max(1, -(-df.count() // ROWS_PER_RANGE))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)) - 1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(key_col, (base + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_range", "_pos", "_offset"))
