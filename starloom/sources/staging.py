"""Staging: read raw tables under declared schemas and quarantine bad rows.

A row is rejected when a column its source promises to fill is NULL, or when it is an
exact repeat of another row (of n identical rows one is kept). Accepted rows feed every
later load; rejected rows go to one quarantine table tagged with table name and rule,
the row itself kept as JSON so that tables of different shapes share one schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, FractionalType, StructType

from starloom.operators.joins import in_small_tasks
from starloom.sources.schemas import NOT_NULL, raw_schema


class SchemaMismatch(ValueError):
    """A raw file does not carry the declared column names and types."""


def _comparable(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``raw_dir`` under its declared schema.

    The file's own footer schema is compared first, so a renamed or retyped column
    fails the job instead of silently reading NULLs.
    """
    path = f"{raw_dir.rstrip('/')}/{name}.parquet"
    declared = raw_schema(name)
    found = spark.read.parquet(path).schema
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(f"{name}: expected {declared.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(declared).parquet(path)


def null_violation(name: str) -> Column:
    """True when any promised column of table ``name`` is NULL."""
    cols = NOT_NULL.get(name, [])
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def group_copies(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows of one raw table with their copy count and validity.

    Identical rows are grouped once. Nearly all rows differ, so a task keeps almost
    every row it reads; large tables are therefore dealt into small tasks first, by the
    columns that Spark compares as they are (fractions and nested values are left out).
    The copies of a row are only counted, so even a very frequent one stays cheap.
    ``_valid`` is false when a promised column is NULL.
    """
    cols = df.columns
    plain = [f.name for f in df.schema if not isinstance(f.dataType, (FractionalType, StructType, ArrayType)) or isinstance(f.dataType, DecimalType)]
    return (in_small_tasks(df, *plain).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_valid", ~null_violation(name)))


def rejected_rows(groups: DataFrame, name: str) -> DataFrame:
    """Quarantine rows: every copy of an invalid row, n-1 copies of a repeated valid one."""
    cols = [c for c in groups.columns if c not in ("_copies", "_valid")]
    n = F.when(F.col("_valid"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    return (
        groups.where(~F.col("_valid") | (F.col("_copies") > 1))
        .select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_valid"), F.lit("repeat")).otherwise(F.lit("not_null")).alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"),
            F.explode(F.array_repeat(F.lit(1), n.cast("int"))).alias("_one"),
        )
        .drop("_one")
    )


def copy_counts(groups: DataFrame, name: str) -> DataFrame:
    """One row: rows read, rejected and accepted, from the grouped copies."""
    rejected = F.when(F.col("_valid"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    return (groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(rejected), F.lit(0)).cast("bigint").alias("rows_rejected"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "rows_rejected",
             (F.col("rows_read") - F.col("rows_rejected")).alias("rows_accepted")))


def ingest_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows read, rejected and accepted per raw table, without writing anything."""
    return reduce(DataFrame.unionByName,
                  [copy_counts(group_copies(df, name), name) for name, df in raw.items()])


def accepted_rows(groups: DataFrame) -> DataFrame:
    """The accepted copy of each valid distinct row."""
    cols = [c for c in groups.columns if c not in ("_copies", "_valid")]
    return groups.where(F.col("_valid")).select(*cols)


def write_staged_table(spark: SparkSession, raw_dir: str, out_dir: str, name: str) -> DataFrame:
    """Stage one raw table: a grouping pass, then the outputs derived from it.

    Writes ``<out_dir>/groups/<table>`` (distinct rows with copy counts, partitioned
    by validity) and the table's part of ``<out_dir>/quarantine`` (rejected rows with
    their rule) and ``<out_dir>/counts``. Returns the accepted rows read back from
    storage; the validity partition prunes rejected rows at the scan.
    """
    path = f"{out_dir}/groups/{name}"
    group_copies(read_raw(spark, raw_dir, name), name).write.mode("overwrite").partitionBy("_valid").parquet(path)
    groups = spark.read.parquet(path).withColumn("_valid", F.col("_valid").cast("boolean"))
    for part, rows in {"quarantine": rejected_rows(groups, name), "counts": copy_counts(groups, name)}.items():
        rows.drop("table_name").write.mode("overwrite").parquet(f"{out_dir}/{part}/table_name={name}")
    return accepted_rows(groups).select(*[F.col(f.name).cast(f.dataType) for f in raw_schema(name).fields])
