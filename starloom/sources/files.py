"""Delimited files: the census CSV reader and the report writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

#: What the reader puts for an unquoted empty field before it becomes NULL; no text field holds it.
_UNQUOTED_EMPTY = "\x00NULL\x00"


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as schema metadata; other columns are unchanged."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
                       for c in df.columns])


def write_table(df: DataFrame, path: str, comments: dict[str, str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Idempotent full refresh of a warehouse or mart table, with its column comments.

    The folder is overwritten as a whole; facts pass ``partition_by`` (their year) so
    that queries on a period read only its partitions.
    """
    out = with_comments(df, comments) if comments else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """UTF-8 delimited text with a header, columns bound by position to ``schema``.

    Quoted fields may hold separators, doubled quotes and line breaks, and come back as they
    were written. An unquoted empty field is NULL. A line with missing or surplus fields
    fails the load, as does a value that does not fit its type, such as a decimal with too many
    digits. Files are read whole, one task each, so deliver large feeds in several files.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decimals = {f.name: f.dataType for f in schema if isinstance(f.dataType, DecimalType)}
    as_text = StructType([StructField(f.name, StringType() if f.name in decimals else f.dataType) for f in schema])
    rows = (spark.read.schema(as_text).option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY).option("multiLine", True).option("mode", "FAILFAST").option("encoding", "UTF-8")
            .option("enforceSchema", True).option("columnPruning", False).csv(path))
    return rows.select(*[_exact_decimal(name, decimals[name]) if name in decimals else F.col(name) for name in schema.names])


def _exact_decimal(name: str, kind: DecimalType) -> Column:
    """The text column as a decimal; a value that would be rounded or does not fit fails the query."""
    value = F.col(name).try_cast(kind)
    exact = value == F.col(name).try_cast(DecimalType(38, 18))
    failure = F.raise_error(F.concat(F.lit(f"{name} does not fit {kind.simpleString()}: "), name)).cast(kind)
    return F.when(F.col(name).isNull() | exact, value).otherwise(failure).alias(name)


def export_csv(df: DataFrame, path: str, sep: str = ";", single_file: bool = True) -> None:
    """Write a report as ';'-separated UTF-8 text with a header, replacing earlier files.

    Aggregate reports are bounded in size and written as one file; a report with one
    row per customer passes ``single_file=False`` and is written in parallel parts,
    each with its own header.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("encoding", "UTF-8").csv(path))
