"""Data-quality operators: constraint counts, reconciliation, orphans, history checks.

Each returns a small DataFrame of counts computed with aggregates over the audited
tables (``count_if`` style sums, anti joins for references), so audits scale with
the tables and only the counts leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: list[str], nullable: bool = False) -> DataFrame:
    """Rows whose key is shared with another row (NULL equal to NULL) or, unless ``nullable``, has a NULL column."""
    any_null = F.lit(False) if nullable else reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(any_null | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return groups.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``."""
    if not columns:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("violations"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.agg(F.count_if(any_null).alias("violations"))


def history_violations(df: DataFrame, natural_key: list[str]) -> dict[str, DataFrame]:
    """Type-2 rules: rows neither current nor ended, keys with two current rows,
    and rows repeating a (natural key, version)."""
    open_end = df.agg(F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("violations"))
    one_current = (df.where(F.col("is_current")).groupBy(*natural_key).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.count_if(F.col("_n") > 1).alias("violations")))
    version = (df.groupBy(*natural_key, "version").agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)), F.lit(0))
                    .cast("bigint").alias("violations")))
    return {"open_end": open_end, "one_current": one_current, "version": version}


def check_constraints(tables: dict[str, DataFrame], rules: dict[str, dict]) -> DataFrame:
    """One row per (table, rule) with its violation count.

    ``rules[name]`` holds ``key`` (list), ``not_null`` (list) and optionally
    ``history`` (natural key list) for type-2 tables and ``nullable_key`` (true if
    columns of the key may be NULL).
    """
    parts = []
    for name, spec in rules.items():
        df = tables[name]
        found = {"key": key_violations(df, spec["key"], spec.get("nullable_key", False)),
                 "not_null": not_null_violations(df, spec["not_null"])}
        if spec.get("history"):
            found.update(history_violations(df, spec["history"]))
        for rule, counts in found.items():
            parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                       F.col("violations").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def text_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Per text column its limit, the greatest length found and the rows above the limit, all from one scan.

    Lengths are characters as stored, blanks included. NULLs pass; a column without values
    has no greatest length.
    """
    found = df.agg(*[F.struct(F.lit(name).alias("column_name"), F.lit(limit).alias("max_length"), F.max(F.length(name)).alias("longest"),
                              F.count_if(F.length(name) > limit).alias("too_long")).alias(name) for name, limit in limits.items()])
    return found.select(F.inline(F.array(*limits)))


def find_orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """NULL keys and non-NULL keys that match no dimension row, for one foreign key."""
    nulls = fact.agg(F.count_if(F.col(fact_key).isNull()).alias("null_keys"))
    targets = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    dangling = (fact.where(F.col(fact_key).isNotNull()).select(fact_key)
                .join(targets, fact_key, "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("dangling_keys")))
    return nulls.crossJoin(dangling).select(F.lit(label).alias("fk"), "null_keys", "dangling_keys")


def audit_scd2(dim: DataFrame, label: str) -> DataFrame:
    """Per source: keys, keys with exactly one / no current row, and end-date checks."""
    per_key = dim.groupBy("source", "source_key").agg(
        F.sum(F.col("is_current").cast("int")).alias("_cur"),
        F.count_if(F.col("is_current") & F.col("valid_to").isNotNull()).alias("_cwe"),
        F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("_cne"),
        F.count_if(~F.col("is_current")).alias("_hist"))
    return per_key.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("_cur") == 1).alias("one_current"),
        F.count_if(F.col("_cur") == 0).alias("no_current"),
        F.sum("_cwe").cast("bigint").alias("current_with_end"),
        F.sum("_cne").cast("bigint").alias("closed_without_end"),
        F.sum("_hist").cast("bigint").alias("historical"),
    ).select(F.lit(label).alias("dimension"), "*")


def audit_conformance(a: DataFrame, b: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Members shared by two tables, and how many differ on any compared column."""
    cols = [c for c in columns if c != key]
    left = a.select(key, *[F.col(c).alias(f"a_{c}") for c in cols])
    right = b.select(key, *[F.col(c).alias(f"b_{c}") for c in cols])
    differs = reduce(lambda x, y: x | y, [~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in cols],
                     F.lit(False))
    return left.join(right, key, "inner").agg(
        F.count(F.lit(1)).cast("bigint").alias("shared"), F.count_if(differs).alias("differing"))


def find_unused_members(dim: DataFrame, fact: DataFrame, dim_key: str, fact_keys: list[str]) -> DataFrame:
    """Members of ``dim`` whose key no fact row uses in any role."""
    used = (fact.select(F.explode(F.array(*[F.col(k) for k in fact_keys])).alias(dim_key))
            .where(F.col(dim_key).isNotNull()).distinct())
    members = dim.agg(F.count(F.lit(1)).cast("bigint").alias("members"))
    unused = dim.select(dim_key).join(used, dim_key, "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("unused"))
    return members.crossJoin(unused)


def reconcile_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Row counts side by side: (check, source_rows, target_rows, difference) per pair."""
    parts = []
    for check, src, tgt in pairs:
        s = src.agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
        t = tgt.agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
        parts.append(s.crossJoin(t).select(F.lit(check).alias("check"), "source_rows", "target_rows"))
    return reduce(DataFrame.unionByName, parts).withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def audit_measures(sales: DataFrame) -> DataFrame:
    """Measure identities of a sales fact and informational counts, in one aggregate."""
    expected_gross = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2)
    return sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("gross") != expected_gross).alias("gross_errors"),
        F.count_if(F.col("net") != F.col("gross") - F.col("discount")).alias("net_errors"),
        F.count_if((F.col("gross") < 0) | (F.col("net") < 0)).alias("negative_amounts"),
        F.count_if((F.col("source") == "LOCAL") & F.col("location_key").isNull()).alias("local_without_location"),
        F.count_if((F.col("source") == "EXPORT") & F.col("location_key").isNull()).alias("export_without_location"),
        F.count_if((F.col("source") == "EXPORT") & F.col("second_date").isNull()).alias("export_unshipped"))


def audit_currency(sales: DataFrame) -> DataFrame:
    """Per source and currency: lines, lines without rate, rate range (4 places), net total."""
    return sales.groupBy("source", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("fx_rate").isNull()).alias("lines_without_rate"),
        F.round(F.min("fx_rate"), 4).cast("decimal(12,4)").alias("min_rate"),
        F.round(F.max("fx_rate"), 4).cast("decimal(12,4)").alias("max_rate"),
        F.sum("net").cast("decimal(24,2)").alias("net_total"))


def audit_enrichment(locations: DataFrame, scope: Column, kind: Column, cols: list[str]) -> DataFrame:
    """Among rows in ``scope``, per ``kind``: rows and how many have each of ``cols``."""
    return locations.where(scope).groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("locations"),
        *[F.count(c).cast("bigint").alias(f"with_{c}") for c in cols])


def audit_sensitive_columns(spark, tables: dict[str, DataFrame], denied: list[str]) -> DataFrame:
    """Per named table, how many denied column names its schema holds (exact names)."""
    rows = [(name, sum(1 for c in df.columns if c in denied)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "mart string, denied_present int")


def audit_versions(tables: dict[str, DataFrame]) -> DataFrame:
    """Per named type-2 table: member rows and historical (non-current) rows."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("members"),
               F.count_if(~F.col("is_current")).alias("historical")) for name, df in tables.items()])


def profile_repeats(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (nested values included, NULL equal to NULL), repeats, and
    first-column values carried by two or more distinct rows."""
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    shared = (groups.groupBy(first).agg(F.count(F.lit(1)).alias("_k"))
              .agg(F.count_if(F.col("_k") > 1).alias("shared_keys")))
    return totals.crossJoin(shared).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "shared_keys")
