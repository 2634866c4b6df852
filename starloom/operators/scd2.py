"""Type-2 slowly changing dimensions: initial stamp, change detection, refresh.

A refresh reads snapshot n of a dimension and returns snapshot n + 1; existing keys
never change, so facts loaded earlier keep pointing at the version current when they
were loaded. Every step is a join or union over the dimension, so the work is spread
by natural key with no driver-side loop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys

OPEN_START = dt.date(1900, 1, 1)
HISTORY_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]


class AsOfNotAfterValidFrom(ValueError):
    """A refresh would close a version on or before the day it opened."""


def scd2_initial(snapshot: DataFrame, valid_from: dt.date = OPEN_START) -> DataFrame:
    """Stamp every row as version 1, open-ended and current."""
    return snapshot.withColumns({
        "version": F.lit(1).cast("int"),
        "valid_from": F.lit(valid_from).cast("date"),
        "valid_to": F.lit(None).cast("date"),
        "is_current": F.lit(True),
    })


def any_differs(tracked: list[str], left: str = "d", right: str = "s"):
    """True when any tracked column differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked])


def scd2_changes(dim: DataFrame, snapshot: DataFrame, natural_key: list[str],
                 tracked: list[str]) -> DataFrame:
    """Current dimension rows whose tracked attributes differ from the snapshot's.

    Returns the dimension row (all its columns) plus the snapshot's tracked values
    prefixed ``new_``.
    """
    cur = dim.where(F.col("is_current")).alias("d")
    snap = snapshot.alias("s")
    cond = [F.col(f"d.{k}") == F.col(f"s.{k}") for k in natural_key]
    return (cur.join(snap, cond, "inner").where(any_differs(tracked))
            .select("d.*", *[F.col(f"s.{c}").alias(f"new_{c}") for c in tracked]))


def scd2_apply(dim: DataFrame, snapshot: DataFrame, natural_key: list[str], tracked: list[str],
               as_of: dt.date, key_col: str) -> DataFrame:
    """Return the whole refreshed dimension.

    Unchanged rows are kept; each changed current row is closed at ``as_of - 1`` and
    followed by version + 1 from ``as_of`` under a new key, carrying its untracked
    attributes forward. Snapshot members absent from the dimension are added as
    version 1 from ``as_of``; members missing from the snapshot stay current. Rows
    outside the snapshot's scope (other sources) pass through untouched.
    """
    columns = dim.columns
    changed = scd2_changes(dim, snapshot, natural_key, tracked).cache()
    too_early = changed.where(F.col("valid_from") >= F.lit(as_of)).limit(1).count()
    if too_early:
        changed.unpersist()
        raise AsOfNotAfterValidFrom(f"as_of {as_of} is not after a changed row's valid_from")

    changed_keys = changed.select(key_col)
    unchanged = dim.join(changed_keys, key_col, "left_anti")
    closed = changed.select(*columns).withColumns({
        "valid_to": F.date_sub(F.lit(as_of), 1), "is_current": F.lit(False)})
    opened = changed.select(
        *[F.col(f"new_{c}").alias(c) if c in tracked else F.col(c) for c in columns if c != key_col]
    ).withColumns({"version": F.col("version") + 1, "valid_from": F.lit(as_of).cast("date"),
                   "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    known = dim.select(*natural_key).distinct()
    added = scd2_initial(snapshot.join(known, natural_key, "left_anti"), valid_from=as_of)
    fresh = opened.unionByName(added, allowMissingColumns=True)

    top = dim.agg(F.max(key_col).alias("m")).first()["m"] or 0
    fresh = assign_surrogate_keys(fresh, [*natural_key, "version"], key_col, start=top + 1)
    out = unchanged.unionByName(closed).unionByName(fresh.select(*columns))
    return out.select(*columns)


def rows_as_of(dim: DataFrame, day: dt.date) -> DataFrame:
    """The version of each member valid on ``day``."""
    d = F.lit(day).cast("date")
    return dim.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))


def version_history(dim: DataFrame, natural_key: list[str]) -> DataFrame:
    """Every version of the members that have more than one."""
    multi = dim.groupBy(*natural_key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*natural_key)
    return dim.join(multi, natural_key, "left_semi")
