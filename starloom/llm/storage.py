"""Intermediate tables of corpus jobs, written to the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.session import checkpoint_root

#: Frees the shuffle files of a finished write at once instead of at some later garbage collection.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written since the innermost ``temporary_tables`` block began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Deletes the tables that ``stored`` writes within the block when it ends.

    The block gets a function that stores a table beyond the block: results that are read
    later go through it. They end with the enclosing block, if there is one.
    """
    written: list[str] = []
    kept = _WRITTEN.get()

    def keep(df: DataFrame) -> DataFrame:
        result = stored(df)
        path = written.pop()
        if kept is not None:
            kept.append(path)
        return result

    outer = _WRITTEN.set(written)
    try:
        yield keep
    finally:
        _WRITTEN.reset(outer)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the stored copy.

    Later stages then read files that survive a lost executor instead of computing
    their input again. The files stay until the checkpoint folder is cleared, or until
    the enclosing ``temporary_tables`` block ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/starloom-llm/{uuid.uuid4().hex}"
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
