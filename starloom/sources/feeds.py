"""The two public feeds as they are delivered: delimited text files under declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import read_delimited, write_table
from starloom.sources.schemas import RAW_SCHEMAS

#: The columns of each feed's files, in order.
FEED_SCHEMAS = {
    "census": RAW_SCHEMAS["census_cities"],
    "rates": "quote_day date, buy_rate decimal(12,6), sell_rate decimal(12,6)",
}


def load_feeds(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load the files of each feed and write them as table ``out_dir``/feed; returns all records loaded.

    ``paths`` names the files of "census" and "rates". Every record has its feed and that feed's
    columns, with those of the other feed NULL. A malformed line fails the load before its
    table is replaced.
    """
    loaded = []
    for feed, schema in FEED_SCHEMAS.items():
        table = f"{out_dir}/{feed}"
        write_table(read_delimited(spark, paths[feed], schema), table)
        loaded.append(spark.read.parquet(table).select(F.lit(feed).alias("feed"), "*"))
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True)
