"""Pair counts of large baskets, state names of destinations, and keys with NULLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.quality import key_violations
from starloom.plans import load


def test_brazilian_destinations_carry_the_name_of_their_state(spark, sf001):
    states = spark.read.parquet(f"{sf001}/districts.parquet").select("state_code", F.col("state_name").alias("known")).distinct()
    places = load.dim_location(spark, sf001).where("country = 'Brasil'").join(states, "state_code")
    assert places.where("district_id IS NULL AND city_id IS NULL").count() > 0
    assert places.where("state_name IS NULL OR state_name <> known").count() == 0


def test_a_key_with_one_null_column_is_a_violation(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, None), (2, "b"), (2, "b")], "x int, y string")
    count = lambda **options: key_violations(rows, ["x", "y"], **options).first()[0]
    assert count() == 4 and count(nullable=True) == 2
