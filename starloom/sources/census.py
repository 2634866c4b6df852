"""Census payloads: city lists and population series as landed JSON.

City lists arrive per state as a JSON array of cities with a nested state code;
population documents arrive per city with a year-to-population map. Both are parsed
with ``from_json`` under declared schemas and joined by city id, so the work is
distributed by city like any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CITY_LIST_SCHEMA = ("array<struct<id:bigint,nome:string,"
                    "microrregiao:struct<mesorregiao:struct<UF:struct<sigla:string>>>>>")
POPULATION_SCHEMA = "array<struct<resultados:array<struct<series:array<struct<serie:map<string,string>>>>>>>"


def flatten_municipalities(city_lists: DataFrame, population_docs: DataFrame,
                           wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten the payloads for the wanted (city_name, state_code) pairs.

    ``city_lists`` has a ``payload`` JSON column (one list per row);
    ``population_docs`` has ``city_id`` and ``payload``. Returns (found, missing):
    found cities with census code, population and reference year from the first map
    entry (NULL when the series is empty), and wanted cities absent from the lists.
    """
    cities = (city_lists.select(F.explode(F.from_json("payload", CITY_LIST_SCHEMA)).alias("c"))
              .select(F.col("c.id").alias("city_id"), F.col("c.nome").alias("city_name"),
                      F.col("c.microrregiao.mesorregiao.UF.sigla").alias("state_code")))
    want = wanted.select("city_name", "state_code").distinct()
    matched = cities.join(want, ["city_name", "state_code"], "inner")
    first = F.try_element_at(F.map_entries(F.col("serie")), F.lit(1))
    pops = (population_docs.select("city_id", F.from_json("payload", POPULATION_SCHEMA).alias("p"))
            .select("city_id", F.col("p")[0]["resultados"][0]["series"][0]["serie"].alias("serie"))
            .select("city_id", first.alias("e")))
    found = matched.join(pops, "city_id", "left").select(
        "city_name", "state_code", F.col("city_id").cast("string").alias("census_code"),
        F.col("e.value").cast("int").alias("population"), F.col("e.key").cast("smallint").alias("ref_year"))
    missing = want.join(cities.select("city_name", "state_code"), ["city_name", "state_code"], "left_anti")
    return found, missing


def census_from_payloads(city_lists: DataFrame, population_docs: DataFrame, wanted: DataFrame,
                         report_dir: str) -> DataFrame:
    """Flatten the payloads and write the wanted cities absent from them to ``report_dir``.

    Returns the found cities; the error report lists each missing (city_name,
    state_code) so the feed can be corrected.
    """
    found, missing = flatten_municipalities(city_lists, population_docs, wanted)
    missing.write.mode("overwrite").parquet(f"{report_dir}/missing_cities")
    return found
