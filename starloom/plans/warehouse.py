"""The initial load: raw files to staging, calendar, rates, dimensions, facts and marts.

``Warehouse`` persists every table it builds under one folder and builds each table
at most once, on first use, after the tables it depends on. Dimensions are written
before the facts read them, so fact keys come from the stored dimension and not from
a recomputation. Facts are partitioned by year; lines a load drops are stored beside
the kept ones (``kept=false``) with the reason, so one pass loads and audits.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendar import calendar_span, date_dimension
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans import marts as mart_plans
from starloom.operators.scd2 import scd2_apply
from starloom.plans.dictionary import COLUMN_COMMENTS
from starloom.session import run_concurrently, run_folder, session_key
from starloom.sources.files import write_table
from starloom.sources.quotes import daily_rates
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.staging import write_staged_table

_OPEN: dict[tuple[str, int, str], "Warehouse"] = {}
_LOCK = threading.Lock()

FACT_PARTITION = {"fact_sales": ("sale_date", "sale_year"),
                  "fact_purchases": ("order_date", "order_year"),
                  "fact_deliveries": ("order_date", "order_year")}


class StagedTables(dict):
    """Accepted rows by raw table. A table is staged when it is first asked for, so a job reads only its own sources."""

    def __init__(self, stage: Callable[[str], DataFrame]):
        super().__init__()
        self._stage = stage

    def __missing__(self, name: str) -> DataFrame:
        return self._stage(name)


class Warehouse:
    """Lazily built, persisted warehouse over one folder of raw source files."""

    def __init__(self, spark: SparkSession, raw_dir: str, out_dir: str,
                 calendar: tuple[dt.date, dt.date] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.out_dir = out_dir.rstrip("/")
        self.calendar_bounds = calendar
        self._tables: dict[str, DataFrame] = {}
        self._staged = StagedTables(self._stage)
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    def _lock(self, name: str) -> threading.Lock:
        """One lock per stored table, so concurrent callers build each table once."""
        with self._locks_guard:
            return self._locks.setdefault(name, threading.Lock())

    # ------------------------------------------------------------ storage helpers
    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _save(self, name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        write_table(df, self.path(name), COLUMN_COMMENTS, [partition] if partition else None)
        return self.spark.read.parquet(self.path(name))

    # ------------------------------------------------------------ staging layer
    def staged(self, *names: str) -> StagedTables:
        """The staged raw tables; those named are staged now, side by side, and others on first use."""
        run_concurrently({n: (lambda n=n: self._staged[n]) for n in names if n not in self._staged})
        return self._staged

    def _stage(self, name: str) -> DataFrame:
        with self._lock(f"staging/{name}"):
            if name not in self._staged:
                self._staged[name] = write_staged_table(self.spark, self.raw_dir, self.path("staging"), name)
        return self._staged[name]

    def current_export_orders(self) -> DataFrame:
        return self.table("current_export_orders")

    # ------------------------------------------------------------ tables
    def table(self, name: str) -> DataFrame:
        """The stored table ``name``, building it and its inputs on first use."""
        if name not in self._tables:
            with self._lock(name):
                if name not in self._tables:
                    self._tables[name] = getattr(self, f"_build_{name}")()
        return self._tables[name]

    def build(self, *names: str) -> None:
        """Build several tables side by side (each once, even under concurrent callers)."""
        run_concurrently({n: (lambda n=n: self.table(n)) for n in names if n not in self._tables})

    def _build_current_export_orders(self) -> DataFrame:
        return self._save("current_export_orders", dims.current_export_orders(self.staged()["export_orders"]))

    def _build_date_dimension(self) -> DataFrame:
        s = self.staged()
        start, end = self.calendar_bounds or calendar_span(
            (s["store_orders"], ["sale_date", "invoice_date"]),
            (s["export_orders"], ["order_date", "shipped_date"]),
            (s["store_purchases"], ["order_date", "receipt_date"]))
        return self._save("date_dimension", date_dimension(self.spark, start, end).coalesce(1))

    def _build_daily_usd_rates(self) -> DataFrame:
        return self._save("daily_usd_rates", daily_rates(self.staged()["usd_quotes"]).coalesce(1))

    def _build_dim_salesperson(self) -> DataFrame:
        return self._save("dim_salesperson", dims.dim_salesperson(self.current_export_orders()))

    def _build_dim_carrier(self) -> DataFrame:
        return self._save("dim_carrier", dims.dim_carrier(self.current_export_orders()))

    def _build_dim_product(self) -> DataFrame:
        s = self.staged()
        return self._save("dim_product", dims.dim_product(s["store_products"], s["export_products"]))

    def _build_dim_customer(self) -> DataFrame:
        return self._save("dim_customer", dims.dim_customer(self.staged()["parties"], self.current_export_orders()))

    def _build_dim_supplier(self) -> DataFrame:
        s = self.staged()
        return self._save("dim_supplier", dims.dim_supplier(s["parties"], s["addresses"], s["districts"],
                                                            s["export_products"]))

    def _build_ship_to_spellings(self) -> DataFrame:
        return self._save("ship_to_spellings", dims.ship_to_spellings(self.current_export_orders()))

    def _build_location_members(self) -> DataFrame:
        s = self.staged()
        return self._save("location_members", dims.dim_location(
            s["districts"], s["addresses"], s["census_cities"], self.table("ship_to_spellings")))

    def _build_dim_location(self) -> DataFrame:
        return self._save("dim_location", self.table("location_members").select(*dims.LOCATION_COLUMNS))

    def _build_ship_to_keys(self) -> DataFrame:
        return self._save("ship_to_keys", dims.spelling_locations(
            self.table("ship_to_spellings"), self.table("location_members")))

    def _fact(self, name: str, annotated: DataFrame) -> DataFrame:
        date_col, part = FACT_PARTITION[name]
        out = (annotated.withColumn("kept", F.col("drop_reason").isNull())
               .withColumn(part, F.year(date_col)))
        write_table(out, self.path(f"{name}_load"), COLUMN_COMMENTS, ["kept", part])
        self._tables[f"{name}_drops"] = (
            self.spark.read.parquet(self.path(f"{name}_load"))
            .where(F.col("kept").cast("string") == "false").groupBy("drop_reason").agg(F.count(F.lit(1)).alias("lines")))
        columns = {"fact_sales": facts.SALES_COLUMNS, "fact_purchases": facts.PURCHASE_COLUMNS,
                   "fact_deliveries": facts.DELIVERY_COLUMNS}[name]
        return (self.spark.read.option("basePath", self.path(f"{name}_load"))
                .parquet(self.path(f"{name}_load") + "/kept=true").select(*columns))

    def _build_fact_sales(self) -> DataFrame:
        s = self.staged("store_orders", "store_order_lines", "addresses", "parties", "store_products", "districts", "census_cities",
                        "export_orders", "export_order_lines", "export_products", "usd_quotes")
        local = facts.local_sales_lines(facts.in_small_tasks(s["store_order_lines"], "sale_id"),
                                        s["store_orders"], s["addresses"],
                                        self.table("dim_customer"), self.table("dim_product"),
                                        self.table("dim_location"))
        export = facts.export_sales_lines(facts.in_small_tasks(s["export_order_lines"], "order_id"), self.current_export_orders(),
                                          self.table("daily_usd_rates"), self.table("dim_customer"),
                                          self.table("dim_product"), self.table("dim_salesperson"),
                                          self.table("ship_to_keys"))
        return self._fact("fact_sales", local.unionByName(export))

    def _build_fact_purchases(self) -> DataFrame:
        s = self.staged()
        return self._fact("fact_purchases", facts.purchase_lines(
            s["store_purchases"], self.table("dim_product"), self.table("dim_supplier")))

    def _build_fact_deliveries(self) -> DataFrame:
        s = self.staged()
        return self._fact("fact_deliveries", facts.delivery_orders(
            self.current_export_orders(), s["export_order_lines"], self.table("daily_usd_rates"),
            self.table("dim_customer"), self.table("dim_carrier"), self.table("ship_to_keys")))

    def drops(self, fact: str) -> DataFrame:
        """Lines a fact load dropped, counted per reason."""
        self.table(fact)
        return self._tables[f"{fact}_drops"]

    # ------------------------------------------------------------ marts
    def mart(self, mart: str, after_history: bool = False) -> dict[str, DataFrame]:
        """The stored tables of mart ``mart``; ``after_history`` cuts it from refreshed dims."""
        tag = f"mart_{mart}" + ("_v2" if after_history else "")
        with self._lock(tag):
            return self._cut_mart(mart, tag, after_history)

    def _cut_mart(self, mart: str, tag: str, after_history: bool) -> dict[str, DataFrame]:
        if tag not in self._tables:
            fact = self.table(mart_plans.MART_FACT[mart])
            dims_in = {"dim_date": self.table("date_dimension")}
            for t in mart_plans.MART_KEYS[mart]:
                name = t
                if after_history and t in ("dim_product", "dim_customer"):
                    name = {"dim_product": "dim_product_history", "dim_customer": "dim_customer_history"}[t]
                dims_in[t] = self.table(name)
            tables = mart_plans.cut_mart(mart, fact, dims_in)
            self._tables[tag] = run_concurrently(
                {t: (lambda t=t, df=df: self._save(f"{tag}/{t}", df)) for t, df in tables.items()})
        return self._tables[tag]

    # ------------------------------------------------------------ history refreshes
    def _build_dim_product_history(self) -> DataFrame:
        s = self.staged()
        snap = dims.snapshot_rows(s["store_products"], "latest")
        as_of = dims.snapshot_date(s["store_products"], "latest")
        out = scd2_apply(self.table("dim_product"), dims.local_product_rows(snap), ["source", "source_key"],
                         ["name", "category", "price", "discontinued"], as_of, "product_key")
        return self._save("dim_product_history", out)

    def _build_dim_customer_history(self) -> DataFrame:
        s = self.staged()
        snap = dims.snapshot_rows(s["parties"], "latest")
        as_of = dims.snapshot_date(s["parties"], "latest")
        out = scd2_apply(self.table("dim_customer"), dims.local_customer_rows(snap), ["source", "source_key"],
                         ["name", "income_band"], as_of, "customer_key")
        return self._save("dim_customer_history", out)

    def staged_groups(self, name: str) -> DataFrame:
        """Distinct raw rows of a source table (valid or not) with their copy counts."""
        self.staged(name)
        return (self.spark.read.parquet(self.path(f"staging/groups/{name}"))
                .withColumn("_valid", F.col("_valid").cast("boolean")))

    def register_catalog(self) -> list[tuple[str, str, str]]:
        """Expose every stored warehouse and mart table to SQL.

        Creates databases ``dw``, ``mart_sales``, ``mart_procurement`` and
        ``mart_logistics`` (located under the warehouse folder) with one external
        table per stored table, so ``spark.sql("SELECT ... FROM dw.fact_sales")``
        reads the same files the DataFrame jobs wrote. Returns (database, table,
        location) triples.
        """
        tables = {("dw", n): self.path(p) for n, p in [
            ("dim_date", "date_dimension"), ("daily_usd_rates", "daily_usd_rates"), ("dim_location", "dim_location"),
            ("dim_product", "dim_product"), ("dim_customer", "dim_customer"), ("dim_salesperson", "dim_salesperson"),
            ("dim_supplier", "dim_supplier"), ("dim_carrier", "dim_carrier"),
            ("fact_sales", "fact_sales_load/kept=true"), ("fact_purchases", "fact_purchases_load/kept=true"),
            ("fact_deliveries", "fact_deliveries_load/kept=true")]}
        self.load_all()
        for mart in ("sales", "procurement", "logistics"):
            for t in self.mart(mart):
                tables[(f"mart_{mart}", t)] = self.path(f"mart_{mart}/{t}")
        out = []
        for db in sorted({d for d, _ in tables}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.path('catalog')}/{db}.db'")
        for (db, name), location in sorted(tables.items()):
            self.spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
            self.spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{location}'")
            if name.startswith("fact_") and db == "dw":
                self.spark.sql(f"ALTER TABLE {db}.{name} RECOVER PARTITIONS")
            out.append((db, name, location))
        return out

    def load_all(self) -> dict[str, DataFrame]:
        """Build every warehouse table, independent ones side by side; returns them by name."""
        self.staged(*RAW_TABLES)
        self.build("current_export_orders", "date_dimension", "daily_usd_rates", "dim_product")
        self.build("dim_salesperson", "dim_carrier", "dim_customer", "dim_supplier", "ship_to_spellings")
        self.table("location_members")
        self.build("dim_location", "ship_to_keys")
        self.build("fact_sales", "fact_purchases", "fact_deliveries")
        names = ["date_dimension", "daily_usd_rates", "dim_location", "dim_product", "dim_customer",
                 "dim_salesperson", "dim_supplier", "dim_carrier", "fact_sales", "fact_purchases",
                 "fact_deliveries"]
        return {n: self.table(n) for n in names}


def open_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse of ``raw_dir`` for this session, under the shared checkpoint folder.

    Within one session every job reuses the tables already built; a new session
    starts a new run folder and loads again.
    """
    key = (*session_key(spark), raw_dir.rstrip("/"))
    with _LOCK:
        if key not in _OPEN:
            name = raw_dir.rstrip("/").replace("/", "_").replace(":", "_").strip("_")
            _OPEN[key] = Warehouse(spark, raw_dir, f"{run_folder(spark)}/warehouse/{name}")
        return _OPEN[key]
