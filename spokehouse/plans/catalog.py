"""The warehouse as named tables: ``bronze``, ``silver`` and ``gold`` schemas in the session's catalog.

Each table has two folders under the warehouse. A new version is written into
the one that isn't in use, which replaces what was there. The table's name then
moves to it in one step, so readers of the name find a whole version at all
times. The other folder is emptied afterwards: storage holds one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.plans.layers import WarehouseBuild
from spokehouse.sources.schemas import BRONZE_TABLES
from spokehouse.sources.warehouse import warehouse_base


class NamedTables:
    """New versions of named tables, all written before the first name moves."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Per table, the folder written now and the other one.
        self.folders: dict[str, tuple[str, str]] = {}

    def _location(self, table: str) -> str | None:
        """Where a table's current version lies; None if there is no such table."""
        if not self.spark.catalog.tableExists(table):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
        return details.first()["data_type"]

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write the next version of ``table`` (schema.name); readers of the name don't see it yet."""
        a, b = (f"{self.root}/{table.replace('.', '/')}/{side}" for side in "ab")
        new, old = (b, a) if (self._location(table) or "").endswith("/a") else (a, b)
        df.write.mode("overwrite").parquet(new)
        self.folders[table] = new, old
        return self.spark.read.parquet(new)

    def publish(self) -> None:
        """Move the names to the versions written, then empty the folders of those they replace."""
        for table, (new, _) in self.folders.items():
            schema = self.spark.read.parquet(new).schema
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
            if self._location(table) is not None and self.spark.table(table).schema == schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.catalog.createTable(table, new, "parquet")
            self.spark.catalog.refreshTable(table)
        for new, old in self.folders.values():
            self.spark.read.parquet(new).limit(0).write.mode("overwrite").parquet(old)


def named_tables(build: WarehouseBuild) -> list[str]:
    """Build silver and gold from bronze and publish all sixteen tables by name; returns the names.

    One job may publish at a time. A job that fails leaves the names as they were.
    """
    tables = NamedTables(build.spark, f"{warehouse_base(build.spark)}/spokehouse/named")
    for name in BRONZE_TABLES:
        tables.write(f"bronze.{name}", build.bronze.table(name))
    silver = {name: tables.write(f"silver.{name}", build.silver_model(name)) for name in S.SILVER_TABLES}
    gold: dict[str, DataFrame] = {}
    for name in G.GOLD_TABLES:
        gold[name] = tables.write(f"gold.{name}", build.gold_model(name, silver, gold))
    tables.publish()
    return list(tables.folders)


def describe(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per column of the named tables, with its type, the table's rows and the column's NULLs; one pass a table."""
    parts = []
    for table in tables:
        df, (schema_name, name) = spark.table(table), table.lower().split(".")
        counted = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        columns = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name.lower()).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("nulls"))
            for i, f in enumerate(df.schema)]))
        parts.append(counted.select(F.lit(schema_name).alias("schema_name"), F.lit(name).alias("table_name"), "rows", columns.alias("c")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("schema_name", "table_name", "c.position", "c.column_name", "c.data_type", "rows", "c.nulls")
