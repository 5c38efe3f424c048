"""Incremental maintenance of silver and gold: upserts and batch appends.

Each structure gives the same result as a full rebuild over all the input
it has seen, whatever the order or grouping of the batches, and applying a
batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.merge import KeyedTable
from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.sources import storage


class CustomerStore:
    """Silver customers kept current by upserting CRM records by customer id.

    The store keeps the winning bronze record per id (the tie rule compares
    raw values), and silver customers are those records cleaned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.records = KeyedTable(spark, f"{root}/records", "cst_id")

    def build(self, records: DataFrame) -> None:
        self.records.replace(S.latest_customer_records(records))

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch into the store; the first one makes it."""
        if not self.records.exists():
            return self.build(batch)
        batch = S.latest_customer_records(batch).checkpoint(eager=True)
        self.records.change(batch.select("cst_id"), lambda stored: S.latest_customer_records(stored.unionByName(batch)))

    def silver(self) -> DataFrame:
        return S.clean_customer_columns(self.records.read())


class ProductStore:
    """Silver products kept current by upserting product versions by version id.

    ``records`` has the winning bronze record per id, ``silver`` the cleaned
    ones by full product key, so that the end dates of a key's versions can be
    derived anew from one bucket. A version may move to another key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.records = KeyedTable(spark, f"{root}/records", "prd_id")
        self.products = KeyedTable(spark, f"{root}/silver", "prd_key")

    @staticmethod
    def _dated(rows: DataFrame) -> DataFrame:
        """Cleaned product rows with end dates, which keep their full key."""
        return S.with_validity(rows.drop("end_date").withColumn("_prd_key", F.col("prd_key")))

    @staticmethod
    def _cleaned(records: DataFrame) -> DataFrame:
        return S.clean_product_columns(records).withColumnRenamed("_prd_key", "prd_key")

    def build(self, records: DataFrame) -> None:
        records = S.latest_product_records(records).checkpoint(eager=True)
        self.products.replace(self._dated(self._cleaned(records)))
        self.records.replace(records)

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch into the store; the first one makes it.

        Products change before the records do. A merge that stops in between
        and runs again thus still finds the keys that versions move away from.
        """
        if not self.records.exists():
            return self.build(batch)
        batch = S.latest_product_records(batch).checkpoint(eager=True)
        ids = batch.select("prd_id")
        stored = self.records.read().join(ids, "prd_id", "left_semi").checkpoint(eager=True)
        winners = S.latest_product_records(stored.unionByName(batch)).checkpoint(eager=True)
        keys = stored.select("prd_key").union(winners.select("prd_key")).distinct()
        fresh = self._cleaned(winners)

        def changed(rows: DataFrame) -> DataFrame:
            others = rows.drop("end_date").join(ids, F.col("product_id") == F.col("prd_id"), "left_anti")
            return self._dated(others.unionByName(fresh))

        self.products.change(keys, changed)
        self.records.change(ids, lambda rows: rows.join(ids, "prd_id", "left_anti").unionByName(winners))

    def silver(self) -> DataFrame:
        cols = ["product_id", "category_id", "prd_key_id", "product_name", "product_cost", "product_line",
                "start_date", "end_date"]
        return self.products.read().select(*cols)


class IncrementalFact:
    """The sales fact appended batch by batch against fixed dimensions.

    Each batch's rows go to their own partition, and the batch is recorded
    after its rows are written. A recorded batch is skipped, and a batch
    whose write was interrupted is written again over its own partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    def applied(self) -> set[str]:
        return {n[:-5] for n in storage.list_names(self.spark, f"{self.root}/_applied") if n.endswith(".json")}

    def append(self, batch_name: str, bronze_sales: DataFrame, dims: dict[str, DataFrame]) -> bool:
        """Clean and key one batch of bronze sales lines; False when already applied."""
        if batch_name in self.applied():
            return False
        sales = S.silver_sales(bronze_sales)
        fact = G.fact_sales(sales, dims["dim_customers"], dims["dim_products"])
        (fact.withColumn("batch", F.lit(batch_name)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.rows_path))
        storage.write_json_atomic(self.spark, f"{self.root}/_applied/{batch_name}.json", {"batch": batch_name})
        return True

    def read(self) -> DataFrame:
        applied = list(self.applied())
        df = self.spark.read.parquet(self.rows_path).where(F.col("batch").isin(applied))
        return df.select(*G.FACT_COLUMNS)
