"""Reading the source tables: bronze extracts, landing lines and the file ledger.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.schemas import BRONZE_SCHEMAS, LANDING_SCHEMA, LEDGER_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types.

    A column the input lacks becomes NULL. Casts between equal types are
    removed by the optimizer, so column pruning and filter pushdown still
    reach the Parquet scan.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the six typed bronze tables."""
    df = spark.read.parquet(table_path(source_dir, name))
    return conform(df, BRONZE_SCHEMAS[name])


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing CSV files as lines: (folder, file_name, modified_at, line_no, line)."""
    return conform(spark.read.parquet(table_path(source_dir, "landing_lines")), LANDING_SCHEMA)


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of file names loaded before."""
    return conform(spark.read.parquet(table_path(source_dir, "processed_files")), LEDGER_SCHEMA)


class Bronze:
    """The six bronze tables of one source folder, read lazily.

    With a ``loader``, the rows of its batches ``loads`` are part of them.
    Without a folder, they are all that the loader has loaded.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, loader=None, loads: list[str] = ()):
        self.spark = spark
        self.source_dir = source_dir
        self.loader = loader
        self.loads = loads

    def __getattr__(self, name: str) -> DataFrame:
        if name in BRONZE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if self.source_dir is None:
            return self.loader.table(name)
        given = read_bronze(self.spark, self.source_dir, name)
        return given.unionByName(self.loader.table(name, self.loads)) if self.loader else given
