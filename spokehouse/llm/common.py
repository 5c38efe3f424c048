"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.session import ensure_checkpoint_dir
from spokehouse.sources.storage import remove_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: The folders of the tables that this process wrote and may remove.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def computed(df: DataFrame) -> DataFrame:
    """``df`` with each column computed once a row, however often later expressions use it.

    The optimizer otherwise copies an expression into each of its uses.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def shared_folder(df: DataFrame) -> str:
    """The session's checkpoint folder, which all executors share."""
    spark = df.sparkSession
    return ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so later reads survive lost executors."""
    shared_folder(df)
    return df.checkpoint()


def written(df: DataFrame, buckets: int = 0, by: str = "") -> DataFrame:
    """Like :func:`saved`, as a compressed Parquet table: for wide rows, such as texts.

    With ``buckets``, rows lie in so many buckets by the column ``by``, each
    sorted, so that joins by it don't shuffle the table.
    """
    spark, name = df.sparkSession, f"table_{uuid.uuid4().hex}"
    path = f"{shared_folder(df)}/{name}"
    if buckets:
        table = df.write.bucketBy(buckets, by).sortBy(by).option("compression", "zstd")
        table.saveAsTable(name, path=path)
        out = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # only its name goes; the table can still be read
    else:
        df.write.parquet(path, compression="zstd")
        out = spark.read.schema(df.schema).parquet(path)
    _made[out] = path
    return out


def removed(*tables: DataFrame) -> None:
    """Removes the files of tables from :func:`written` that nothing reads any more."""
    for table in tables:
        remove_folder(table.sparkSession, _made.pop(table))
