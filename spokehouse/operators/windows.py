"""Window operators: newest record per key, validity ranges and dense keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.cleanse import col_of


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per non-NULL ``key`` under ``order``.

    Rows with a NULL key are dropped before the shuffle, so they cannot form
    one hot partition. ``row_number() == 1`` is planned as a group limit:
    Spark keeps only the best row per key inside each map task before the
    exchange, so a key holding a large share of rows shuffles one row per
    task, not all of them.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` in ranges of ``order``, numbered by ``_range``; saved, so that every later pass sees the same ranges."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def end_before_next(df: DataFrame, key: str, start: str, tie: str, name: str) -> DataFrame:
    """Add ``name``, the end of validity: the next version's start minus one day, per ``key``.

    Versions are ordered by start ascending with NULL last, then ``tie``.
    The last version, and one followed by a NULL start, stay open (NULL).

    Rows are sorted in ranges that may cut through a key, so a key with any
    number of versions spreads over several tasks. The last row of a range
    takes its successor from the first row of the next one.
    """
    order = [F.col(key).asc(), F.col(start).asc_nulls_last(), F.col(tie).asc_nulls_last()]
    w = Window.partitionBy("_range").orderBy(*order)
    following = F.lead(F.struct(F.col(key).alias("k"), F.col(start).alias("s"))).over(w)
    rows = _ranged(df, order).withColumns({"_next": following, "_place": F.row_number().over(w)})
    # One row per range.
    firsts = rows.where("_place = 1").select("_range", F.struct(F.col(key).alias("k"), F.col(start).alias("s")).alias("_first"))
    carried = firsts.select("_range", F.lead("_first").over(Window.orderBy("_range")).alias("_carried"))
    rows = rows.join(F.broadcast(carried), "_range").withColumn("_next", F.coalesce("_next", "_carried"))
    end = F.when(F.col("_next.k").eqNullSafe(F.col(key)), F.date_sub("_next.s", 1))
    return rows.withColumn(name, end).drop("_range", "_next", "_place", "_carried")


def dense_keys(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in ``order``, without a single-partition sort.

    Rows are range-partitioned on the sort key and numbered inside each
    range; each range then adds the number of rows in all ranges before it.
    Only one row per range reaches the offset computation, so the work is
    spread over all tasks whatever the table's size. The ranged input is
    checkpointed so both passes see the same partitioning.
    """
    sort_cols = [col_of(c) for c in order]
    ranged = _ranged(df, sort_cols, partitions)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*sort_cols))
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: the offset window runs over at most n rows.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range", "left")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )
