"""Exact search for the vectors with the highest inner products, block by block.

Vectors are cut into blocks of neighbouring ids. The greatest and least value
of each component in a block bound every score that a query can reach there.
Each query first scores the blocks with the highest bounds; its k-th best score
then rules out all blocks whose bound lies below, and the others are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.common import saved

BLOCK_BITS = 10
#: Blocks that a query scores before it rules others out.
FIRST_BLOCKS = 2
#: Components count in steps of 1/SCALE.
SCALE = 1024


def _matrix(rows: pd.Series) -> np.ndarray:
    """The rows side by side; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of a with all of b; those beyond 64 bits stop at the end of the range."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * width
    if largest < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if largest < 1 << 62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _best(k: int):
    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The k best rows of one block for each query."""
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values(["vec_id", "row"])
            scores = _products(_matrix(queries["q"]), _matrix(rows["v"]))
            ids, own = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
            for query, query_row, line in zip(queries["query_id"], queries["query_row"], scores):
                order = np.argsort(-line.astype(object) if line.min() == -(1 << 63) else -line, kind="stable")[: k + 1]
                order = order[own[order] != query_row][:k]
                found.append(pd.DataFrame({"query_id": query, "query_row": query_row, "vec_id": ids[order], "row": own[order], "score": line[order]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "query_row", "vec_id", "row", "score"])

    return score


def search(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best rows for each row where ``is_query`` holds.

    Vectors in ``embedding`` count as floor(1024 * component); those that are
    null, or hold a null or a value that isn't finite, take no part, nor do rows
    without a ``vec_id``. Ties go to the smaller id. A row isn't found by
    itself, but by a copy of it, and repeated query rows are answered each.
    """
    big = float(1 << 62)
    value = lambda x: F.floor(F.greatest(F.lit(-big), F.least(F.lit(big), x.cast("double") * SCALE)))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", value).alias("v"), F.expr(is_query).alias("asks"))
    # Rows are numbered in order within each range of ids, so that a block holds neighbours.
    rows = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("block", F.shiftright("row", BLOCK_BITS)))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("row").alias("query_row"), F.col("v").alias("q"))

    def ends(block: pd.DataFrame) -> pd.DataFrame:
        values = _matrix(block["v"])
        return pd.DataFrame({"block": block["block"].iloc[:1], "hi": [values.max(0)], "lo": [values.min(0)]})

    blocks = rows.select("block", "v").groupBy("block").applyInPandas(ends, "block long, hi array<long>, lo array<long>")
    # A component of a query takes the block's greatest value, or its least one if it is negative.
    reach = F.zip_with("q", F.arrays_zip("hi", "lo"), lambda q, e: F.when(q > 0, q.cast("double") * e["hi"]).otherwise(q.cast("double") * e["lo"]))
    bound = F.aggregate(reach, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    pairs = queries.crossJoin(blocks).select("query_row", "block", bound.alias("bound"))  # queries with blocks, not with rows
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("bound"), "block"))
    pairs = saved(pairs.withColumn("place", place))

    def scored(chosen: DataFrame) -> DataFrame:
        asked = chosen.select("query_row", "block").join(queries, "query_row")
        both = asked.groupBy("block").cogroup(rows.select("block", "row", "vec_id", "v").groupBy("block"))
        return saved(both.applyInPandas(_best(k), "query_id long, query_row long, vec_id long, row long, score long"))

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    first = scored(pairs.where(F.col("place") <= FIRST_BLOCKS))
    kth = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_row", F.col("score").alias("kth"))
    # Bounds are sums of doubles; their rounding is far below one part in 10^9.
    slack = F.abs("bound") * 1e-9 + 1
    rest = pairs.where(F.col("place") > FIRST_BLOCKS).join(kth, "query_row", "left").where(F.col("kth").isNull() | (F.col("bound") + slack >= F.col("kth")))
    ranked = first.unionByName(scored(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
