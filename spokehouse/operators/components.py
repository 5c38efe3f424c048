"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, saved: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``, whose two columns name linked nodes.

    Each round links every node's larger neighbours to its smallest one, then
    does the same for the smaller ones, which at least halves long chains; it
    stops when no link changes. Minima combine before the shuffle, and the
    joins can be split, so a node may have any number of links. Links with a
    NULL end are ignored; a node linked to itself is a component. ``saved``
    cuts the lineage after each round, e.g. by a checkpoint.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    links = saved(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        # Larger neighbours go to the smallest node around.
        both = links.where("u <> v").select("u", "v").union(links.where("u <> v").select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(links.where("u = v")).distinct()
        # Each node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
        links = saved(small.distinct())
        state = links.where("u <> v").agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        before = state
