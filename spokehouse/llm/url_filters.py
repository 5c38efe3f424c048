"""Filtering captures by dated lists of hosts and paths.

Lists change: an entry is added one day and removed another. A list's events
become intervals in which an entry was active, and each capture is judged by
the entries that were active when it was fetched, so that a later run over old
captures gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(events: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``since`` and ``until`` (null: still active) from events with ``action`` add or remove and ``at``.

    Repeated additions change nothing; of events at the same time, a removal
    counts last. Events with a null field are ignored.
    """
    named = events.select("list", F.lower("pattern").alias("pattern"), "at", (F.col("action") == "add").alias("adds")).dropna()
    order = Window.partitionBy("list", "pattern").orderBy("at", F.desc("adds"))
    turns = named.withColumn("before", F.lag("adds", 1, False).over(order)).where("adds <> before")
    turns = turns.withColumn("until", F.lead("at").over(order))
    return turns.where("adds AND (until IS NULL OR until > at)").select("list", "pattern", F.col("at").alias("since"), "until")


def patterns(url: Column) -> Column:
    """All patterns that match a URL: its host and the host's parents, each alone and with every leading part of the path."""
    rest = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.regexp_replace(F.split_part(rest, F.lit("/"), F.lit(1)), r"\.?(:[0-9]*)?$", "")
    parts = F.split(rest, "/")
    path = F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda part: part != "")
    names = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(path)), lambda n: F.array_join(F.concat(F.array(F.lit("")), F.slice(path, 1, n)), "/"))
    return F.when(host != "", F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))))


def judge(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Adds ``lists`` (sorted names of the lists that block the capture), ``pattern`` (the longest that matches) and ``blocked``.

    Captures have ``url`` and ``fetched_at``. One without either, or without a
    host, is matched by nothing. Columns of these names are replaced.
    """
    active = intervals(events)
    visits = captures.select("url", "fetched_at").dropna().distinct()
    asked = visits.select("url", "fetched_at", F.explode(patterns(F.col("url"))).alias("pattern"))
    # Equal hosts share their patterns; Spark splits the frequent ones in this join.
    hits = asked.join(active, "pattern").where("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
    hits = hits.groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set("list")).alias("lists"),
        F.max(F.struct(F.length("pattern").alias("n"), "pattern"))["pattern"].alias("pattern"),
    )
    rows = captures.drop("lists", "pattern", "blocked").join(hits, ["url", "fetched_at"], "left")
    return rows.withColumns({"lists": F.coalesce("lists", F.array().cast("array<string>")), "blocked": F.col("pattern").isNotNull()})
