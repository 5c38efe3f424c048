"""Mixing sources to target weights by repeating or dropping whole documents.

Each source gets a share of the corpus's words by its weight, and each of its
documents the same expected number of copies. The whole part of that number is
certain; the fraction is settled by pivotal rounding: two documents exchange
probability, weighted by their words, until one of them is settled as in or
out, and the other carries the rest on to the next. Documents are settled in
small groups, whose single remainders meet in groups of the next level, up to
one remainder a source. So a source's total misses its target by at most half a
document, and no group grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.common import saved, words

#: Weights of the sources in the order of their names, starting again after the last.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_REPEATS = 3.0
#: Documents, or remainders, that are settled in one group on average.
GROUP = 400
SEED = 17


def targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``n`` documents and ``target`` words, from rows with ``source`` and ``size``.

    The targets add up to all words. A source whose target would exceed
    ``max_repeats`` times its size stops there; the excess goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # The windows below run over one row a source.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
    sources = sources.withColumn("most", max_repeats * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, every = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    # If the sources with the least room stop at their limit, a unit of weight gets this much; the true level is the highest.
    level = (F.sum("source_size").over(every) - capped("most")) / (F.sum("weight").over(every) - capped("weight"))
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return sources.select("source", "source_size", "n", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _settle(members: Column) -> Column:
    """Settles an array of (size, unit, p), the largest first; one member is left to carry the rest."""

    def meet(a: Column, x: Column) -> Column:
        ratio = x["size"] / a["size"]
        up, down = F.least(1 - a["p"], x["p"] * ratio), F.least(a["p"], (1 - x["p"]) * ratio)
        chance = F.pmod(F.xxhash64(a["unit"], x["unit"], F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)
        rises = chance * (up + down) < down
        return F.struct(
            F.when(rises, a["p"] + up).otherwise(a["p"] - down).alias("a"),
            F.when(rises, x["p"] - up / ratio).otherwise(x["p"] + down / ratio).alias("x"),
        )

    def step(acc: Column, x: Column) -> Column:
        a, p = acc["rest"], meet(acc["rest"], x)
        done = (p["a"] < 1e-9) | (p["a"] > 1 - 1e-9)
        settled = lambda row, value: F.struct(row["unit"].alias("unit"), F.round(value).cast("int").alias("extra"))
        carried = lambda row, value: F.struct(row["size"].alias("size"), row["unit"].alias("unit"), value.alias("p"))
        return F.struct(
            F.when(done, carried(x, p["x"])).otherwise(carried(a, p["a"])).alias("rest"),
            F.concat(acc["settled"], F.array(F.when(done, settled(a, p["a"])).otherwise(settled(x, p["x"])))).alias("settled"),
        )

    start = F.struct(F.get(members, F.lit(0)).alias("rest"), F.array().cast("array<struct<unit:bigint,extra:int>>").alias("settled"))
    return F.aggregate(F.slice(members, 2, F.greatest(F.size(members) - 1, F.lit(0))), start, step)


def copies(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """For rows with ``unit`` (long), ``source`` and ``size``: each unit's ``copies``, ``source_size`` and ``target``.

    Rows of one unit share their copies. Reruns over the same rows agree.
    Units without words are kept once, as they take no words from anyone.
    """
    spark = sized.sparkSession
    goal = saved(targets(sized, weights, max_repeats))
    units = sized.groupBy("unit", "source").agg(F.sum("size").cast("double").alias("size"))
    units = units.join(goal, units["source"].eqNullSafe(goal["source"])).drop(goal["source"])
    expected = F.when(F.col("size") > 0, F.least(F.lit(max_repeats), F.col("target") / F.col("source_size"))).otherwise(1.0)
    units = saved(units.withColumn("whole", F.floor(expected + 1e-9)).withColumn("p", F.greatest(expected - F.col("whole"), F.lit(0.0))))
    open_ = units.where("p > 1e-9").withColumn("groups", F.ceil(F.col("n") / GROUP)).select("source", "groups", "unit", "size", "p")
    left = goal.agg(F.max(F.ceil(F.col("n") / GROUP))).first()[0] or 0
    extras = []
    for level in range(64):
        place = F.pmod(F.xxhash64("unit", F.lit(SEED + level)), F.col("groups"))
        groups = open_.groupBy("source", "groups", place.alias("place")).agg(F.sort_array(F.collect_list(F.struct("size", "unit", "p")), asc=False).alias("members"))
        groups = saved(groups.select("source", "groups", _settle(F.col("members")).alias("out")))
        extras.append(groups.select(F.explode("out.settled").alias("s")).select("s.*"))
        open_ = groups.select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), "out.rest.*")
        if left <= 1:
            break
        left = -(-left // GROUP)
    # The last remainder of a source goes to the nearer end: no other document could make up for it.
    extras.append(open_.select("unit", (F.col("p") >= 0.5).cast("int").alias("extra")))
    extra = reduce(DataFrame.unionAll, extras)
    total = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return units.join(extra, "unit", "left").select("unit", "source", "source_size", "target", total.alias("copies"))


def sized(documents: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``doc`` (the whole row), ``unit`` (equal for equal rows), ``source`` and ``size`` in words; null texts have none."""
    return documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
        F.xxhash64("doc_id", source, text).alias("unit"),
        F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
    )


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as it was drawn, with its own columns."""
    rows = sized(documents)
    drawn = copies(saved(rows.select("unit", "source", "size")), **options).select("unit", "copies").where("copies > 0")
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(drawn, "unit").select("doc", repeated.alias("copy")).select("doc.*")
