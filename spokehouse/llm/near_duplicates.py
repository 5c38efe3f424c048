"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least :data:`SIMILARITY`. If each set is sorted by one common order, two such
sets must share a shingle in their first quarter, the prefix. Rare shingles
come first in the order, so that passages which many documents quote don't
bring these together.

Documents with equal sets form a class, and classes with equal size and prefix
a group. Groups that share a prefix shingle are candidates; they are filtered
by what size and position still allow, then expanded to their classes, whose
full sets decide. As only the components of the links are wanted, each class
is first compared with one central class around it, so a cluster of many near
copies takes about one comparison for each of them. Only pairs that lie in
different components after that are compared one by one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from spokehouse.llm.common import SPACES, removed, saved, written
from spokehouse.operators.components import connected_components

SHINGLE = 5
#: The similarity as a fraction.
SIMILARITY = (75, 100)
#: Frequencies are counted for this many classes of hashes, whatever the corpus.
SLOT_BITS = 22
#: Bytes of text, and shingles, that a task works on at once.
BLOCK = 1 << 18
#: Pairs for each group around a shingle, on average, up to which all of them are compared.
PAIRS = 8
#: Pairs whose texts' shingles are held in memory at once.
TEXT_PAIRS = 200
#: Groups that a task remembers, so that it passes on the prefix of a group with many copies only once.
RECENT = 1 << 16

_random = np.random.default_rng(5)
_LETTERS = _random.integers(0, 1 << 64, 256, np.uint64)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    return tuple(np.cumprod(np.full(1 << bits, base % (1 << 64), np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _block_shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    joined = b" " + b" ".join(texts) + b" "
    letters = np.frombuffer(joined.lower(), np.uint8)
    powers, inverse = _powers(max(16, len(letters).bit_length()))
    # A word's hash is the sum of its letters' values times powers of the base, shifted to begin with the first.
    sums = np.cumsum(_LETTERS[letters] * powers[: len(letters)])
    edges = np.flatnonzero(np.diff(_SPACE[letters]))
    first, last = edges[::2], edges[1::2]
    words = _mixed((sums[last] - sums[first]) * inverse[first])
    bounds = np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs = runs * _STEP + words[k : k + len(runs)]
    runs = _mixed(runs)
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            yield np.unique(runs[a : b - SHINGLE + 1])
        else:  # a short text is one shingle of its own length
            yield np.array([int.from_bytes(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest())] * (b > a), np.uint64)


def shingles(texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if block and size + len(data) > BLOCK:
            yield from _block_shingles(block)
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    yield from _block_shingles(block) if block else ()


def frequent_slots(documents: DataFrame) -> np.ndarray:
    """A weight for each slot of hashes, which grows with the number of documents that hold one of its shingles.

    Only slots that stand out in a partition are reported. Partitions don't
    grow with the corpus, so the bound is low: a shingle that it misses in each
    of them would bring together ever more documents. The weights merely order
    the shingles, so the join is exact whatever they are.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        held, size = [], 0
        for found in shingles(text for batch in batches for text in batch["text"]):
            held.append((found >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
            size += len(found)
            if size > 4 * BLOCK:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
                held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=len(counts))
        slots = np.flatnonzero(counts > 2 + 2 * counts.mean())
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    weights = np.zeros(1 << SLOT_BITS, np.uint8)
    # At most 2^SLOT_BITS rows, and in fact a small part of them, fetched as columns.
    found = documents.select("text").mapInPandas(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    weights[found["slot"].to_numpy()] = np.log2(found["n"].to_numpy()).astype(np.uint8) + 1
    return weights


def _possible(n: Column, m: Column, common: Column) -> Column:
    """Whether sets of sizes n and m can be similar enough with so many shingles common to their prefixes.

    The prefix that ends first shares nothing with the rest of the other set.
    """
    a, b = SIMILARITY
    rest = lambda size: F.ceil(size * a / b) - 1
    return (common + F.greatest(rest(n), rest(m))) * (a + b) >= a * (n + m)


def _prefixes(texts: Iterator[str | None], weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's shingles, those in its prefix, and its group, a hash of their numbers and the prefix."""
    a, b = SIMILARITY
    for found in shingles(texts):
        n = len(found)
        order = np.argsort(weights[found >> np.uint64(64 - SLOT_BITS)], kind="stable")
        prefix = found[order[: n - (-(-a * n // b)) + 1] if n else order].view(np.int64)
        group = hashlib.blake2b(prefix.tobytes(), digest_size=8, salt=n.to_bytes(8)).digest()
        yield found, prefix, int.from_bytes(group, signed=True)


def _sets(documents: DataFrame, weights: Broadcast[np.ndarray]) -> DataFrame:
    """``doc_id``, ``row``, ``n``, ``class`` (equal for equal sets) and ``grp`` (for equal sizes and prefixes) of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), grp) for s, _, grp in _prefixes(batch["text"], weights.value)]
            yield batch[["doc_id", "row"]].assign(**dict(zip(("n", "class", "grp"), map(list, zip(*found)))))

    return documents.select("doc_id", "row", "text").mapInPandas(run, "doc_id long, row long, n long, class binary, grp long")


def _prefix_shingles(documents: DataFrame, weights: Broadcast[np.ndarray]) -> DataFrame:
    """``token``, ``grp``, ``n`` and ``at`` (its place) for each shingle of the groups' prefixes; copies of a group are mostly left out.

    The prefixes are taken from the texts once more, as they would fill as much of a disk as these.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recent = set()
        for batch in batches:
            new = {grp: (prefix, len(found)) for found, prefix, grp in _prefixes(batch["text"], weights.value) if grp not in recent}
            if len(recent) > RECENT:
                recent.clear()
            recent.update(new)
            if new:
                prefixes, n = zip(*new.values())
                sizes = list(map(len, prefixes))
                columns = np.concatenate(prefixes), np.repeat(np.array(list(new)), sizes), np.repeat(n, sizes), np.concatenate(list(map(np.arange, sizes)))
                yield pd.DataFrame(dict(zip(("token", "grp", "n", "at"), columns)))

    return documents.select("text").mapInPandas(run, "token long, grp long, n long, at long")


def _reach(n, at):
    """How large another set can be, times the similarity's numerator, if a shingle at this place is the first that both share.

    None of those before it is in the other set. Two sets can only be similar if each is within the other's reach.
    """
    a, b = SIMILARITY
    return b * n - (a + b) * at


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows of ``tokens`` whose token other groups have, too.

    ``first`` tells whether it can be the first shingle that the group shares
    with a similar one. Most shingles occur once, so all are sorted, and equal
    ones are neighbours in one task.
    """

    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        token, grp = rows["token"].to_numpy(), rows["grp"].to_numpy()
        new = np.append(True, (token[1:] != token[:-1]) | (grp[1:] != grp[:-1]))
        rows, token = rows[new], token[new]
        start = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        count = np.diff(np.append(start, len(rows)))
        several = np.repeat(count > 1, count)
        rows, count = rows[several], count[count > 1]
        if not len(rows):
            return rows.assign(first=False)
        start = np.cumsum(count) - count
        n = rows["n"].to_numpy()
        reach = _reach(n, rows["at"].to_numpy())
        # Of two groups, each is compared with the other; of more, with the best values among all.
        two = np.repeat(count == 2, count)
        least = np.where(two, np.repeat(np.add.reduceat(n, start), count) - n, np.repeat(np.minimum.reduceat(n, start), count))
        most = np.where(two, np.repeat(np.add.reduceat(reach, start), count) - reach, np.repeat(np.maximum.reduceat(reach, start), count))
        a, _ = SIMILARITY
        return rows.assign(first=(a * least <= reach) & (a * n <= most))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in filter(len, batches):
            token = batch["token"].to_numpy()
            # The last token may go on in the next batch.
            end = np.searchsorted(token, token[-1])
            if end:
                yield kept(pd.concat([*held, batch[:end]]))
                held = []
            held.append(batch[end:])
        if held:
            yield kept(pd.concat(held))

    ordered = tokens.repartition("token").sortWithinPartitions("token", "grp")
    return ordered.mapInPandas(run, "token long, grp long, n long, at long, first boolean")


def _comparable(tokens: DataFrame) -> DataFrame:
    """The rows of ``tokens`` that groups share, of those groups that can be similar to another one.

    So variants of a text that differ too much aren't compared with each
    other, however many they are.
    """
    every = written(_shared(tokens))
    near = every.where("first").select("grp").distinct()
    found = written(every.join(near, "grp", "left_semi").drop("first"))
    removed(every)
    return found


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts compressed, as they are shuffled several times."""
    return texts.map(lambda t: zlib.compress((t or "").encode(), 1))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of rows ``a`` and ``b`` whose texts are similar enough.

    ``texts`` lies in buckets by row, so only texts of pairs are shuffled: those of ``a``, and each of ``b`` once.
    """
    pairs = written(pairs)
    first = pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    # Written first, so that the join can split the pairs of a text that very many have.
    second = written(texts.join(pairs.select(F.col("b").alias("row")).distinct(), "row", "left_semi").toDF("b", "text_b"))

    def sets(ids: pd.Series, packed: pd.Series) -> Iterator[np.ndarray]:
        """The shingles of each text; one that many pairs share is read once."""
        codes, _ = pd.factorize(ids)
        distinct = packed[~ids.duplicated()]
        found = list(shingles(zlib.decompress(t).decode() for t in distinct))
        return (found[code] for code in codes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = SIMILARITY
        slices = (whole.iloc[i : i + TEXT_PAIRS] for whole in batches for i in range(0, len(whole), TEXT_PAIRS))
        for batch in slices:
            both = zip(sets(batch["a"], batch["text_a"]), sets(batch["b"], batch["text_b"]))
            common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
            yield batch.loc[[b * n >= a * (total - n) for n, total in common], ["a", "b"]]

    links = saved(first.join(second, "b").mapInPandas(run, "a long, b long"))
    removed(pairs, second)
    return links


def _row() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id reachable by links) of every document.

    Also ``row``, equal for equal ids and texts, and ``stays``, which is true for one row value of each component.

    Documents without words, or with a null text, are linked with nothing and
    are their own component. Repeated rows, and rows that repeat an id, are
    documents of their own that share it. A null id counts as no id: its
    component is named after another document, or null.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row())
    spark = documents.sparkSession
    weights = spark.sparkContext.broadcast(frequent_slots(documents))
    sets = saved(_sets(documents, weights))
    # One row stands for each class.
    members = saved(sets.where("n > 0").groupBy("class").agg(F.first("grp").alias("grp"), F.first("n").alias("n"), F.min("row").alias("row")))
    shared = _comparable(_prefix_shingles(documents, weights))
    several = members.groupBy("grp").count().where("count > 1").select("grp")
    wanted = written(members.join(shared.select("grp").union(several).distinct(), "grp").select("row"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = written(documents.select("row", _packed("text").alias("text")).join(wanted, "row").dropDuplicates(["row"]), buckets, "row")

    lead = members.groupBy("grp").agg(F.min("row").alias("lead"))
    inside = members.join(several, "grp").join(lead, "grp").where("row <> lead")
    links = _verified(inside.select(F.col("row").alias("a"), F.col("lead").alias("b")), texts).toDF("row", "component")
    placed = saved(members.join(links, "row", "left").select("grp", "n", "row", F.coalesce("component", "row").alias("component")))
    linked, turn, last = 0, 0, False
    while True:
        rows = written(_unsettled(shared, placed))
        around = rows.groupBy("token").count().agg(F.sum("count"), F.sum(F.expr("count * (count - 1) / 2"))).first()
        # Few pairs are compared one by one, and so are all that remain once central classes link few more.
        last = last or turn > 0 and (around[1] or 0) <= PAIRS * (around[0] or 0)
        links = _verified(_open_pairs(rows, placed) if last else _central_pairs(rows, placed, turn), texts)
        removed(rows)
        count = links.count()
        if count:
            placed = _merged(placed, links)
        if last:
            break
        linked, turn = linked + count, turn + 1
        last = count <= linked // 10
    removed(shared, wanted, texts)
    named = members.select("class", "row").join(placed.select("row", "component"), "row").select("class", "component")
    out = sets.join(named, "class", "left")
    # The first document of a component names it and stays.
    first = out.where("n > 0").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    out = out.join(first, "component", "left")
    alone = F.col("n") == 0
    return out.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "row",
        (alone | (F.col("row") == F.col("first.row"))).alias("stays"),
    )


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with the components joined between which ``links`` lie."""
    end = lambda name: placed.select(F.col("row").alias(name), F.col("component").alias(f"component_{name}"))
    between = links.join(end("a"), "a").join(end("b"), "b").select("component_a", "component_b")
    joined = connected_components(between, saved).toDF("component", "whole")
    return saved(placed.join(joined, "component", "left").select("grp", "n", "row", F.coalesce("whole", "component").alias("component")))


def _unsettled(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """The prefix shingles around which more than one component meets, with each group's least and greatest component."""
    ends = placed.groupBy("grp").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    rows = shared.join(ends, "grp")
    mixed = rows.groupBy("token").agg(F.min("lo").alias("l"), F.max("hi").alias("h")).where("l <> h").select("token")
    return rows.join(mixed, "token")


def _central_pairs(rows: DataFrame, placed: DataFrame, turn: int) -> DataFrame:
    """Each group's classes with a class of the group around it that this turn makes central, if in another component.

    At first, this is the group with the fewest rarer shingles, which is nearest to what all have in common.
    """
    by = F.xxhash64("grp", F.lit(turn)) if turn else F.col("at") / F.col("n")
    hubs = rows.groupBy("token").agg(F.min(F.struct(by.alias("by"), F.col("grp").alias("hub"), F.col("n").alias("m"), F.col("lo").alias("other"))).alias("h"))
    near = rows.join(hubs.select("token", "h.hub", "h.m", "h.other"), "token").where("lo <> other")
    near = near.groupBy("grp", "n", "hub", "m").count().where(_possible(F.col("n"), F.col("m"), F.col("count")))
    near = near.groupBy("grp").agg(F.max_by("hub", "count").alias("hub"))
    central = placed.groupBy(F.col("grp").alias("hub")).agg(F.min("row").alias("b"))
    return placed.join(near, "grp").join(central, "hub").select(F.col("row").alias("a"), "b")


def _open_pairs(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """All pairs of classes that can still be similar and lie in different components."""
    a, _ = SIMILARITY
    reaching = rows.select("token", "grp", "n", "lo", "hi", _reach(F.col("n"), F.col("at")).alias("reach"))
    other = reaching.select("token", *[F.col(c).alias(f"{c}_b") for c in ("grp", "n", "lo", "hi", "reach")])
    apart = "grp < grp_b AND NOT (lo = hi AND lo_b = hi_b AND lo = lo_b)"
    # Only shingles that can be the first common ones bring groups together; then all that their prefixes share are counted.
    near = reaching.join(other, "token").where(apart).where((a * F.col("n") <= F.col("reach_b")) & (a * F.col("n_b") <= F.col("reach")))
    near = near.select("grp", "n", "grp_b", "n_b").distinct()
    prefix = rows.groupBy("grp").agg(F.collect_list("token").alias("tokens"))
    near = near.join(prefix, "grp").join(prefix.toDF("grp_b", "tokens_b"), "grp_b")
    common = F.size(F.array_intersect("tokens", "tokens_b"))
    near = near.where(_possible(F.col("n"), F.col("n_b"), common)).select("grp", "grp_b")
    mixed = placed.groupBy("grp").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l <> h")
    near = near.union(mixed.select("grp", F.col("grp").alias("grp_b")))
    side = placed.select(F.col("grp").alias("grp_b"), F.col("row").alias("b"), F.col("component").alias("component_b"))
    expanded = near.join(placed, "grp").join(side, "grp_b")
    return expanded.where("component <> component_b AND (grp <> grp_b OR row < b)").select(F.col("row").alias("a"), "b")


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: one of each component stays, with its own columns."""
    stay = near_duplicates(documents).where("stays").select("row").distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), _row())
    return rows.join(stay, "row").dropDuplicates(["row"]).select("doc.*")
