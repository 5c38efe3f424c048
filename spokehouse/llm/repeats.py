"""Removing long passages that occur more than once, with an index of suffixes that grows by batches.

A string of :data:`LENGTH` bytes is looked for among all others through one
suffix within it: the one whose head has the least hash. Equal strings choose
equal suffixes, so an index needs only these, about one for every seventy
bytes. The heads of each batch's suffixes become a level: a table that is
sorted by head, in buckets. A new level is scanned side by side with each
earlier one to find the heads that they share, and levels of equal size are
merged in the same way, so every head is rewritten a logarithmic number of
times. As levels have the same buckets, neither step shuffles them.

Suffixes with equal heads are then compared as far as the strings around them
reach: first all strings that a suffix stands for at once, then those of
partial matches in blocks, at last one by one. Each comparison counts equal
hashes of 64 bits, which combine before they are shuffled, so a passage may
occur any number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.common import removed, saved, written

LENGTH = 200
#: Suffixes are compared by their first bytes of this number before any longer match is looked for.
HEAD = 64
#: Strings that are compared at once where a match is partial.
BLOCK = 16
#: Parts that a corpus is added to the index in.
BATCHES = 3

_LETTERS = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    return tuple(np.cumprod(np.full(1 << bits, base % (1 << 64), np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


class Text:
    """A text's bytes with hashes of all its parts."""

    def __init__(self, data: bytes):
        self.n = len(data)
        powers, self.inverse = _powers(max(14, (self.n + 1).bit_length()))
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_LETTERS[np.frombuffer(data, np.uint8)] * powers[: self.n], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def suffixes(self) -> tuple[np.ndarray, ...]:
        """The sampled suffixes: their starts, and the first and last start of the strings of LENGTH that each stands for.

        Each string is represented by the suffix within it whose head has the least hash, so equal strings have equal ones.
        """
        if self.n < LENGTH:
            return (np.zeros(0, np.int64),) * 3
        heads = self.hashes(slice(0, self.n - HEAD + 1), slice(HEAD, self.n + 1))
        least = (heads & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(heads), dtype=np.uint64)
        width, span = 1, LENGTH - HEAD + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: self.n - LENGTH + 1], least[span - width :])
        owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        last = np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)
        return owner[last], np.append(0, last[:-1] + 1), last


def _key() -> Column:
    """Equal for equal texts."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("key")


def suffix_array(documents: DataFrame) -> DataFrame:
    """The sampled suffixes of each text.

    ``core`` and ``same`` are hashes of the head and of all strings from
    ``start`` to ``stop`` that the suffix at ``at`` stands for.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, data in zip(batch["key"], batch["text"]):
                if data is not None and len(data) >= LENGTH:
                    text = Text(data)
                    at, start, stop = text.suffixes()
                    same = text.hashes(start, stop + LENGTH) ^ (at - start).astype(np.uint64)
                    parts.append((np.full(len(at), key), at, start, stop, text.hashes(at, at + HEAD).view(np.int64), same.view(np.int64)))
            if parts:
                yield pd.DataFrame(dict(zip(("key", "at", "start", "stop", "core", "same"), map(np.concatenate, zip(*parts)))))

    rows = documents.select(_key(), F.encode("text", "UTF-8").alias("text"))
    return rows.mapInPandas(run, "key long, at int, start int, stop int, core long, same long")


class SuffixFamily:
    """The suffixes of all batches, sorted levels of their heads, and the heads that were found in more than one place."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.suffixes: list[DataFrame] = []
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []
        self.tables: list[DataFrame] = []

    def add(self, documents: DataFrame) -> None:
        """Adds a batch: finds its heads in all levels, then merges levels of equal size."""
        suffixes = written(suffix_array(documents))
        # One row a head, counted before the shuffle, so a head that very many texts share is no larger than others.
        new = self._sorted(suffixes.groupBy("core").agg((F.count("*") > 1).alias("again")))
        self.repeated.append(new.where("again").select("core"))
        self.repeated += [new.join(level.hint("merge"), "core", "left_semi").select("core") for _, level in self.levels]
        self.suffixes.append(suffixes)
        self.tables.append(suffixes)
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (n, a), (m, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((n + m, self._sorted(a.select("core").join(b.select("core").hint("merge"), "core", "full"))))

    def _sorted(self, heads: DataFrame) -> DataFrame:
        """``heads`` as a table in buckets, each sorted by head."""
        self.tables.append(written(heads, self.buckets, "core"))
        return self.tables[-1]

    def matches(self) -> DataFrame:
        """The suffixes whose heads occur more than once."""
        heads = saved(reduce(DataFrame.union, self.repeated).distinct())
        return reduce(DataFrame.union, self.suffixes).join(heads, "core", "left_semi")

    def remove(self) -> None:
        """Removes the files of the index, which take about as much space as the texts."""
        removed(*self.tables)
        self.tables.clear()


def _compared(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges of strings that all occur elsewhere, and ranges to be compared more closely.

    Among rows of one core, those with another row's ``same`` repeat as a whole.
    If others are left, they may repeat in part, and one row of each kind goes on.
    """
    rows = written(rows)
    place = F.struct("key", "at", "start", "stop")
    kinds = written(rows.groupBy("core", "same").agg(F.count("*").alias("n"), F.min(place).alias("one")))
    found = rows.join(kinds.where("n > 1").select("core", "same"), ["core", "same"], "left_semi").select("key", "start", "stop")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    # Saved first, so that the join can split a core with very many kinds.
    return found, kinds.join(saved(mixed.select("core")), "core", "left_semi").select("one.*")


def _parts(rows: DataFrame, width: int) -> DataFrame:
    """Cuts ranges, whose bytes are ``data`` from ``first`` on, into blocks of strings; their core is what a block's strings have in common."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, at, start, stop, first, data in batch[["key", "at", "start", "stop", "first", "data"]].itertuples(index=False):
                text = Text(data)
                # Blocks are counted from the suffix, so that they are the same wherever it occurs.
                blocks = np.arange((at - stop) // width, (at - start) // width + 1)
                a, b = np.maximum(start, at - (blocks + 1) * width + 1), np.minimum(stop, at - blocks * width)
                core = text.hashes(at - blocks * width - first, at - (blocks + 1) * width + 1 + LENGTH - first)
                same = text.hashes(a - first, b + LENGTH - first) ^ (at - a).astype(np.uint64)
                out.append((np.full(len(a), key), np.full(len(a), at), a, b, core.view(np.int64), same.view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("key", "at", "start", "stop", "core", "same"), map(np.concatenate, zip(*out)))))

    return rows.mapInPandas(run, "key long, at int, start int, stop int, core long, same long")


def repeated_ranges(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``key`` of a text, and ``start`` and ``stop`` between which every string of LENGTH bytes starts somewhere else, too."""
    family = SuffixFamily(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for i in range(batches):
        family.add(documents.where(F.pmod(_key(), F.lit(batches)) == i))
    found, unsure = _compared(family.matches())
    family.remove()
    spots = unsure.groupBy("key").agg(F.collect_list(F.struct("at", "start", "stop")).alias("spots"))  # as many as a text has suffixes
    texts = documents.select(_key(), "text").join(spots, "key")
    around = texts.select("key", F.encode("text", "UTF-8").alias("text"), F.explode("spots").alias("s")).select(
        "key", "s.*", F.col("s.start").alias("first"), F.substring("text", F.col("s.start") + 1, F.col("s.stop") - F.col("s.start") + LENGTH).alias("data")
    )
    around = written(around.dropDuplicates(["key", "at"]))
    in_blocks, unsure = _compared(_parts(around, BLOCK))
    close = unsure.join(around.select("key", "at", "first", "data"), ["key", "at"])
    single, _ = _compared(_parts(close, 1))
    return found.union(in_blocks).union(single)


def remove_repeats(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each document as ``doc``, with ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte that lies in a string of LENGTH bytes which also starts
    elsewhere, in the same document or another one, is removed. A null text
    counts as empty.
    """
    ranges = repeated_ranges(documents, batches).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), _key())
    text = F.encode(F.coalesce("doc.text", F.lit("")), "UTF-8").alias("text")  # after the join, which moves each text once
    rows = rows.join(ranges, "key", "left").select("doc", text, F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, starts, stops):
            if a is None:
                out.append((text, len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, np.asarray(a, np.int64), 1)
            np.add.at(edges, np.asarray(b, np.int64) + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), n_spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return rows.select("doc", cut("text", "starts", "stops").alias("out")).select("doc", "out.*")
