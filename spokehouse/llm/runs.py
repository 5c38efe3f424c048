"""Finding passages that repeat over and over: runs of words with a period.

Suffixes of a text are sorted by ever longer parts (1, 2, 4, ... words), so the
occurrences of a part are neighbours in the suffix array. A wavelet tree over
that array finds a part's next occurrence after any position. Blocks of each
dyadic size look for themselves in the window behind them: whatever has a
period repeats its blocks at that distance. Occurrences that overlap form
arithmetic progressions, which are read in one step. Each distance found is a
candidate, and the run around it reaches as far as the words keep matching.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of fewer words don't count.
SHORTEST = 12
#: Words of the smallest blocks. A run of SHORTEST words holds one of them, and its next occurrence, whatever the period.
BLOCK = 4
#: Texts are searched together up to this number of words; a longer text is searched by itself.
TOGETHER = 1 << 18


class WaveletTree:
    """Finds the least value from a bound on in any range of an array."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])
        self.bits = bits

    def successor(self, first: np.ndarray, stop: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each query the least value >= bound within values[first:stop], or 2^62 if there is none."""
        smaller, a, b = np.zeros(len(first), np.int64), first, stop
        for bit, before, zeros in self.levels:
            ones_a, ones_b, up = before[a], before[b], (bound >> bit & 1).astype(bool)
            smaller += np.where(up, b - a - ones_b + ones_a, 0)
            a, b = np.where(up, zeros + ones_a, a - ones_a), np.where(up, zeros + ones_b, b - ones_b)
        none = (smaller >= stop - first) | (bound >> self.bits > 0)
        # The value with that many smaller ones in the range.
        value, left, a, b = np.zeros(len(first), np.int64), np.where(none, 0, smaller), first, stop
        for bit, before, zeros in self.levels:
            ones_a, ones_b = before[a], before[b]
            n_zeros = b - a - ones_b + ones_a
            up = left >= n_zeros
            value |= up.astype(np.int64) << bit
            left = np.where(up, left - n_zeros, left)
            a, b = np.where(up, zeros + ones_a, a - ones_a), np.where(up, zeros + ones_b, b - ones_b)
        return np.where(none, 1 << 62, value)


class Parts:
    """For each dyadic width, ranks of the parts of that many words: equal for equal parts, in the order of the suffix array."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        rank = np.empty(self.n, np.int32)
        rank[order] = np.repeat(starts, np.diff(starts, append=self.n))
        self.ranks, self.sizes = [], []
        width = 1
        while True:
            self.ranks.append(rank)
            self.sizes.append(np.bincount(rank, minlength=self.n).astype(np.int32))
            tied = np.flatnonzero(self.sizes[-1][rank] > 1)
            if not len(tied):
                break
            # Parts that are equal so far are sorted by what follows; behind the end follows -1.
            after = np.full(len(tied), -1, np.int64)
            inside = tied + width < self.n
            after[inside] = rank[tied[inside] + width]
            group = rank[tied].astype(np.int64)
            key = group * (self.n + 1) + after + 1
            order = np.argsort(key, kind="stable")
            group, key = group[order], key[order]
            places = np.arange(len(tied))
            first_equal = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, places, 0))
            first_of_group = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, places, 0))
            rank = rank.copy()
            rank[tied[order]] = group + first_equal - first_of_group
            width *= 2
        self.suffixes = np.empty(self.n, np.int64)
        self.suffixes[rank] = np.arange(self.n)

    def common(self, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
        """The number of words that match from the positions a and b on (step 1), or backwards from those before them (step -1)."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            i, j = (a + length, b + length) if step > 0 else (a - length - (1 << k), b - length - (1 << k))
            inside = (np.minimum(i, j) >= 0) & (np.maximum(i, j) < self.n)
            i, j = np.where(inside, i, 0), np.where(inside, j, 0)
            length += np.where(inside & (self.ranks[k][i] == self.ranks[k][j]), 1 << k, 0)
        return length


def _candidates(parts: Parts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and distances at which the same block occurs again, for every run at least once with its period."""
    level = BLOCK.bit_length() - 1
    if len(parts.ranks) <= level:
        return
    # Only suffixes whose first block occurs again take part.
    repeated = parts.sizes[level][parts.ranks[level][parts.suffixes]] > 1
    before = np.append(0, np.cumsum(repeated))
    tree = WaveletTree(parts.suffixes[repeated], parts.n.bit_length())
    for k in range(level, len(parts.ranks)):
        block = 1 << k
        # Blocks start at every half of their size. In a run of two periods or more, one block ends half a block before
        # the second period does if the period has 3/2 blocks; shorter periods are left to smaller blocks.
        nearest, farthest = 1 if block == BLOCK else 3 * block // 2 - 1, 3 * block - 2
        at = np.arange(0, parts.n, block // 2)
        at = at[parts.sizes[k][parts.ranks[k][at]] > 1]
        rank = parts.ranks[k][at]
        first, stop = before[rank], before[rank + parts.sizes[k][rank]]
        bound = at + nearest
        while len(at):
            found = tree.successor(first, stop, bound)
            near = found <= at + farthest
            at, first, stop, found = at[near], first[near], stop[near], found[near]
            if not len(at):
                break
            gap = tree.successor(first, stop, found + 1) - found
            # Occurrences at most half a block apart go on at equal steps while the words keep that period.
            even = gap <= block // 2
            gap = np.where(even, gap, 1)
            end = np.where(even, found + gap + parts.common(found, found + gap), found + block)
            last = np.minimum(found + (end - block - found) // gap * gap, at + farthest)
            # Distances within one such stretch are multiples of its period, so only the period itself counts.
            same = even & (at + gap + parts.common(at, at + gap) == end)
            yield at[same], gap[same]
            n = np.where(same, 0, (last - found) // gap + 1)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(at, n), np.repeat(found - at, n) + nth * np.repeat(gap, n)
            bound = last + 1


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in a sequence of numbers, by start, then period."""
    parts = Parts(codes)
    found = [np.zeros((3, 0), np.int64)]
    for at, period in _candidates(parts):
        start = at - parts.common(at, at + period, -1)
        length = at + period + parts.common(at, at + period) - start
        long = length >= np.maximum(SHORTEST, 2 * period)
        found.append(np.unique(np.stack([start[long], length[long], period[long]]), axis=1))
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # Multiples of a period span the same words; the smallest one comes first.
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """The runs of each text, given as its words, and the text without their repetitions."""
    sizes = np.array([len(words) for words in texts])
    every = np.empty(sizes.sum(), object)
    every[:] = [word for words in texts for word in words]
    codes, known = pd.factorize(every)
    # Each text's words get numbers of their own, so that nothing matches across texts.
    start, length, period = find_runs(codes + np.repeat(np.arange(len(texts)), sizes) * len(known))
    offsets = np.append(0, np.cumsum(sizes))
    edges = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    runs = np.searchsorted(start, offsets)
    for i, words in enumerate(texts):
        mine = slice(runs[i], runs[i + 1])
        left = words if mine.start == mine.stop else every[offsets[i] : offsets[i + 1]][kept[offsets[i] : offsets[i + 1]]]
        yield start[mine] - offsets[i], length[mine], period[mine], b" ".join(left)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The documents as ``doc``, with ``runs`` and ``collapsed``, the text without repetitions.

    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and
    ``period`` of every longest stretch of at least :data:`SHORTEST` words that
    consists of two or more periods, by start, then period. Of each run the
    first period is kept; the words left are joined by one space. Words are
    what stands between ASCII white space. A null or blank text has no runs and
    an empty ``collapsed``.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, group, size = [], [], 0
            for text in batch:
                words = (text or "").encode().split()
                if group and size + len(words) > TOGETHER:
                    rows.extend(_search(group))
                    group, size = [], 0
                group.append(words)
                size += len(words)
            if group:
                rows.extend(_search(group))
            out = pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])
            yield out.assign(collapsed=out["collapsed"].map(bytes.decode))

    found = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), search("text").alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return found.select("doc", runs.alias("runs"), "found.collapsed")
