"""Exact ranked search for words, by the best position algorithm.

Documents are searched in blocks. A block has a list for each term of the
queries, which holds the documents with that term, highest impact first. All
lists of a query are read in parallel; a document that turns up in one is
looked up in all others at once, so its score is whole. A list's best position
ends its first stretch of documents that were seen, in whichever list. No
document beyond all best positions can score more than the impacts there. Once
that bound lies below the k-th best score, the block is done.

A task keeps its best scores from block to block, so later blocks end sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one pass over the documents answers; more take further passes.
QUERIES = 1000
#: A block has so many documents that its table of terms by documents has about this number of cells.
CELLS = 1 << 24
#: Positions of each list that are read before the first bound is taken; the number doubles from bound to bound.
FIRST_POSITIONS = 64

#: ASCII letters and digits, lower-cased, and all bytes of other characters stand for themselves, the rest for spaces.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: ASCII letters (lower-cased), digits and all characters beyond ASCII; the rest separates."""
    return (text or "").encode().translate(_LETTERS).split()


class Query:
    """The terms of one query: their numbers in the vocabulary, and how much each impact counts."""

    def __init__(self, item: int, numbers: list[int], weights: np.ndarray):
        counts = {t: n for t, n in Counter(numbers).items() if weights[t]}
        self.item = item
        self.terms = np.fromiter(counts, np.int64, len(counts))
        self.factors = weights[self.terms] * np.fromiter(counts.values(), np.int64, len(counts))


def _first_unseen(seen: np.ndarray, rows: np.ndarray, place: int, step: int) -> int:
    """The first position of a list, from ``place`` on, whose document was not seen."""
    while place < len(rows):
        unseen = ~seen[rows[place : place + step]]
        if unseen.any():
            return place + int(unseen.argmax())
        place += step
    return place


class Block:
    """The impact lists of some documents."""

    def __init__(self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, n_terms: int, ids: np.ndarray):
        self.ids = ids
        self.impacts = np.zeros((n_terms, len(ids)), np.int32)
        self.impacts[term, row] = impact
        order = np.lexsort((-impact, term))
        self.rows = row[order]
        self.stops = np.append(0, np.cumsum(np.bincount(term, minlength=n_terms)))

    def search(self, query: Query, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best documents among ``best`` and those of the block; ties go to smaller ids."""
        scores, ids = best
        lists = [self.rows[self.stops[t] : self.stops[t + 1]] for t in query.terms]
        seen = np.zeros(len(self.ids), bool)
        place, depth, step = [0] * len(lists), 0, FIRST_POSITIONS
        while True:
            fresh = np.zeros(len(self.ids), bool)
            for rows in lists:
                fresh[rows[depth : depth + step]] = True
            depth += step
            rows = np.flatnonzero(fresh & ~seen)
            seen[rows] = True
            if len(rows):
                whole = query.factors @ self.impacts[np.ix_(query.terms, rows)]
                if len(scores) == k:
                    rows, whole = rows[whole >= scores[-1]], whole[whole >= scores[-1]]
                scores, ids = np.append(scores, whole), np.append(ids, self.ids[rows])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
            bound = 0
            for i, rows in enumerate(lists):
                place[i] = _first_unseen(seen, rows, place[i], step)
                if place[i] < len(rows):
                    bound += query.factors[i] * int(self.impacts[query.terms[i], rows[place[i]]])
            if bound == 0 or len(scores) == k and bound < scores[-1]:
                return scores, ids
            step *= 2


def _blocks(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int], totals: tuple[int, int]) -> Iterator[Block]:
    n_docs, n_words = totals
    size = max(1, CELLS // max(1, len(vocabulary)))
    term, row, impact, ids = [], [], [], []

    def block() -> Block:
        return Block(*(np.concatenate([np.zeros(0, np.int64), *part]) for part in (term, row, impact)), len(vocabulary), np.array(ids, np.int64))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = terms(text)
            found = np.array([t for t in map(vocabulary.get, words) if t is not None], np.int64)
            if len(found):
                found, tf = np.unique(found, return_counts=True)
                m = 100 - 25 + 25 * len(words) * n_docs // n_words
                term.append(found)
                row.append(np.full(len(found), len(ids)))
                impact.append(1_000_000_000 * tf // (1000 * tf + 12 * m))
                ids.append(doc_id)
            if len(ids) == size:
                yield block()
                term, row, impact, ids = [], [], [], []
    if ids:
        yield block()


def _search_some(documents: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """Answers one group of queries."""
    spark = documents.sparkSession
    split = [(item, terms(text)) for item, text in items]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, words in split for t in words))}
    known = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many documents hold each term; -1 stands for documents with any term, -2 for all words."""
        counts = np.zeros(len(known.value) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                if words:
                    found = {known.value.get(t, -1) for t in words} | {-1}
                    counts[list(found)] += 1
                    counts[-2] += len(words)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"term": np.where(found < len(known.value), found, found - len(counts)), "n": counts[found]})

    totals = documents.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {row["term"]: row["n"] for row in totals.collect()}  # a row for each term of the queries
    n_docs, n_words = totals.get(-1, 0), totals.get(-2, 1)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(vocabulary))]
    weights = np.array(weights, np.int64)
    queries = spark.sparkContext.broadcast([Query(item, [vocabulary[t] for t in words], weights) for item, words in split])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.value)
        for block in _blocks(batches, known.value, (n_docs, n_words)):
            best = [block.search(query, k, found) for query, found in zip(queries.value, best)]
        for query, (scores, ids) in zip(queries.value, best):
            yield pd.DataFrame({"place": query.item, "doc_id": ids, "score": scores})

    return documents.select("doc_id", "text").mapInPandas(search, "place long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the k best documents for each row of ``items`` by its ``text``.

    Only scores above 0 count, and ties go to the smaller id. Null texts have
    no terms. Documents without an id take no part. Items that share an id are
    answered each.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = items.select("item_id", "text").toLocalIterator()
    numbered = enumerate(rows)
    parts = []
    while group := list(islice(numbered, QUERIES)):
        found = _search_some(documents, [(i, row["text"]) for i, row in group], k)
        names = documents.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in group], "place long, item_id long")
        parts.append(found.join(F.broadcast(names), "place"))
    if not parts:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, parts).where("score > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
