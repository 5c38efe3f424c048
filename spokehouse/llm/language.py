"""Telling the language of texts: multinomial naive Bayes over hashed n-grams of characters.

Texts are lower-cased; whatever isn't a letter separates words, by one space.
Every n-gram of up to :data:`LONGEST` characters counts for its hash. A language
gives each hash a probability by how often its texts held it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 15
LONGEST = 4
#: Times that each hash counts as seen before any text is read.
PRIOR = 0.5
#: The model of so many languages takes 64 MB on each executor; more labels than that point to wrong ones.
MOST_LANGUAGES = 500
#: Texts are hashed together up to this number of characters.
TOGETHER = 1 << 20
UNKNOWN = "und"

_SPACE = 32
#: For ASCII characters, whether they separate words.
_SEPARATES = np.array([not chr(c).isalpha() for c in range(128)])


@dataclass(frozen=True)
class Model:
    """``log_probability`` has a row for each of the ``languages`` and a column for each hash."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of the texts, one text after another, and where each text's begin.

    This is a sparse matrix of texts by hashes, whose entries are all one.
    """
    lowered = [f" {text.lower()} " for text in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(_SEPARATES[np.minimum(chars, 127)] & (chars < 128), _SPACE, chars).astype(np.uint64)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    # The first of several spaces stays, and each text's first character, which is one.
    kept = np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE) | (text[1:] != text[:-1]))[: len(chars)]
    chars, text = chars[kept], text[kept]
    grams = np.zeros((len(chars), LONGEST), np.uint16)
    h = np.zeros(len(chars), np.uint64)
    for n in range(LONGEST):
        # The n-gram that ends at each character. Where it would begin in an earlier text, the part in this one counts again.
        within = text == np.append(np.full(n, -1), text)[: len(text)]
        earlier = np.append(np.zeros(n, np.uint64), chars)[: len(chars)]
        h = np.where(within, (h ^ (earlier + np.uint64(n + 1))) * np.uint64(0x9E3779B97F4A7C15), h)
        grams[:, n] = (h ^ (h >> np.uint64(29))) >> np.uint64(17) & np.uint64(HASHES - 1)
    return grams.ravel(), np.searchsorted(text, np.arange(len(texts) + 1)) * LONGEST


def _groups(texts: pd.Series) -> Iterator[slice]:
    """Slices of texts that are hashed together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def fit(documents: DataFrame) -> Model:
    """Learns from ``text`` and ``lang`` of all documents that have both.

    Each task counts its texts' hashes by language, and the sums are added up
    by Spark. What reaches the driver has one row a language and hash.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts_seen: dict[str, int] = {}
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts_seen[lang] = texts_seen.get(lang, 0) + len(texts)
                sums = seen.setdefault(lang, np.zeros(HASHES, np.int64))
                for group in _groups(texts):
                    sums += np.bincount(_hashed(list(texts.iloc[group]))[0], minlength=HASHES)
        for lang, sums in seen.items():
            found = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "hash": np.append(-1, found), "n": np.append(texts_seen[lang], sums[found])})

    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = known.mapInPandas(count, "lang string, hash int, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n"))
    # At most this number of rows is fetched, so that wrong labels can't fill the driver.
    rows = counts.limit(MOST_LANGUAGES * (HASHES + 1) + 1).toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"lang has over {MOST_LANGUAGES} values")
    table = np.zeros((len(languages), HASHES + 1))
    numbers = {lang: i for i, lang in enumerate(languages)}
    table[rows["lang"].map(numbers).to_numpy(int), rows["hash"].to_numpy(int) + 1] = rows["n"]
    texts, table = table[:, 0], table[:, 1:] + PRIOR
    log_probability = np.log(table / table.sum(1, keepdims=True))
    return Model(languages, np.log(texts / max(texts.sum(), 1)), log_probability.astype(np.float32))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """The documents as ``doc``, with ``lang_pred``, the likeliest language of the text, and ``score``, its probability.

    Null texts, texts without a letter and, if nothing was learned, all texts
    are ``und`` with score 0. Of equally likely languages, the first by name is
    chosen.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    if not model.languages:
        return documents.select(doc, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            chosen, score = np.zeros(len(batch), int), np.zeros(len(batch))
            for group in _groups(batch):
                grams, starts = _hashed(list(batch.iloc[group]))
                # Every text has a space at least, so no sum is over nothing.
                sums = [np.add.reduceat(row[grams], starts[:-1], dtype=float) for row in model.log_probability]
                likelihood = np.stack(sums, 1) + model.log_prior
                chosen[group] = likelihood.argmax(1)
                score[group] = 1 / np.exp(likelihood - likelihood.max(1, keepdims=True)).sum(1)
            yield pd.DataFrame({"lang_pred": np.array(model.languages, object)[chosen], "score": score})

    # Texts that nothing can be said of are sent as empty ones.
    rows = documents.select(doc, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    rows = rows.select("doc", "readable", classify(F.when(F.col("readable"), F.col("doc.text")).otherwise("")).alias("found"))
    return rows.select(
        "doc",
        F.when(F.col("readable"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
