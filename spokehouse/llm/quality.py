"""Quality rules: repetition counts, and how far a document's histograms lie from its language's.

Every document gets two histograms: of character classes, and of its
language's most common words. A language's reference histogram is the median
document's, taken over the whole corpus, so that even a large share of junk
doesn't move it. The Jensen-Shannon distance between the two rejects documents
written in capitals, strewn with symbols or made of word lists, provided that
they are long enough for their histograms to mean something.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.common import computed, words

#: The most common words of each language that documents are compared with.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "nicht"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}
#: Distance in bits^0.5, from 0 (equal) to 1 (disjoint).
MAX_CHARACTER_DISTANCE = 0.14
MAX_WORD_DISTANCE = 0.35
#: Documents with fewer words are judged by the base rules alone.
MIN_WORDS = 50
WINDOW = 8


def _count(found: Column) -> Column:
    return F.size(found).cast("long")


def features(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the whole input row), the counts of the quality rules and both histograms.

    A null text counts as empty.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.select("doc", "text", words(F.col("text")).alias("words"), F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("solid"))
    # Each step removes one class from what the step before has left, so later ones read little.
    classes = [r"[\p{L}\p{M}&&[^\p{Lu}]]+", r"\p{Lu}+", r"\p{N}+", r"[#*$%&|<>]+"]
    rows = rows.withColumn("left0", F.col("solid"))
    for i, pattern in enumerate(classes):
        rows = rows.withColumn(f"left{i + 1}", F.regexp_replace(f"left{i}", pattern, ""))
    lengths = [F.length(f"left{i}") for i in range(len(classes) + 1)]
    taken = [(a - b).cast("double") for a, b in zip(lengths, lengths[1:])]
    # Small letters, capitals, symbols, the rest. Digits are left out: phone numbers and keys say nothing about prose.
    by_class = F.array(taken[0], taken[1], taken[3], lengths[-1].cast("double"))
    every = sorted({form for listed in COMMON_WORDS.values() for w in listed for form in (w, w.capitalize())})
    return rows.select(
        "doc", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length("solid").cast("long").alias("word_chars"),
        (lengths[3] - lengths[4]).cast("long").alias("n_symbols"),
        by_class.alias("characters"),
        F.transform(F.filter("words", lambda w: w.isin(every)), F.lower).alias("common"),
    ).transform(computed).transform(_word_histogram)


def _word_histogram(rows: DataFrame) -> DataFrame:
    """Adds ``language``, whose common words are the most frequent in the text (null without any), and their counts."""
    hits = lambda listed: F.size(F.filter("common", lambda w: w.isin(listed)))
    scores = [F.struct(hits(listed).alias("n"), F.lit(name).alias("name")) for name, listed in COMMON_WORDS.items()]
    rows = rows.withColumn("best", F.array_max(F.array(*scores)))
    rows = rows.withColumn("language", F.when(F.col("best.n") > 0, F.col("best.name")))
    listed = reduce(lambda other, item: F.when(F.col("language") == item[0], F.array(*map(F.lit, item[1]))).otherwise(other), COMMON_WORDS.items(), F.lit(None).cast("array<string>"))
    counts = F.transform(listed, lambda k: F.size(F.filter("common", lambda w: w == k)).cast("double"))
    rest = (F.col("n_words") - F.col("best.n")).cast("double")
    return rows.withColumn("common_words", F.concat(counts, F.array(rest))).drop("best", "common")


def repetition(rows: DataFrame) -> DataFrame:
    """Adds ``n_dup_lines`` and ``n_repeat_words`` to rows with ``text``, ``words`` and ``n_words``."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    rows = rows.withColumns({"lines": lines, "hashes": F.transform("words", lambda w: F.xxhash64(w))})
    first = F.sequence(F.lit(0), F.size("words") - WINDOW)
    windows = F.transform(first, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    rows = rows.withColumn("windows", F.when(F.col("n_words") > WINDOW, windows))
    # Only texts that repeat a window sort theirs: equal ones then stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda j: F.get(F.col("sorted"), j)["h"]
    marked = F.transform("sorted", lambda x, j: F.when((x["h"] == near(j - 1)) | (x["h"] == near(j + 1)), x["i"]))
    starts = F.array_sort(F.filter(marked, lambda i: i.isNotNull()))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"].cast("long"),
    )
    return rows.withColumns({
        "n_dup_lines": _count(F.col("lines")) - _count(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }).drop("lines", "hashes", "windows", "sorted")


def _shares(counts: str) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.try_divide(x, total))


def references(documents: DataFrame, text: str = "text") -> DataFrame:
    """``language`` and its reference histograms, one row a language: each bin's median share over all documents."""
    # Short texts count as null instead of being filtered out: a filter would compute all columns a second time.
    long = lambda shares: F.when(F.col("n_words") >= MIN_WORDS, shares)
    rows = features(documents.select(text), text).select("language", long(_shares("characters")).alias("c"), long(_shares("common_words")).alias("w")).transform(computed)
    n_words = len(next(iter(COMMON_WORDS.values()))) + 1
    median = lambda name, n: F.array(*[F.percentile_approx(F.col(name)[i], 0.5) for i in range(n)])
    found = rows.groupBy("language").agg(median("c", 4).alias("reference_characters"), median("w", n_words).alias("reference_words"))
    return found.where("language IS NOT NULL AND reference_characters[0] IS NOT NULL")


def distance(counts: str, reference: str) -> Column:
    """The Jensen-Shannon distance of two histograms, each scaled to sum up to 1."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    each = F.zip_with(_shares(counts), _shares(reference), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(each, F.lit(0.0), lambda a, x: a + x)))


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``doc`` with its counts, distances, ``base_failed`` and ``kept``.

    Repeated rows are judged alike. A text without any common word has no
    language and is compared with the English characters; without a reference
    (an empty or tiny corpus) the base rules decide alone.
    """
    # At most one row for each entry of COMMON_WORDS.
    known = F.broadcast(references(documents, text).withColumnRenamed("language", "compared_with"))
    rows = computed(repetition(computed(features(documents, text))).drop("text", "words"))
    rows = computed(rows.withColumn("compared_with", F.coalesce("language", F.lit("en"))).join(known, "compared_with", "left"))
    rows = rows.withColumns({
        "character_distance": distance("characters", "reference_characters"),
        "word_distance": distance("common_words", "reference_words"),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    })
    rows = computed(rows)
    far = (F.col("n_words") >= MIN_WORDS) & (
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return rows.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "language",
        "character_distance", "word_distance", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
    )


def keep_sound(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns."""
    # Exploding no row or one keeps the optimizer from copying the long verdict into a filter.
    return judge(documents, text).select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")
