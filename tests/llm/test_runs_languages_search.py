"""Periodic runs and ranked search against brute-force versions, and languages by held-out accuracy, on made-up texts."""

import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from spokehouse.llm import language, lexical, runs

WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# A few made-up words of four languages.
LANGUAGES = {
    "de": "über straße möchte nicht schön wieder zwischen größer heute werden".split(),
    "en": "through which should would there knowledge when bright other think".split(),
    "es": "mañana corazón también pequeño donde ciudad llegar nuestro ellos porque".split(),
    "fr": "où déjà toujours être beaucoup quelque français mère voilà ainsi".split(),
}


def all_runs(words):
    """Start, length and period of each run, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)  # multiples of a period span the same words
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _repetitive(rng, n):
    words = []
    while len(words) < n:
        part = [rng.choice("abü") for _ in range(rng.randint(1, 25))]
        words += (part * rng.randint(1, 6))[: rng.randint(1, 80)]
    return rng.choice([" ", "\n", " \t"]).join(words[:n])


def test_runs_match_brute_force(documents):
    rng = random.Random(5)
    texts = [_repetitive(rng, rng.randint(1, 300)) for _ in range(120)]
    texts += [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a " * 5000, "x y " * 20, texts[0], "no word comes twice in this text"]
    got = {r["doc"]["doc_id"]: r for r in runs.collapse_runs(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        expected = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i]["runs"]] == expected, text
        gone = {j for start, length, q in expected for j in range(start + q, start + length)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_runs_across_groups_of_texts(documents, monkeypatch):
    monkeypatch.setattr(runs, "TOGETHER", 50)
    texts = ["a b c " * 9, "a b c " * 9, "d " * 40]
    found = [row for group in [[t.encode().split() for t in texts]] for row in runs._search(group)]
    assert [list(zip(*row[:3])) for row in found] == [[(0, 27, 3)], [(0, 27, 3)], [(0, 40, 1)]]
    assert runs.collapse_runs(documents([])).count() == 0


def _in_language(rng, lang, n):
    return " ".join(rng.choice(LANGUAGES[lang]) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(7)
    rows = [(i, _in_language(rng, lang, rng.randint(4, 60)), lang) for i, lang in enumerate(sorted(LANGUAGES) * 60)]
    rows += [(900, None, "de"), (901, "some text", None), (902, "", "en"), (903, "12 + 34", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(documents.where("doc_id % 3 > 0 OR doc_id >= 900"))
    assert model.languages == sorted(LANGUAGES)
    got = {r["doc"]["doc_id"]: r for r in language.identify(documents, model).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    unseen = [i for i, _, _ in rows[:240] if i % 3 == 0]
    assert sum(got[i]["lang_pred"] == rows[i][2] for i in unseen) >= 0.97 * len(unseen)
    assert [got[i]["lang_pred"] for i in (900, 902, 903)] == ["und"] * 3 and got[901]["lang_pred"] in LANGUAGES


def test_language_without_labels_or_texts(spark, documents):
    docs = documents(["some text", None]).selectExpr("*", "CAST(NULL AS string) AS lang")
    model = language.fit(docs)
    assert [(r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()] == [("und", 0.0)] * 2
    assert language.identify(docs.limit(0), model).count() == 0


def best_documents(texts, items, k):
    docs = {i: TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for i, t in enumerate(texts)}
    n_docs, n_words = sum(map(bool, docs.values())), sum(map(len, docs.values()))
    out = []
    for item, text in items:
        scores = {}
        for t in TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for d in docs.values()) + 1)))
            for i, d in docs.items():
                if t in d:
                    m = 100 - 25 + 25 * len(d) * n_docs // n_words
                    scores[i] = scores.get(i, 0) + w * (10**9 * d.count(t) // (1000 * d.count(t) + 12 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return sorted(out)


def _corpus():
    rng = random.Random(3)
    vocabulary = [f"Wort{i}" for i in range(40)] + ["über", "naïve", "x-y", "A_b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(400)]
    texts += [None, "", "--", *texts[:30]]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 12])))) for i in range(5)]
    return texts, [*items, (5, None), (6, "?"), (7, "unheard of"), (8, items[0][1] + " " + items[0][1])]


@pytest.mark.parametrize("queries", [1000, 2])
def test_search_matches_all_scores(spark, documents, monkeypatch, queries):
    monkeypatch.setattr(lexical, "QUERIES", queries)
    texts, items = _corpus()
    got = lexical.search(documents(texts), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == best_documents(texts, items, 7)


def test_search_in_small_blocks_and_short_stretches(monkeypatch):
    monkeypatch.setattr(lexical, "CELLS", 1000)
    monkeypatch.setattr(lexical, "FIRST_POSITIONS", 2)
    texts, items = _corpus()
    split = [lexical.terms(text) for text in texts]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, text in items for t in lexical.terms(text)))}
    n_docs, n_words = sum(map(bool, split)), sum(map(len, split))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in words for words in split) + 1))) for t in vocabulary])
    blocks = list(lexical._blocks([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})], vocabulary, (n_docs, n_words)))
    assert len(blocks) > 5
    found = []
    for item, text in items:
        query, best = lexical.Query(item, [vocabulary[t] for t in lexical.terms(text)], weights), (np.zeros(0, int),) * 2
        for block in blocks:
            best = block.search(query, 7, best)
        found += [(item, rank, i, s) for rank, (s, i) in enumerate(zip(*best), 1)]
    assert found == best_documents(texts, items, 7)


def test_search_of_nothing(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical.search(documents([]), items).count() == 0
    assert lexical.search(documents([None, "--"]), items).count() == 0
    assert lexical.search(documents(["word"]), items.limit(0)).count() == 0
