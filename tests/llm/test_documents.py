"""Operators over documents against brute-force versions, on small made-up texts with odd ones among them."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from spokehouse.llm import bpe, mixing, near_duplicates, pii, quality, repeats
from spokehouse.llm.common import shared_folder

WORD = re.compile("[^\x20\x09-\x0d]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts(seed=1, n=60):
    rng = random.Random(seed)
    prose = [" ".join(rng.choice(["the", "of", "river", "stone", "Über", "light", "and", "old", "walks", "seven"]) + str(rng.randint(0, 60)) for _ in range(rng.choice([3, 40, 90]))) for _ in range(n)]
    edited = [t.replace("the", "a", 1) for t in prose[:20]]
    return [*prose, *edited, *prose[:5], prose[7] + "\n" + prose[7], None, "", " \n\t ", "one", "x" * 3000, "ab " * 900]


def test_quality_counts(documents):
    texts = _texts()
    got = {r["doc"]["doc_id"]: r for r in quality.judge(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, text = WORD.findall(text or ""), text or ""
        lines = [x for x in text.split("\n") if WORD.search(x)]
        at = collections.defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k : k + 8])].append(k)
        repeated = {j for found in at.values() if len(found) > 1 for k in found for j in range(k, k + 8)}
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_sound_documents_keep_their_columns(documents):
    docs = documents(_texts())
    assert quality.keep_sound(docs).columns == docs.columns
    assert quality.keep_sound(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(documents):
    texts = _texts()
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    docs = documents(texts)
    got = near_duplicates.near_duplicates(docs)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == [(i, len(s), p) for i, (s, p) in enumerate(zip(sets, parent))]
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one(docs).collect()) == sorted(set(parent))


def test_near_duplicates_with_a_repeated_id(documents):
    # Two texts share id 1; only one of them is nearly the text of another document.
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), " ".join(base[1:]), "quite another text of more than five words", "quite another text of more than five words, too"]
    docs = documents(texts).withColumn("doc_id", F.expr("CASE doc_id WHEN 0 THEN 5 WHEN 3 THEN 3 ELSE 1 END"))
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (3, 3), (5, 1)]


def test_variants_that_differ_too_much_are_not_compared(spark):
    # Forty groups of a hundred shingles share one that follows twenty others, so at most eighty can be common; two more meet early.
    rows = [(1, g, 20, 100) for g in range(40)] + [(2, 50, 3, 100), (2, 51, 14, 100)]
    shared = spark.createDataFrame(rows, "token long, grp long, at int, n long")
    assert {r["grp"] for r in near_duplicates._comparable(shared).collect()} == {50, 51}


def test_groups_are_compared_only_within_each_others_reach(spark):
    # Ten of 75 shingles come before the first common one, so 65 can be common, but a set of 100 needs 75. The last two can be similar.
    rows = [(1, 1, 10, 75), (1, 2, 5, 100), (2, 3, 0, 75), (2, 4, 25, 100)]
    shared = spark.createDataFrame(rows, "token long, grp long, at int, n long")
    assert {r["grp"] for r in near_duplicates._comparable(shared).collect()} == {3, 4}


def test_intermediate_tables_are_removed(documents):
    docs = documents(_texts())
    folder = shared_folder(docs).removeprefix("file:")
    tables = lambda: {name for name in os.listdir(folder) if name.startswith("table_")}
    before = tables()
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert tables() == before


def test_repeats_are_removed_whatever_the_batches(documents):
    texts = _texts()
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    for batches in (1, 4):
        got = {r["doc"]["doc_id"]: r for r in repeats.remove_repeats(documents(texts), batches).collect()}
        for i, t in enumerate(data):
            gone = {j for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1 for j in range(k, k + 200)}
            assert got[i]["kept"] == bytes(c for j, c in enumerate(t) if j not in gone)
            assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(gone), sum(j - 1 not in gone for j in gone))


def test_levels_of_suffixes_are_merged_without_a_shuffle(documents):
    rng = np.random.default_rng(8)
    texts = [rng.bytes(300).hex() for _ in range(6)]
    family = repeats.SuffixFamily(4)
    for batch in (texts[:3], texts[2:5], texts[5:]):
        family.add(documents(batch))
    assert [size for size, _ in family.levels] == [2, 1]
    scan = family.repeated[2]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in scan and "Exchange" not in scan
    # Only the third text is in two batches.
    assert {r["key"] for r in family.matches().collect()} == {documents([texts[2]]).select(repeats._key()).first()[0]}


def test_the_index_of_suffixes_can_be_removed(documents):
    docs = documents(["made-up words " * 30])
    folder = shared_folder(docs).removeprefix("file:")
    before = set(os.listdir(folder))
    family = repeats.SuffixFamily(4)
    family.add(docs)
    assert len({n for n in set(os.listdir(folder)) - before if n.startswith("table_")}) == 2
    family.remove()
    assert not {n for n in set(os.listdir(folder)) - before if n.startswith("table_")}


def test_mix_meets_its_targets(documents):
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(3000)]
    docs = documents([" ".join("w" * (i % 90)) if i % 50 else None for i in range(3000)], sources)
    rows = mixing.sized(docs)
    drawn = mixing.copies(rows.select("unit", "source", "size"))
    out = rows.drop("source").join(drawn, "unit").groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum(F.col("copies") * F.col("size")), F.max("copies")).collect()
    total = sum(r[1] for r in out)
    assert abs(sum(r[3] for r in out) - total) < 1e-6 * total
    for _, size, source_size, target, taken, most in out:
        assert size == source_size and target <= 3 * size + 1e-6 and abs(taken - target) < 90 and most <= 3
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_token_ids_equal_those_of_tiktoken_and_decode(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)
    with open(path, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    rng = random.Random(3)
    signs = [*"  \n\t''strevmlld aAé1٢!?.　中", " 's", "'ll", "\r\n"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(500)] + _texts()
    encoded = bpe.encode(documents(texts))
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(texts[r["doc_id"]] or "")
    assert all(bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode() for r in bpe.decode(encoded).collect())


def test_personal_data_patterns_and_further_mentions(documents):
    # All addresses and numbers are made up for the test.
    text = "Call +1 (528) 555-3401 or 555-3401. Mail jo.do@mail.example.com, jo.do@mail or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    found, every = pii.find(text)
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in found] == [
        ("phone", "+1 (528) 555-3401"), ("email", "jo.do@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert "jo.do@mail" in {text[a:b] for a, k, b in every if k == 0}
    docs = documents([text, None, "", "In 2010-2014 there were 1,200 of them."])
    out = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert "jo.do" not in out[0] and "[card]" in out[0] and out[1] is None
    assert out[3] == "In 2010-2014 there were 1,200 of them."


def test_personal_data_is_found_without_any_pattern_match():
    # The numbers are made up for the test.
    number = "+49/30-1234567"
    text = f"Call {number} by 2010. In short: {number}."
    found, every = pii.find(text)
    assert not found and [(pii.KINDS[k], text[a:b]) for a, k, b in every] == [("phone", number)] * 2
    assert [b - a for a, _, b in pii.find("Call +49/30-12345 now.")[1]] == [12]
    for plain in ("COVID-19 and COVID-19, COVID-19 again", "(1) or (2), then (1) and (1)", "It ended 3-1, 2-1, 3-1 and 2-1.", "2010-2014, 2010-2014"):
        assert pii.find(plain) == ([], [])
        assert len(pii.find(f"Jo has the address jo.do@mail.example.com here. {plain}")[1]) == 1


def test_all_further_mentions_are_found_however_many():
    # The address and the number are made up for the test.
    for known, short in (("jo.do@mail.example.com", "jo.do@mail"), ("+1 (528) 555-3401", "555-3401")):
        for n in (1, 2, 3, 7, 20, 200):
            text = f"Write to {known} today. " + f"Or to {short} tomorrow. " * n
            assert len(pii.find(text)[1]) == n + 1, (known, n)


def test_operators_take_an_empty_table(documents):
    none = documents(["x"]).limit(0)
    for result in (near_duplicates.near_duplicates(none), repeats.remove_repeats(none), bpe.encode(none), pii.spans(none)):
        assert result.count() == 0
