"""Languages, phrases and filter audits against plain brute-force versions, on rows built here.

All texts below are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import filter_audit, languages, phrases, quality, queries, toxicity

CLASHING = "language string, rank int, part string, unit string, n long, share double, first_id long, digest string"
CLASH = ("x", 1, "y", "z", 2, 0.5, 3, "d")


INTERNAL = ("row", "judged_host", "judged_rate", "n_docs", "n_failed", "label", "labelled_id", "labelled_text", "text_id",
            "terms", "toxicity", "quality", "n", "total", "cell", "component", "node", "fingerprint")


def test_columns_may_have_the_names_that_operators_use_inside(spark):
    texts = ["some good words here"] * 30 + ["awful insult"] * 30
    docs = spark.createDataFrame([(i, t, "web", *INTERNAL) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in INTERNAL))
    judged = quality.judge_documents(docs)
    assert sorted(judged.columns) == sorted(docs.columns) and judged.where("judged_host = 'judged_host'").count() == 60
    labels = docs.select("doc_id", (F.col("doc_id") >= 30).cast("int").alias("toxic"), *[c for c in INTERNAL])
    scored = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), docs)
    assert sorted(scored.columns) == sorted(docs.columns)
    assert scored.where("(toxicity >= 0.5) = (doc_id >= 30)").count() == 60


# Filter audits

def test_union_sizes_match_sets():
    rng = random.Random(3)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(rng.randint(0, 5))]
        sizes = filter_audit.union_sizes(lists)
        for chosen in range(1 << len(lists)):
            assert sizes[chosen] == len(set().union(*(x for i, x in enumerate(lists) if chosen >> i & 1)))


def test_gallop_finds_the_first_posting_at_a_bound():
    postings = sorted(random.Random(1).sample(range(1000), 200))
    for start in (0, 5, 199):
        for bound in range(postings[start] + 1, 1002, 7):
            assert filter_audit.gallop(postings, start, bound) == next(
                (i for i in range(start, 200) if postings[i] >= bound), 200)


def brute_audit(rows, names, members):
    """rows: (part, set of failed filters, set of groups). The removal in every order, step by step."""
    out, removed_by = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in itertools.permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_by[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    name, len(left), len(gone), sum(name in r[1] for r in mine) - len(gone),
                    sum(r[1] == {name} for r in mine), *[sum(g in r[2] for r in gone) for g in members]]
    return {key: (*value[1:], removed_by[key[0], value[0]]) for key, value in out.items()}


def test_audit_matches_brute_force_with_null_and_repeated_ids(spark):
    rng = random.Random(5)
    names = "ABCD"
    rows = [(rng.choice([None, "", "web", "web", "web", "é"]), {n for n in names if rng.random() < 0.4},
             {g for g in ("good", "toxic") if rng.random() < 0.3}, rng.choice([None, 7, i])) for i in range(300)]
    table = spark.createDataFrame(
        [(p, *[n in failed or None for n in names], "good" in g, "toxic" in g, i, *CLASH) for p, failed, g, i in rows],
        "source string, A boolean, B boolean, C boolean, D boolean, good boolean, toxic boolean, id long, " + CLASHING)
    got = filter_audit.audit_filters(
        table.repartition(5), {n: F.col(n) for n in names}, F.col("source"), F.col("id"),
        {"good": F.col("good"), "toxic": F.col("toxic")}).collect()
    want = brute_audit([(p or "", failed, g) for p, failed, g, _ in rows], names, ("good", "toxic"))
    assert len(got) == len(want) == 3 * math.factorial(4) * 4
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == want


def test_audit_of_an_empty_table_is_empty(spark):
    table = spark.createDataFrame([], "part string, id long")
    assert filter_audit.audit_filters(table, {"A": F.lit(True)}, F.col("part"), F.col("id")).count() == 0


def test_filter_interactions_over_tables(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(210))
    texts = [None, "", "SHOUT", long, long, long + " #", "a " * 300, "a b " * 120 + "X" * 60, long + "\x85"]
    sources = [None, "", "s", "s", "t", "s", "s", "s", "s"]
    spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, source string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    labels = {2: (0, 1), 3: (1, 0), 4: (1, 0), 5: (1, 1), 6: (None, 1)}
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    rows = []
    for i, (t, s) in enumerate(zip(texts, sources)):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed = {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": re.search(r"[#$%&*|]", t),
            "E": t in [x or "" for x in texts[:i]]}.items() if bad}
        quality, toxic = labels.get(i, (0, 0))
        rows.append((s or "", failed, {g for g, on in (("good", quality == 1), ("toxic", toxic == 1)) if on}))
    got = queries.filter_interactions(spark, str(tmp_path)).collect()
    assert got[0].asDict().keys() == {"part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost", "shapley"}
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == brute_audit(rows, "ABCDE", ("good", "toxic"))


# Phrases

def brute_phrases(docs, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in common.items():
            holders = (q for q in common if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * common[q] >= 80 * a for q in holders):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    rng = random.Random(11)
    words = ["the", "Of", "naïve", "new", "york", "city", "日本", "x-1", "a b", "hall"]
    docs = []
    for i in range(160):
        text = []
        for _ in range(rng.randint(0, 60)):
            text.append(rng.choice([*words, "new york city hall", "New York", "the\tOf", f"rare{rng.random()}"]))
            text.append(rng.choice([" ", " ", " ", "  ", ", ", ".", "\r\n", " ! "]))
        docs.append((rng.choice(["en", "en", "en", None, "und", "fr"]), "".join(text)))
    return docs + [("en", None), ("en", ""), ("fr", " \n. "), ("en", "new york " * 900), docs[0], docs[0]]


@pytest.mark.parametrize("shard_words, top", [(1 << 20, 2000), (150, 7)])
def test_phrases_match_brute_force(spark, chatter, shard_words, top):
    docs = spark.createDataFrame([(*d, *CLASH) for d in chatter], "lang string, text string, " + CLASHING).repartition(3)
    got = phrases.find_phrases(docs, min_count=12, top=top, shard_words=shard_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_phrases(chatter, 12, top)
    assert len(want) > 15 and sorted(map(tuple, got.collect())) == want


def test_no_frequent_phrase_gives_an_empty_result(spark):
    for rows in ([], [("en", "one two three")]):
        assert phrases.find_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_index_lists_every_phrase_with_its_count():
    rng = random.Random(2)
    words = [rng.choice([b"a", b"b", b"c", phrases.BREAK]) for _ in range(500)] + [phrases.BREAK]
    index = phrases.PhraseIndex.of_words(words)
    for length, (first, rest, counts, _) in enumerate(index.phrases("en", [], 4), 1):
        texts = [(index.vocabulary[w], *(texts[r] if length > 1 else ())) for w, r in zip(first, first if rest is None else rest)]
        want = Counter(p for p in zip(*[words[i:] for i in range(length)]) if phrases.BREAK not in p)
        assert dict(zip(texts, counts.tolist())) == want


# Languages

SPOKEN = {
    "aa": "the house and the garden stand beside this river where nobody walks in winter".split(),
    "bb": "das haus und der garten stehen neben diesem fluss durch den niemand im winter schwimmt".split(),
    "cc": "la casa y el jardín están junto a este río donde nadie camina en invierno año".split(),
}


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(4)
    rows = [(lang, " ".join(rng.choice(words) for _ in range(30)), *CLASH) for lang, words in SPOKEN.items() for _ in range(40)]
    rows += [(None, "das haus", *CLASH), ("aa", None, *CLASH), ("bb", "", *CLASH)]
    return languages.fit_languages(spark.createDataFrame(rows, "lang string, text string, " + CLASHING).repartition(4))


def test_known_words_speak_by_their_log_frequency(spark):
    rows = [("aa", "one one one two"), ("bb", "two four")]
    model = languages.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    floor = math.log(1 / 4) - languages.UNSEEN_PENALTY
    assert dict(*model.evidence("one")) == pytest.approx({0: math.log(3 / 4) - floor})
    assert dict(*model.evidence("two")) == pytest.approx({0: math.log(1 / 4) - floor, 1: math.log(1 / 2) - floor})


def test_unseen_words_fall_back_to_the_longest_known_grams(spoken):
    # Of the five-letter grams of " xinter " only those of "inter" are known.
    assert spoken.evidence("xinter") == [spoken.grams["inter"], spoken.grams["nter "]]
    assert {lang for lang, _ in spoken.grams["inter"]} == {0, 1}
    assert [lang for lang, _ in spoken.evidence("ñ")[0]] == [2] and spoken.evidence("日本") == []


def test_languages_of_odd_texts(spark, spoken):
    texts = [None, "", "123 ½ #!", "HAUS UND GARTEN", "schwimmendem flusse", "日本", "winter " * 50_000, "jardínes añosas"]
    docs = spark.createDataFrame([(i, t, *CLASH) for i, t in enumerate(texts)], "doc_id long, text string, " + CLASHING)
    found = languages.predict_language(spoken, docs)
    assert found.columns == docs.columns[:2] + [c for c in docs.columns[2:]]
    got = {r["doc_id"]: r["language"] for r in found.collect()}
    assert [got[i]["lang"] for i in range(8)] == ["und", "und", "und", "bb", "bb", "aa", got[6]["lang"], "cc"]
    assert got[6]["lang"] in ("aa", "bb") and all(0 <= r["score"] <= 1 for r in got.values())
    assert languages.predict_language(spoken, docs.limit(0)).count() == 0


def test_model_without_labelled_rows_knows_no_language(spark):
    docs = spark.createDataFrame([(None, "some words")], "lang string, text string")
    model = languages.fit_languages(docs)
    assert languages.predict_language(model, docs).first()["language"]["lang"] == "und"


def test_held_out_documents_get_their_language(spark, small_dir):
    found = queries.document_languages(spark, small_dir).where("held_out").join(
        queries.read(spark, small_dir, "documents").where("lang is not null"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double")), F.count("*")).first()
    assert n > 30 and right >= 0.95
