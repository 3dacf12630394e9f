"""Token counts, archives, licences, language model and toxicity against direct versions of each.

All texts and pages below are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import language_model, licenses, tokens, toxicity, warc


# Token counts

def test_spliced_counts_equal_whole_texts():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    rng = random.Random(2)
    parts = ["ab", "  ", "\n", " ", "'re", "é日", "<|endoftext|>", "<|endof", "x" * 30, "12", "?!", " \t ", "　", "👩‍🚀", "\x1c", "\x85", "\u200b", "\xa0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(50, 400))) for _ in range(200)]
    texts += ["a" * 3000, " " * 3000 + "a", "é" * 2000, "<|endoftext|>" * 50]
    for text in texts:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert tokens.count_long_text(tokenizer, text, rng.choice([40, 64, 200]), rng.choice([8, 16])) == whole
        assert tokens.count_texts(tokenizer, [text], {}) == [whole]


def test_token_counts_of_rows(spark):
    texts = [None, "", "Hello <|endoftext|> world", "word " * 9000, "z" * 40000]
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", tokens.token_count(spark, F.col("text")).alias("n")).collect()
    assert {r["i"]: r["n"] for r in rows} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


# Archives

PAGES = [(i, f"http://site/{i}?q=a b\r\nX: é", ("<p>page %d</p>" % (i % 7)) * 20) for i in range(60)] + [
    (100, None, None), (101, "http://x/", ""), (102, "http://x/", "short"), (103, "http://y/", "short"),
    (3, "http://again/", ("<p>page 3</p>") * 20), (104, "u", "Ünïcode\r\n\r\nWARC/1.1\r\n" * 9), (None, "u", "no id " * 50)]


def files_of(folder):
    import pathlib
    return {p.name: p.read_bytes() for p in sorted(pathlib.Path(folder).glob("*.warc.gz"))}


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(4)
    warc.write_archives(pages, f"{scratch_dir}/one", shard_bytes=4000, file_bytes=500)
    rows = warc.read_archives(spark, f"{scratch_dir}/one").collect()
    assert len(rows) == len(PAGES)
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    responses = Counter()
    by_page = defaultdict(list)
    for page_id, _, html in PAGES:
        by_page[page_id].append((html or "").encode())
    for r in rows:
        payload = next(p for p in by_page[r["page_id"]] if hashlib.sha256(p).hexdigest() == r["payload_digest"])
        assert r["payload_bytes"] == len(payload)
        if r["record_type"] == "revisit":
            assert r["refers_to"] == first[payload.decode()] and r["payload"] is None
        else:
            assert r["refers_to"] is None and bytes(r["payload"]) == payload
            responses[payload.decode()] += 1
    assert all(responses[html] == 1 for html in first)
    assert responses["short"] == 2
    # The same pages in another order and layout give the same files.
    warc.write_archives(pages.repartition(7), f"{scratch_dir}/two", shard_bytes=4000, file_bytes=500)
    one, two = files_of(f"{scratch_dir}/one"), files_of(f"{scratch_dir}/two")
    assert one == two and len(one) > 4
    assert len({name[:12] for name in one}) > 1
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in one.values())


def test_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


# Licences

def test_licence_notices(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    rows = [(0, None), (1, ""), (2, "Some prose.\nLICENSED under the Apache  License, Version 2.0"), (3, mit.replace(" ", "\n ")),
            (4, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (5, "licensed under the bridge by night"),
            (6, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("licenses", F.lit(1))
    found = {r["doc_id"]: {f["license"]: f["likeness"] for f in r["licenses"]} for r in licenses.find_licenses(docs).collect()}
    assert found[2] == {"Apache-2.0": 1.0} and found[3] == {"MIT": 1.0}
    assert set(found[4]) == {"MIT", "CC-BY-NC-4.0"}
    assert not found[0] and not found[1] and not found[5] and not found[6]


def test_notices_are_found_amid_other_text(spark):
    # Notices and names made up for the test, around known wordings.
    mit, gpl = licenses.TEMPLATES["MIT"][2], licenses.TEMPLATES["GPL-3.0"][1]
    comment = lambda *parts: "/*\n" + "\n".join(f" * {line}" for part in parts for line in textwrap.wrap(part, 70)) + "\n */"
    rows = [(0, "Copyright 2020 Jane Doe. Licensed under the MIT License.", "MIT"),
            (1, "We were told that all of it was released under the MIT License, and so we went on.", "MIT"),
            (2, comment("Copyright (c) 2020 Jane Doe", mit, "The above notice shall be kept. " * 9), "MIT"),
            (3, comment("frob - turns knobs. Copyright (C) 2020 Jane Doe", gpl, "This program comes without any warranty. " * 9), "GPL-3.0"),
            (4, "word " * 3000 + mit + " word" * 3000, "MIT")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, expected string")
    for r in licenses.find_licenses(docs).collect():
        assert [f["license"] for f in r["licenses"]] == [r["expected"]] and r["licenses"][0]["likeness"] > 0.99


def test_similar_licences_are_told_apart(spark):
    rows = [(name, f"Copyright 2020 Jane Doe\n{text}\nAll else here is our own work.")
            for name, texts in licenses.TEMPLATES.items() for text in texts]
    gpl = licenses.TEMPLATES["GPL-2.0"][1]
    rows.append(("GPL-2.0", gpl.replace("software:", "software;").replace("Foundation,", "Foundation;")))
    found = licenses.find_licenses(spark.createDataFrame(rows, "expected string, text string")).collect()
    assert [[f["license"] for f in r["licenses"]] for r in found] == [[r["expected"]] for r in found]


def test_likeness_is_the_dice_coefficient(spark):
    rng = random.Random(4)
    words = licenses.TEMPLATES["GPL-3.0"][1].split()
    rows = []
    for i in range(40):
        changed = [w if rng.random() > 0.08 else "other" for w in words][:rng.randint(25, 60)]
        rows.append((i, " ".join(changed)))
    found = licenses.find_licenses(spark.createDataFrame(rows, "i int, text string")).collect()
    for r in found:
        own = set(licenses.template_pairs(r["text"]))
        alike = []
        for name, texts in licenses.TEMPLATES.items():
            for known in map(set, map(licenses.template_pairs, texts)):
                like = 2 * len(own & known) / (len(own) + len(known))
                if like >= licenses.MIN_LIKENESS:
                    alike.append((3 * len(own & known) - len(own) - len(known), like, name))
        best = {name: pytest.approx(like) for _, like, name in [max(alike)]} if alike else {}
        assert {f["license"]: f["likeness"] for f in r["licenses"]} == best


# Language model

def direct_partial_matching(training, text, context=4):
    """log10 probability of a text, byte by byte, with the excluded bytes listed."""
    follow = defaultdict(Counter)
    for t in training:
        t = bytes(context) + t
        for i in range(context, len(t)):
            for order in range(context + 1):
                follow[t[i - order:i]][t[i]] += 1
    score, t = 0.0, bytes(context) + text
    for i in range(context, len(t)):
        excluded = set()
        for order in range(context, -1, -1):
            seen = {b: n for b, n in follow[t[i - order:i]].items() if b not in excluded}
            if not seen:
                continue
            room = sum(seen.values()) + len(seen)
            if t[i] in seen:
                score += math.log10(seen[t[i]] / room)
                break
            score += math.log10(len(seen) / room)
            excluded |= set(seen)
        else:
            score -= math.log10(256 - len(excluded))
    return score


def lm_rows():
    rng = random.Random(6)
    words = ["the", "The", "ring", "stone", "é", "x1", "of"]
    texts = [None, "", " ", "\x00\x00 nul"] + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    return [(i, t, i % 4 == 3) for i, t in enumerate(texts + ["unseen Zebra ß words", "the the"])] + [(None, "the end", False)]


def test_scores_match_direct_computation(spark):
    rows = lm_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean").repartition(3)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("out")).collect()}
    assert len(got) == len(rows)
    plain = lambda t: (t or "").encode().lower()
    counts = Counter(w for _, t, out in rows if not out for w in [*plain(t).split(), None])
    n, v = sum(counts.values()), len(counts)
    training = [plain(t) for _, t, out in rows if not out]
    for doc_id, text, out in rows:
        words, r = [*plain(text).split(), None], got[doc_id]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            out, len(words), sum(w in counts for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] == pytest.approx(direct_partial_matching(training, plain(text)), abs=1e-6)


def test_no_texts_or_no_training(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    row = language_model.score_texts(docs, F.lit(True)).first()
    assert row["n_known"] == 0 and row["score"] == pytest.approx(-3 * math.log10(256))
    assert language_model.score_texts(docs.where("doc_id > 1"), F.lit(False)).count() == 0


# Toxicity

def test_pairs_that_are_toxic_together_are_learned(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        # Neither word says anything alone; both or neither do.
        text = " ".join(rng.sample(["sun", "rain", "road", "tree", "lamp"], 3) + ["grumf"] * a + ["blorps"] * b)
        rows.append((i, text, int(a == b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 1200").select("doc_id", "toxic"))
    scored = toxicity.toxicity_score(model, docs.where("doc_id >= 1200")).collect()
    right = sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert right >= 0.95 * len(scored)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "some text", 7)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (9, 0)], "doc_id long, toxic int")
    for of in (labels, labels.where("doc_id = 77")):
        model = toxicity.fit_toxicity(docs, of)
        scored = toxicity.toxicity_score(model, docs).collect()
        assert len(scored) == 3 and all(0 <= r["toxicity"] <= 1 for r in scored)
