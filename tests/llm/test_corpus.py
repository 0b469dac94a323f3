"""Operators on documents, vectors and web archives against brute force, round trips and held-out rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.language import identify_languages, learn_languages
from gaugeflow.llm.near_duplicates import join_similar, ngram_set
from gaugeflow.llm.nearest import nearest_neighbours
from gaugeflow.llm.order_minhash import fingerprint
from gaugeflow.llm.toxicity import FuzzyLexicon, ToxicityModel, learn_toxicity, score_toxicity
from gaugeflow.llm.warc import BOUNDARY, assemble_captures, mark_revisits, read_records, record_text, response_text, write_records


def test_similar_documents_are_those_of_all_pairs(spark):
    choose = random.Random(4)
    texts = []
    for _ in range(12):
        words = [str(choose.randint(0, 999)) for _ in range(120)]
        for _ in range(choose.randint(1, 9)):
            texts.append(" ".join(w if choose.random() > 0.01 else "new" for w in words))
    texts += [None, "", "?!", "short text", "Short, text!"] + [texts[0]] * 4
    sets = [set(ngram_set(t).tolist()) for t in texts]
    near = [[bool(a) and i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = [*range(len(texts))]
    for _ in texts:
        group = [min([group[i], *(group[j] for j, linked in enumerate(near[i]) if linked)]) for i in range(len(texts))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("links", F.lit("x"))
    found = {r["doc_id"]: (r["class_id"], r["links"]) for r in join_similar(docs).collect()}
    assert found == {i: (group[i], sum(near[i])) for i in range(len(texts))}


def test_one_row_of_similar_ones_stays_whatever_its_id(spark):
    rows = [(None, "alone without an id"), (None, "twice without an id"), (None, "twice without an id"), (7, "a repeated row"),
            (7, "a repeated row"), (None, "named once"), (9, "named once"), (8, "named once"), (3, None), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[i] for i in (0, 1, 3, 7, 8, 9)]))


def test_a_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50), (70, 70)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


def test_fingerprints_follow_edits():
    choose = random.Random(5)
    text = " ".join("".join(choose.choices("abcdefghij", k=6)) for _ in range(400))

    def likeness(other):
        a, b = fingerprint(text), fingerprint(other)
        return np.mean([a[k:k + 4] == b[k:k + 4] for k in range(0, len(a), 4)])

    half = len(text) // 2
    assert likeness(text) == 1
    assert likeness(text[:-20] + "x" * 20) > 0.8 > likeness(text[half:] + text[:half]) > likeness(text[::-1])
    assert fingerprint(None) == fingerprint("") != fingerprint("a")


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house stands near river water with many people", "nl": "het huis staat aan de rivier met veel mensen erin"}
    choose, rows = random.Random(6), []
    for doc_id in range(200):
        lang = ["en", "nl"][doc_id % 2]
        rows.append((doc_id, " ".join(choose.choices(words[lang].split(), k=12)), lang, doc_id))
    docs = spark.createDataFrame(rows + [(900, None, "en", 0), (901, "12 !", None, 0)], "doc_id long, text string, lang string, score int")
    filters = learn_languages(docs.filter("doc_id < 100"))
    found = identify_languages(docs.filter("doc_id >= 100"), filters).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["score"] <= 1 for r in found)
    nothing = identify_languages(docs, learn_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_a_rare_language_is_learned_from_all_its_documents(spark):
    texts = {"en": "the house stands near river water", "nl": "het huis staat aan de rivier"}
    rows = [(i, texts["nl" if i % 500 == 0 else "en"], "nl" if i % 500 == 0 else "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(docs, most=100)
    assert filters.languages == ["en", "nl"]
    assert filters.predict("het huis aan de rivier")[0] == "nl" and filters.predict("the river house")[0] == "en"


def edits(a: str, b: str) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, left[j] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_what_is_within_reach():
    lexicon = FuzzyLexicon(["abcab$", "ccbba$", "bbbbbbbbbb$", "aca"])
    choose = random.Random(7)
    for _ in range(4000):
        word = "".join(choose.choices("abc", k=choose.randint(1, 12)))
        near = [(n, t + "$") for t, most in (("abcab", 1), ("ccbba", 1), ("bbbbbbbbbb", 2)) if (n := edits(word, t)) <= most]
        near += [(0, "aca")] if word.startswith("aca") else []
        assert lexicon.match(word) == min(near, default=None), word


def test_abuse_is_told_from_quotation(spark):
    # Invented insults, made up for this test.
    choose, rows = random.Random(8), []
    for doc_id in range(400):
        words = choose.choices("one two three four five six seven eight nine ten".split(), k=20)
        if doc_id % 4 == 0:
            words[choose.randrange(20)] = choose.choice(["grumblord", "snotfink"])
        rows.append((" ".join(words), int(doc_id % 4 == 0)))
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you grumblord", "you grumbllord", "he wrote \"snotfink\" again", "one two", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    abuse, misspelled, quoted, *clean = [r["score"] for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert abuse > 0.9 and misspelled >= 0.3 and quoted < abuse and max(clean) < 0.1
    assert ToxicityModel([], {}).score("anything") < 0.3


def test_rare_abuse_is_learned_however_much_is_labelled(spark):
    # Invented insults, made up for this test; one of them is in 10 of 600 toxic documents.
    rows = [("one two three", 0)] * 1800 + [("four snotfink five", 1)] * 590 + [("six grumblord seven", 1)] * 10
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("you grumblord") > 0.5 > model.score("one two")


def test_misspelled_forms_of_an_inflected_word_are_found(spark):
    # Invented insults and misspellings, made up for this test.
    rows = [("one two three", 0)] * 800 + [("four grumblord five", 1)] * 100 + [("six grumblords seven", 1)] * 60
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(model.score(f"you {word}") > 0.5 for word in ("grumblord", "grumblords", "grumblordish", "grumbllord", "grmblords"))
    assert model.score("you grumble") < 0.3


def test_neighbours_are_mostly_the_nearest(spark):
    vectors = np.random.default_rng(11).normal(size=(2500, 16)).astype(np.float32)
    vectors[1000:1600] = vectors[3]  # a third of all vectors are alike
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, parts=5).toPandas()
    hits, exact = 0, vectors.astype(float)
    for query, rows in found.groupby("query_id"):
        products = exact @ exact[query]
        products[query] = -np.inf
        best = np.lexsort((np.arange(2500), -products))[:20]
        hits += len({*best} & {*rows["vec_id"]})
        assert rows["rank"].tolist() == [*range(1, 21)]
        assert np.allclose(rows["score"], products[rows["vec_id"]])
    assert found["query_id"].nunique() == 25 and hits / 500 >= 0.9
    assert nearest_neighbours(table.limit(3), F.lit(True)).count() == 6
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_captures_come_back_whole(spark, scratch):
    # Made-up pages, one of which holds the text that separates records.
    payloads = ["<p>a</p>", "", f"x{BOUNDARY}1\r\n", "<p>a</p>", "é\r\n\r\nb\r\n\r\n"]
    pages = spark.createDataFrame([(f"<urn:{i}>", p, None if i else "http://a/\r\nb") for i, p in enumerate(payloads)],
                                  "record_id string, payload string, url string").withColumn("date", F.lit("2024-01-01T00:00:00Z"))
    request = pages.limit(1).select(record_text(F.lit("request"), F.lit("<urn:r>"), F.lit("GET /"), Concurrent_To=F.lit("<urn:0>")).alias("record"))
    folder = os.path.join(scratch, "archive")
    write_records(response_text(mark_revisits(pages)).unionAll(request), folder)
    found = {r["record_id"]: r for r in assemble_captures(read_records(spark, folder)).collect()}
    for i, payload in enumerate(payloads):
        row, digest = found[f"<urn:{i}>"], base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (row["payload_digest"], row["payload_bytes"]) == (digest, len(payload.encode()))
        assert (row["payload"], row["refers_to"]) == ((None, "<urn:3>") if i == 0 else (payload, None))
    assert [r["payload"] for r in found["<urn:0>"]["requests"]] == ["GET /"] and found["<urn:1>"]["requests"] == []


def test_captures_hold_all_records_that_either_side_names(spark, scratch):
    # Made-up records: the response names its request, and one metadata record names two responses.
    def record(kind, number, *concurrent):
        links = "".join(f"WARC-Concurrent-To: <urn:{n}>\r\n" for n in concurrent)
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{number}>\r\n{links}Content-Length: 1\r\n\r\nx",)

    rows = [record("response", 1, 3, 4), record("response", 2), record("request", 3, 1), record("request", 4),
            record("metadata", 5, 1, 2), record("metadata", 6, 2), record("response", 7)]
    folder = os.path.join(scratch, "archive")
    write_records(spark.createDataFrame(rows, "record string"), folder)
    found = {r["record_id"][5:-1]: [[o["record_id"][5:-1] for o in r[name]] for name in ("requests", "metadata")]
             for r in assemble_captures(read_records(spark, folder)).collect()}
    assert found == {"1": [["3", "4"], ["5"]], "2": [[], ["5", "6"]], "7": [[], []]}
