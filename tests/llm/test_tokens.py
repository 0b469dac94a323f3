"""Tokenizers, token counts and packing against their libraries and plain versions."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm.byte_bpe import byte_of_character, load_encoder
from gaugeflow.llm.packing import WINDOW, best_fit, cut_documents, pack_documents
from gaugeflow.llm.storage import tokenizer_text
from gaugeflow.llm.token_counts import LongestMatch, count_tokens
from gaugeflow.llm.word_bpe import decode_documents, encode_documents, load_tokenizer

SCHEMA = "doc_id long, text string, start string"  # another column named like one of the results
PARTS = [" ", "  ", "\n", "\t", "a", "B", "é", "Σ", "İ", "ß", "1", "²", "\u00a0", "\x1c", "\x85", "'s", "'", "<|endoftext|>",
         "中", "🙂", "\u0301", "\r", "\0", "\u200b", "the", "Wörter"]


def odd_texts(count: int = 3000) -> list[str]:
    choose = random.Random(1)
    return ["".join(choose.choices(PARTS, k=choose.randint(0, 12))) for _ in range(count)] + ["ab" * 400, "x " * 900]


@pytest.mark.parametrize("name, load", [("byte_bpe_50k.json", load_encoder),
                                        ("word_bpe_49k.json", lambda text: load_tokenizer(text).known)])
def test_ids_are_those_of_the_library(name, load):
    text = tokenizer_text(name)
    library, texts = Tokenizer.from_str(text), odd_texts()
    for given, ids in zip(texts, load(text).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(given, add_special_tokens=False).ids, repr(given)


def test_documents_decode_as_the_library_does(spark):
    text = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = [(1, None, "x"), (2, "", "x"), (3, "It's  Öl, <|endoftext|>!", None), (3, "It's  Öl, <|endoftext|>!", None)]
    found = decode_documents(encode_documents(spark.createDataFrame(rows, SCHEMA), text), text).collect()
    assert len(found) == 4
    for row in found:
        ids = library.encode(dict((r[0], r[1]) for r in rows)[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_longest_match_counts_like_a_plain_search():
    choose = random.Random(2)
    tokens = {tuple(choose.choices("abc", k=choose.randint(1, 4))) for _ in range(12)}
    automaton = LongestMatch(tokens)
    for _ in range(2000):
        word, at, count = choose.choices("abcd", k=choose.randint(1, 9)), 0, 0
        while at < len(word) and count >= 0:
            size = max((n for n in range(1, 5) if at + n <= len(word) and tuple(word[at:at + n]) in tokens), default=0)
            at, count = at + size, count + 1 if size else -1
        assert automaton.count(word) == (count if count > 0 else 1), (tokens, word)


def test_texts_without_words_have_no_tokens(spark):
    docs = spark.createDataFrame([(1, None, ""), (2, " \n", ""), (3, "the the", "")], SCHEMA)
    counts = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(docs, tokenizer_text("word_bpe_49k.json")).collect()}
    assert counts == {1: (0, 0), 2: (0, 0), 3: (2, 2)}


def test_tokens_fit_the_end_of_a_word_only_with_its_mark(spark):
    tokenizer = tokenizer_text("word_bpe_49k.json")
    byte = byte_of_character()
    vocabulary = {(bytes(byte[c] for c in t.removesuffix("</w>")), t.endswith("</w>")) for t in json.loads(tokenizer)["model"]["vocab"]}
    choose = random.Random(12)
    words = ["für", "übergrößen", *("".join(choose.choices("aeinrstüéñç中", k=choose.randint(1, 12))) for _ in range(500))]

    def plain(word: bytes) -> int:
        at = count = 0
        while at < len(word):
            at = max(end for end in range(at + 1, len(word) + 1) if (word[at:end], end == len(word)) in vocabulary)
            count += 1
        return count

    found = count_tokens(spark.createDataFrame([(i, word, "") for i, word in enumerate(words)], SCHEMA), tokenizer)
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == {i: plain(word.encode()) for i, word in enumerate(words)}
    assert plain("für".encode()) == 3
    assert count_tokens(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_packed(spark, space):
    tokenizer, text = tokenizer_text("byte_bpe_50k.json"), "a" + space * 1_000_000 + "b"
    pieces = cut_documents(spark.createDataFrame([(1, text, "")], SCHEMA), tokenizer).orderBy("start").collect()
    ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
    assert ids == [*Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids, 0]


def test_best_fit_places_like_a_plain_search():
    choose = random.Random(3)
    for _ in range(30):
        lengths = sorted((choose.randint(1, 50) for _ in range(choose.randint(1, 80))), reverse=True)
        rooms: list[int] = []
        for length, (window, offset) in zip(lengths, best_fit(lengths, 50), strict=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                assert rooms[window] == min(fitting)
            else:
                assert window == len(rooms)
                rooms.append(50)
            assert offset == 50 - rooms[window]
            rooms[window] -= length


def test_every_id_is_packed_once(spark):
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "word " * 5000, 4: "a b", 5: "a b", -6: "Ende.\n" * 300}
    docs = spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)
    pieces, library = cut_documents(docs, tokenizer).collect(), Tokenizer.from_str(tokenizer)
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    packed = pack_documents(docs, tokenizer).toPandas()
    assert len(packed) == len(pieces)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= WINDOW
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
