"""Encoding and decoding documents with a BPE tokenizer whose tokens mark the end of a word."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.byte_bpe import byte_of_character
from gaugeflow.llm.chunks import KnownWords
from gaugeflow.llm.storage import slices, table, tokenizer_text

#: The rank of a pair that never merges.
NO_MERGE = 1 << 30
#: Words with more symbols are merged with a heap, as scanning all ranks after each merge takes quadratic time.
SHORT_WORD = 100


def merge_short(symbols: list[int], rank: Callable[[int, int], int], merged: list[int]) -> list[int]:
    """Merges a word's symbols: the ranks of neighbours lie in one array that is scanned for the least."""
    ranks = [rank(a, b) for a, b in zip(symbols, symbols[1:])]
    while ranks:
        least = min(ranks)
        if least == NO_MERGE:
            break
        at = ranks.index(least)
        symbols[at] = merged[least]
        del symbols[at + 1], ranks[at]
        if at:
            ranks[at - 1] = rank(symbols[at - 1], symbols[at])
        if at < len(ranks):
            ranks[at] = rank(symbols[at], symbols[at + 1])
    return symbols


def merge_long(symbols: list[int], rank: Callable[[int, int], int], merged: list[int]) -> list[int]:
    """The same merges for a word of any length: pairs wait in a heap, and removed symbols leave gaps."""
    count = len(symbols)
    left, right = [*range(-1, count - 1)], [*range(1, count + 1)]
    waiting = [(rank(a, b), at) for at, (a, b) in enumerate(zip(symbols, symbols[1:]))]
    heapq.heapify(waiting)
    while waiting and waiting[0][0] != NO_MERGE:
        least, at = heapq.heappop(waiting)
        after = right[at]
        if symbols[at] < 0 or after == count or rank(symbols[at], symbols[after]) != least:
            continue  # one of the two has merged meanwhile
        symbols[at], symbols[after] = merged[least], -1
        right[at] = right[after]
        if right[at] < count:
            left[right[at]] = at
            heapq.heappush(waiting, (rank(symbols[at], symbols[right[at]]), at))
        if left[at] >= 0:
            heapq.heappush(waiting, (rank(symbols[left[at]], symbols[at]), left[at]))
    return [symbol for symbol in symbols if symbol >= 0]


class WordBpe:
    """A tokenizer that lower-cases text, drops white space and ends words with a suffix."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        model = content["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.tokens = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, object)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        character = {byte: c for c, byte in byte_of_character().items()}
        self.inner = [vocabulary[character[byte]] for byte in range(256)]
        self.last = [vocabulary[character[byte] + suffix] for byte in range(256)]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.rank = lambda a, b: ranks.get((a, b), NO_MERGE)
        split = next(p for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words: dict[str, bytes] = {}
        self.known = KnownWords(lambda words: map(self.encode_text, words), self.encode_text)

    def encode_word(self, word: str) -> bytes:
        *inner, last = word.encode()
        symbols = [*map(self.inner.__getitem__, inner), self.last[last]]
        merge = merge_short if len(symbols) <= SHORT_WORD else merge_long
        return np.array(merge(symbols, self.rank, self.merged), "<u4").tobytes()

    def encode_text(self, text: str) -> bytes:
        """The ids of any text, as little-endian unsigned 32-bit numbers."""
        if "<" in text and (parts := self.special_pattern.split(text))[1:]:
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode_text(part)
                            for part in parts)
        if text.isascii():
            text = text.lower()
        else:  # letter by letter, as a final sigma stays a plain one
            text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        if len(self.words) > self.known.most:
            self.words.clear()
        ids = []
        for word in self.pattern.findall(text):
            if word not in self.words:
                self.words[word] = self.encode_word(word)
            ids.append(self.words[word])
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, with a space between each two."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer: str) -> WordBpe:
    return WordBpe(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, by the tokenizer with this JSON text.

    A null or empty text has no ids.  Repeated rows stay; other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            encoded = bpe.known.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *[len(ids) // 4 for ids in encoded]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds the ``decoded`` text, special tokens included, to rows of ``doc_id, ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                texts = [bpe.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text that they decode to."""
    tokenizer = tokenizer_text("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(table(spark, sf_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
