"""Token counts by greedy longest match, without building the tokens.

An automaton reads each word once: a trie of the vocabulary in which every node knows where matching goes on
when no longer token fits, and how many tokens are complete by then.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.byte_bpe import byte_of_character
from gaugeflow.llm.storage import slices, table, tokenizer_text

#: Added to the last byte of a word, so that a token with the end mark fits nowhere else.
LAST = 256
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class LongestMatch:
    """Counts the tokens that greedy longest match cuts a word's symbols into."""

    def __init__(self, tokens: Iterable[tuple[int, ...]]):
        self.children: list[dict[int, int]] = [{}]
        whole = set()
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                node = self.children[node][symbol]
            whole.add(node)
        self.failure = [-1] * len(self.children)  # -1: no token fits
        self.popped = [0] * len(self.children)
        level = [0]
        while level:  # by depth, as links lead to shallower nodes
            for parent in level:
                for symbol, node in self.children[parent].items():
                    if node in whole:
                        self.failure[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.failure[parent], self.popped[parent]
                    while at >= 0 and symbol not in self.children[at]:
                        popped += self.popped[at]
                        at = self.failure[at]
                    if at >= 0:
                        self.failure[node], self.popped[node] = self.children[at][symbol], popped
            level = [node for parent in level for node in self.children[parent].values()]

    def count(self, word: Iterable[int]) -> int:
        """The number of tokens in a word; one that no tokens make up counts as a single unknown token."""
        node = count = 0
        for symbol in word:
            while symbol not in self.children[node]:
                count += self.popped[node]
                node = self.failure[node]
                if node < 0 or not node and symbol not in self.children[0]:
                    return 1
            node = self.children[node][symbol]
        while node > 0:
            count += self.popped[node]
            node = self.failure[node]
        return 1 if node < 0 else count


class WordCounts(dict):
    """Words and tokens of what stands between two spaces, remembered for up to ``most`` such strings."""

    def __init__(self, tokenizer: str, most: int = 150_000):
        super().__init__()
        model = json.loads(tokenizer)["model"]
        byte, suffix = byte_of_character(), model["end_of_word_suffix"]
        tokens = [([byte[c] for c in token.removesuffix(suffix)], token.endswith(suffix)) for token in model["vocab"]]
        self.automaton = LongestMatch((*symbols[:-1], symbols[-1] + LAST * ends) for symbols, ends in tokens if symbols)
        self.most = most

    def __missing__(self, part: str) -> tuple[int, int]:
        if len(self) >= self.most:
            self.clear()
        words = WORD_PATTERN.findall(unicodedata.normalize("NFC", part).lower())
        symbols = [word.encode() for word in words]
        value = self[part] = len(words), sum(self.automaton.count((*word[:-1], word[-1] + LAST)) for word in symbols)
        return value


@lru_cache(maxsize=2)
def load_counts(tokenizer: str) -> WordCounts:
    return WordCounts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text, for the vocabulary in a tokenizer's JSON text.

    Words are lower-cased runs of letters, single digits or runs of other signs.  A null or empty text has
    none.  Repeated rows stay; other columns are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_counts(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts = []
            for text in batch.column("text").to_pylist():
                words, tokens = zip(*map(known.__getitem__, text.split(" ")), strict=True)
                counts.append((sum(words), sum(tokens)))
            columns = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
