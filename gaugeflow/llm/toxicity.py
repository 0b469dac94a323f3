"""Toxicity of documents by a learned lexicon, also where its terms are misspelled or only quoted.

Terms are words or word stems that hardly occur outside toxic documents.  A deterministic automaton, the
product of the lexicon's trie with Levenshtein automata, reads each word once and gives the term that it
comes close to.  Each match is then judged with what stands around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugeflow.llm.storage import bounded_sample, fold, slices, stored, table

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 40_000
#: Toxic documents that a term occurs in at least, however many are labelled; rarer ones tell single texts apart.
TERM_DOCUMENTS = 5
#: Contexts with a weight of their own, at most.
CONTEXTS = 50_000
TOXIC_FROM = 0.3
#: Marks the end of a word; a term without it is a stem.
END = "$"
STEM_LENGTH = 4
WORD = re.compile(r"\w+")
#: Words on either side that count as a match's context.
CONTEXT = 3
QUOTES = "\"“”„«»‘’‹›"
#: Toxic and clean documents assumed before any are counted, for a match by its edits.  A misspelling that no
#: clean document came close to is most likely one of the term.
ASSUMED = {0: (4, 1), 1: (2, 1), 2: (1, 1)}
#: The same for matches in quotation marks: others' words are mostly reported, not meant.
ASSUMED_QUOTED = (2, 8)
#: Documents that the overall share of toxic matches counts for in a context's weight.
SMOOTHING = 5


def edits_allowed(term: str) -> int:
    """Misspellings a word is still recognised with; short words and stems have too many neighbours."""
    return 0 if len(term) < 6 or not term.endswith(END) else 1 if len(term) < 11 else 2


class FuzzyLexicon:
    """Finds the term within reach of a word.  States, sets of trie node and edits, are built when first needed."""

    def __init__(self, terms: list[str], most: int = 200_000):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.edits = max(map(edits_allowed, terms), default=0)
        self.most = most
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.found: list[tuple[int, str] | None] = []
        self.next: list[dict[str, int]] = []
        self.words: dict[str, tuple[int, str] | None] = {}
        self._number({0: 0})

    def _number(self, state: dict[int, int]) -> int:
        waiting = [*state]
        while waiting:  # a letter left out costs an edit
            node = waiting.pop()
            for letter, child in self.children[node].items():
                if letter != END and state[node] < min(self.edits, state.get(child, 99) - 1):
                    state[child] = state[node] + 1
                    waiting.append(child)
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.next.append({})
            hits = [(edits, self.ends[n]) for n, edits in state.items()
                    if n in self.ends and edits <= edits_allowed(self.ends[n])]
            self.found.append(min(hits, default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            moves = [(child, edits + (own != letter)) for own, child in self.children[node].items()
                     if own == letter or END not in (own, letter)]
            for child, cost in [*moves, *([(node, edits + 1)] if letter != END else [])]:
                if cost <= self.edits:
                    reached[child] = min(cost, reached.get(child, 99))
        following = self.next[state][letter] = self._number(reached)
        return following

    def match(self, word: str) -> tuple[int, str] | None:
        """The edits to the nearest term and the term itself, or None."""
        if word in self.words:
            return self.words[word]
        if len(self.states) + len(self.words) > self.most:
            self._reset()
        state, best = 0, None
        for letter in word + END:
            state = self.next[state].get(letter) or self._step(state, letter)
            if self.found[state] and (best is None or self.found[state] < best):
                best = self.found[state]
            if not self.states[state]:
                break
        self.words[word] = best
        return best


def matches(lexicon: FuzzyLexicon, text: str) -> Iterator[tuple[str, list[str]]]:
    """Each match in a text: its edits with its term, and its context, the words around it and any quotation marks."""
    text = text.lower()
    if not any(map(lexicon.match, set(WORD.findall(text)))):
        return
    words = [*WORD.finditer(text)]
    for at, word in enumerate(words):
        if found := lexicon.match(word[0]):
            around = words[max(0, at - CONTEXT):at + CONTEXT + 1]
            before = text[max(0, around[0].start() - 1):word.start()]
            after = text[word.end():around[-1].end() + 1]
            quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
            yield f"{found[0]} {found[1]}", ["quoted"] * quoted + [f"near {w[0]}" for w in around if w is not word]


class ToxicityModel:
    """A lexicon, the weight of each of its matches and how much each context excuses."""

    def __init__(self, terms: list[str], counts: dict[str, tuple[int, int]]):
        self.terms = terms
        toxic, clean = counts.get("no match", (0, 0))
        self.without_match = (toxic + 0.1) / (toxic + clean + 1)
        exact = [n for match, n in counts.items() if match.startswith("0 ")]
        toxic, clean = sum(t for t, _ in exact), sum(c for _, c in exact)
        odds = (toxic + 1) / (clean + 1)
        self.weights = {}
        for key, (toxic, clean) in {"quoted": (0, 0), **counts}.items():
            if key[0].isdigit():
                a, b = ASSUMED[int(key[0])]
                self.weights[key] = math.log((toxic + a) / (clean + b))
            else:
                a, b = ASSUMED_QUOTED if key == "quoted" else (0, 0)
                share = odds / (1 + odds)
                ratio = (toxic + a + SMOOTHING * share) / (clean + b + SMOOTHING * (1 - share))
                self.weights[key] = min(0.0, math.log(ratio / odds))
        self.lexicon: FuzzyLexicon | None = None

    def weight(self, match: str, context: list[str]) -> float:
        """The log-odds that a match is abuse."""
        a, b = ASSUMED[int(match[0])]
        near = [self.weights.get(word, 0.0) for word in context if word != "quoted"]
        quoted = self.weights["quoted"] if "quoted" in context else 0.0
        return self.weights.get(match, math.log(a / b)) + quoted + sum(near) / max(1, len(near))

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, 0 to 1, by its worst match."""
        self.lexicon = self.lexicon or FuzzyLexicon(self.terms)
        worst = max((self.weight(*match) for match in matches(self.lexicon, text or "")), default=-50.0)
        return max(self.without_match, 1 / (1 + math.exp(-worst)))


def stems(word: str) -> list[str]:
    """A word's stems and the whole word with its end mark; none for short words."""
    return [(word + END)[:length] for length in range(STEM_LENGTH, min(len(word) + 1, 30) + 1)] if len(word) >= STEM_LENGTH else []


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and stems from rows of ``text, toxic`` that occur in toxic documents and hardly in others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1_000_000)):
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update({term for word in set(WORD.findall(text.lower())) for term in stems(word)})
            terms = [*(found[0] | found[1])]
            yield pa.RecordBatch.from_pydict({"term": terms, "toxic": [found[1][t] for t in terms],
                                              "clean": [found[0][t] for t in terms]})

    terms = labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (totals.get(0, 0) + 1) / (totals.get(1, 0) + 1)
    telling = terms.filter((F.col("toxic") >= TERM_DOCUMENTS) & (odds >= 50))
    return closed_terms({row["term"]: row["toxic"] for row in telling.collect()})


def closed_terms(counts: dict[str, int]) -> list[str]:
    """Drops stems that nearly always go on with the same letter, then terms that a remaining stem covers.

    Whole words that are also recognised misspelled stay beside their stem, which only finds exact beginnings.
    """
    extended = Counter()
    for term, count in counts.items():
        extended[term[:-1]] = max(extended[term[:-1]], count)
    terms: dict[str, None] = {}
    for term in sorted(counts, key=lambda term: (len(term), term)):
        covered = any(term[:n] in terms for n in range(STEM_LENGTH, len(term)))
        if extended[term] < 0.9 * counts[term] and (edits_allowed(term) or not covered):
            terms[term] = None
    return [*terms]


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learns from rows of ``text`` and ``toxic`` (0 or 1), neither null."""
    terms = learn_terms(labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen = [*matches(lexicon, text)]
                # Where a term is written out, what comes near another one proves nothing.
                fewest = min((match[0] for match, _ in seen), default="")
                found[toxic].update({match for match, _ in seen if match[0] == fewest} or {"no match"})
                # Only what stands around the terms themselves tells abuse from quotation.
                found[toxic].update({near for match, context in seen if match[0] == "0" for near in context})
            keys = [*(found[0] | found[1])]
            yield pa.RecordBatch.from_pydict({"feature": keys, "toxic": [found[1][k] for k in keys],
                                              "clean": [found[0][k] for k in keys]})

    counts = labelled.select("text", "toxic").mapInArrow(count, "feature string, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.orderBy(F.col("feature").startswith("near "), F.desc(F.expr("toxic + clean")), "feature")
    kept = counts.limit(3 * len(terms) + CONTEXTS)  # every match, with up to two edits, and then contexts
    return ToxicityModel(terms, {f: (toxic, clean) for f, toxic, clean in kept.collect()})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) to documents with a ``text``.

    A null or empty text gets the score of texts without any match.  Columns of ``docs`` with the new names
    are replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


@F.pandas_udf(LongType())
def least_shingle(texts: pd.Series) -> pd.Series:
    """The least checksum of three words in a row, which near copies mostly share."""
    def least(text: str) -> int:
        words = text.split()
        return min(crc32(" ".join(words[k:k + 3]).encode()) for k in range(max(1, len(words) - 2)))

    return texts.map(least)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, toxic`` of about ``most`` labelled documents at most; their ids are few enough to send everywhere.

    Of copies and most near copies one stays, lest their words pass for terms.
    """
    usable = bounded_sample(labels.select("doc_id", "toxic").filter("toxic in (0, 1)"), "doc_id", most)
    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(usable), "doc_id")
    return texts.withColumn("shingle", least_shingle("text")).dropDuplicates(["shingle"]).select("text", "toxic")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of three quarters of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels").filter(fold("doc_id", 4) != 2)
    model = learn_toxicity(stored(labelled_documents(docs, labels), "labelled"))
    return score_toxicity(docs.withColumn("held_out", fold("doc_id", 4) == 2), model).drop("text")
