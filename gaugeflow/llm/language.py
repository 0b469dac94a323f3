"""The language of a text, by n-grams looked up in the Bloom filters of all languages at once.

The filters are stored bit-sliced: slot s holds one bit per language, so the languages that contain an
n-gram are the bits left after joining its few slots by AND.  A text's language is the one with most of its
n-grams, after taking off those that a filter reports by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import bounded_sample_of_each, fold, slices, table

UNDETERMINED = "und"
#: Labelled documents that a language's n-grams are learned from, at most.
TRAINING_DOCUMENTS = 40_000
#: N-grams per language, at most.
LANGUAGE_NGRAMS = 40_000
SLOTS = 1 << 19
HASHES = 3
#: Share of the highest frequency in any language from which on a language counts an n-gram as its own.
OWN_SHARE = 0.3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else that of a space."""
    return np.array([point if chr(point).isalpha() else 32 for point in range(0x110000)], np.uint64)


def ngrams(text: str) -> np.ndarray:
    """A hash of every four letters in a row, word ends counting as one letter; empty if there is no letter."""
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    points = points[(points != 32) | np.append(points[1:] != 32, True)]
    if len(points) < 3:
        return np.empty(0, np.uint64)
    points = np.append(points, np.uint64(32)) if len(points) == 3 else points
    packed = (points[:-3] << np.uint64(42)) ^ (points[1:-2] << np.uint64(28)) ^ (points[2:-1] << np.uint64(14)) ^ points[3:]
    packed = (packed ^ (packed >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return packed ^ (packed >> np.uint64(33))


class LanguageFilters:
    """Bloom filters of all languages, one byte column per eight languages."""

    def __init__(self, languages: list[str], members: list[np.ndarray]):
        self.languages = languages
        self.bits = np.zeros((SLOTS, -(-len(languages) // 8)), np.uint8)
        for number, own in enumerate(members):
            for slot in self._slots(own):
                self.bits[slot, number // 8] |= 1 << number % 8
        filled = np.array([np.count_nonzero(self.bits[:, n // 8] & (1 << n % 8)) for n in range(len(languages))])
        self.mistaken = (filled / SLOTS) ** HASHES

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams >> np.uint64(20 * n)) % np.uint64(SLOTS) for n in range(HASHES)]

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """The share of n-grams that each language contains, corrected for false positives."""
        first, *rest = self._slots(grams)
        masks = self.bits[first]
        for slot in rest:
            masks &= self.bits[slot]
        bit = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        counts = np.concatenate([np.bincount(column, minlength=256) @ bit for column in masks.T])
        found = counts[:len(self.languages)] / len(grams)
        return np.clip((found - self.mistaken) / (1 - self.mistaken), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        shares = self.shares(grams)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn_languages(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learns each language's n-grams from rows of ``doc_id, text, lang``; null texts and languages are left out.

    Of each language about ``most`` documents are read, so that rare ones keep all of theirs.  A language keeps
    the frequent n-grams that are not much more frequent elsewhere.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 2_000_000)):
            grams: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                grams.setdefault(lang, []).append(ngrams(text))
            for lang, found in grams.items():
                gram, number = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram.view(np.int64), "n": number})

    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = bounded_sample_of_each(usable, "lang", "doc_id", most).select("text", "lang")
    counts = sample.mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ranked = counts.withColumn("rate", rate).withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    ranked = ranked.filter((F.col("rate") >= OWN_SHARE * F.col("highest")) & (F.col("n") > 2))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    own = ranked.withColumn("rank", rank).filter(F.col("rank") <= LANGUAGE_NGRAMS).select("lang", "gram").toPandas()
    groups = {lang: rows.to_numpy(np.int64).view(np.uint64) for lang, rows in own.groupby("lang")["gram"]}
    return LanguageFilters([*groups], [*groups.values()])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the share of the text's n-grams that the language contains.

    A text that is null or has no letter is ``und``, as is any text if no language was learned.  Columns of
    ``docs`` with the new names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([filters.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("_found", predict("text"))
    return found.select("*", "_found.*").drop("_found")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    filters = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop("text")
