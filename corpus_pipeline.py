"""From raw documents to packed training sequences.

Documents without a recognisable language and toxic ones are dropped, one document of each group of near
duplicates stays, and the rest is packed.  Every stage takes what the one before kept, with the columns of
``documents``; the last gives the place of each piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.language import UNDETERMINED, identify_languages, learn_languages
from gaugeflow.llm.near_duplicates import join_similar
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.storage import stored, table, tokenizer_text
from gaugeflow.llm.toxicity import labelled_documents, learn_toxicity, score_toxicity

#: Share of a text's n-grams that its language must contain; shorter texts than this have too few to tell.
KNOWN_SHARE, TELLING_LENGTH = 0.2, 50


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters, and longer ones that resemble no language the documents are labelled with."""
    known = (F.col("_language.lang_pred") != UNDETERMINED) & (
        (F.col("_language.score") >= KNOWN_SHARE) | (F.length("text") < TELLING_LENGTH))
    judged = identify_languages(docs.select("text", F.struct("*").alias("_document")), learn_languages(docs))
    return judged.withColumn("_language", F.struct("lang_pred", "score")).filter(known).select("_document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones among them finds toxic."""
    model = learn_toxicity(stored(labelled_documents(docs, table(spark, sf_dir, "labels")), "labelled"))
    judged = score_toxicity(docs.select("text", F.struct("*").alias("_document")), model)
    return judged.filter("predicted = 0").select("_document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the least document of each class of near duplicates.

    Rows are told apart by a key of their own, as ids may be null or repeated; null ids count as the greatest.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    classes = join_similar(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(F.min(order).alias("least"))
    return rows.join(stored(kept.select("least._row"), "kept"), "_row", "left_semi").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed documents; every stage's rows are written before the next one reads them."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
