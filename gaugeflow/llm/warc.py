"""Web archives: writing captures as WARC records, and reading records back as one nested row per capture.

A capture is a response (or a revisit, which refers to an equal earlier payload) with the request and the
metadata recorded with it.  All work is done by DataFrame expressions; payloads are text in UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

LINE, GAP = "\r\n", "\r\n\r\n"
#: Ends a record and begins the next, whatever the version's last digit.
BOUNDARY = f"{GAP}WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(value: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: each five hexadecimal digits are four of base 32."""
    digest = F.sha1(value)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to`` to rows of ``record_id, payload``.

    Of captures with equal payloads of at least ``least_bytes``, the one with the greatest record_id keeps
    its payload and ``refers_to`` is null; the others refer to it.
    """
    digested = captures.withColumn("payload_digest", sha1_base32(F.col("payload").cast("binary")))
    large = digested.filter(F.octet_length("payload") >= least_bytes)
    originals = large.groupBy("payload_digest").agg(F.max("record_id").alias("original"), F.count("*").alias("copies"))
    # Stored, so that Spark knows its size: where few payloads repeat, the payloads need not be shuffled.
    repeated = stored(originals.filter("copies > 1").drop("copies"), "repeated-payloads")
    marked = digested.join(repeated, "payload_digest", "left")
    other = (F.col("original") != F.col("record_id")) & (F.octet_length("payload") >= least_bytes)
    return marked.withColumn("refers_to", F.when(other, F.col("original"))).drop("original")


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in it become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]+", " "), F.lit(LINE)), F.lit(""))


def record_text(kind: Column, record_id: Column, block: Column, **headers: Column) -> Column:
    """A whole record without the gap that ends it.  Names of further headers have ``_`` for ``-``."""
    lines = [header(f"WARC-{name.replace('_', '-')}", value) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{LINE}"), header("WARC-Type", kind), header("WARC-Record-ID", record_id), *lines,
                    header("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)


def response_text(captures: DataFrame) -> DataFrame:
    """Response and revisit records (``record``) of captures marked by ``mark_revisits``, with ``url`` and ``date``.

    A payload that holds a record boundary itself is written in base 64, and so declared.
    """
    payload, revisit = F.col("payload"), F.col("refers_to").isNotNull()
    encoded = F.contains(payload, F.lit(BOUNDARY))
    body = F.when(revisit, "").when(encoded, F.base64(payload.cast("binary"))).otherwise(payload)
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                     header("Content-Transfer-Encoding", F.when(encoded, "base64")),
                     header("Content-Length", F.octet_length(payload).cast("string")), F.lit(LINE), body)
    return captures.select(record_text(
        F.when(revisit, "revisit").otherwise("response"), F.col("record_id"), block, Target_URI=F.col("url"),
        Date=F.col("date"), Payload_Digest=F.concat(F.lit("sha1:"), "payload_digest"), Refers_To=F.col("refers_to"),
        Profile=F.when(revisit, REVISIT_PROFILE)).alias("record"))


def write_records(records: DataFrame, folder: str) -> None:
    """Writes rows of one ``record`` each into compressed archive files below a new folder."""
    records.select("record").write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder: type, identifiers, http headers and payload.

    ``concurrent_to`` lists all records that a record names as concurrent.  ``payload`` is null for a revisit.  A record that is shorter than it declares ends the job with an error.
    """
    lines = spark.read.option("lineSep", BOUNDARY).text(folder).filter("value != ''")
    parts = lines.select(F.split("value", GAP, 2).alias("parts"))
    heads = F.concat(F.lit("\n"), F.element_at("parts", 1), F.lit(LINE))

    def named(name: str, text: Column = heads) -> Column:
        found = F.regexp_extract(text, rf"(?i)\n{name}:[ \t]*([^\r]*)\r", 1)
        return F.when(found != "", found)

    size = named("Content-Length").cast("long")
    block = F.coalesce(F.try_element_at("parts", F.lit(2)), F.lit(""))
    rows = parts.select(
        named("WARC-Type").alias("type"), named("WARC-Record-ID").alias("record_id"),
        F.regexp_extract_all(heads, F.lit(r"(?i)\nWARC-Concurrent-To:[ \t]*([^\r]+)\r"), F.lit(1)).alias("concurrent_to"), named("WARC-Refers-To").alias("refers_to"),
        named("WARC-Target-URI").alias("url"), named("WARC-Date").alias("date"),
        named("WARC-Payload-Digest").alias("digest"), size.alias("size"), block.alias("block"))
    # The last record of a file still has the gap behind it.
    trimmed = F.when(F.octet_length("block") == F.col("size") + len(GAP), F.expr("left(block, length(block) - 4)"))
    whole = F.when(F.octet_length("block") < F.col("size"), F.raise_error(F.lit("an archive record is cut short")))
    rows = rows.withColumn("block", F.coalesce(whole, trimmed, F.col("block")))
    http = F.col("type").isin("response", "revisit")
    cut = F.split("block", GAP, 2)
    rows = rows.withColumn("http", F.when(http, F.concat(F.lit("\n"), cut[0], F.lit(LINE))))
    body = F.when(http, F.coalesce(F.get(cut, F.lit(1)), F.lit(""))).otherwise(F.col("block"))
    encoded = named("Content-Transfer-Encoding", F.col("http")) == "base64"
    decoded = F.when(encoded, F.unbase64(body).cast("string")).otherwise(body)
    return rows.withColumn("payload", F.when(F.col("type") != "revisit", decoded)).withColumn(
        "payload_bytes", F.coalesce(F.octet_length("payload").cast("long"),
                                    named("Content-Length", F.col("http")).cast("long"))).withColumn(
        "payload_digest", F.coalesce(sha1_base32(F.col("payload").cast("binary")),
                                     F.regexp_replace("digest", "^sha1:", ""))).drop("block", "size", "digest")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its ``requests`` and ``metadata`` records nested in it as arrays.

    A record belongs to a capture if either names the other as concurrent.
    """
    records = stored(records, "archive-records")
    answers = records.filter(F.col("type").isin("response", "revisit"))
    others = records.filter(F.col("type").isin("request", "metadata")).select(
        "type", "concurrent_to", F.col("record_id").alias("other"), F.struct("record_id", "payload").alias("content"))
    naming = others.select(F.explode("concurrent_to").alias("record_id"), "type", "content")
    named = answers.select("record_id", F.explode("concurrent_to").alias("other")).join(others, "other")
    beside = naming.unionAll(named.select("record_id", "type", "content")).groupBy("record_id").agg(
        *(F.sort_array(F.collect_set(F.when(F.col("type") == kind, F.col("content")))).alias(name)
          for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    found = answers.drop("concurrent_to").join(beside, "record_id", "left")
    return found.withColumns({name: F.coalesce(name, F.array()) for name in ("requests", "metadata")})
