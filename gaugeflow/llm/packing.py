"""Packing tokenized documents into training sequences with little padding.

Each document's ids, closed by an end id, are first cut into full windows.  The rests are packed by
best-fit decreasing: longest first, each into the open window that it leaves the least room in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.byte_bpe import load_encoder
from gaugeflow.llm.storage import slices, stored, table, tokenizer_text

WINDOW = 1024
#: Rows packed together by one task; from some thousands on, more hardly save padding.
GROUP_ROWS = 20_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Removes the window with the least room for ``length``; gives its room and number."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what follows lies beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """The window and the offset in it of each length; lengths come in decreasing order, none over ``window``."""
    places, tree, count = [], OpenWindows(window), 0
    for length in lengths:
        found = tree.take_tightest(length)
        if found is None:
            found, count = (window, count), count + 1
        room, number = found
        places.append((number, window - room))
        if room > length:
            tree.add(room - length, number)
    return places


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``window`` ids of every document: ``doc_id, start, length, doc_tokens, ids``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; ``ids`` holds little-endian unsigned
    32-bit numbers.  A null text counts as empty and gives the end id alone.  Repeated rows are cut each on
    its own; other columns of ``docs`` are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            encoded = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids += end_id.to_bytes(4, "little")
                rows += [(doc_id, at // 4, len(ids[at:at + 4 * window]) // 4, len(ids) // 4, ids[at:at + 4 * window])
                         for at in range(0, len(ids), 4 * window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        encoder.forget()  # the worker may go on with other stages

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    ``pieces`` is read twice and must be a stored table.  Its rows are dealt evenly over groups of about
    ``group_rows``, each packed by one task; equal lengths are placed in the order of document and start.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        numbers, offsets = zip(*best_fit(rows["length"].tolist(), window), strict=True)
        return rows.assign(sequence_id=[(key[0] << 32) + n for n in numbers], offset=offsets)[schema.names]

    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids in place of the ids."""
    pieces = cut_documents(docs, tokenizer, window).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), window)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
