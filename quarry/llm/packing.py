"""Documents packed into training sequences of fixed length.

Every task keeps a fixed number of open windows. A document that is longer than
a window first fills whole windows. What remains goes to the open window that it
fills best. If it fits in none, the fullest window is closed: topped up with the
head of the document, or padded if only a few tokens are free. The windows left
open at the end of all tasks are merged, a bounded number of tasks at a time.

A NULL or empty text is its end mark alone. Each input row is packed, also where
ids repeat or are NULL. Texts are read whole, and every token lies in one piece.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import load, vocabulary_file
from quarry.llm.words import blocks
from quarry.session import materialize

LENGTH = 2048
OPEN_WINDOWS = 64
#: A window with fewer free tokens is padded, not topped up with a small piece.
LEAST_PIECE = 16
#: Bytes of text that are tokenized at a time. Workers keep much of the memory that this takes.
TEXT_BYTES = 500_000
#: Tasks whose open windows are merged together.
MERGED_TASKS = 64
END = 1


class _Pieces:
    """Output rows: which part of a document lies where in which sequence."""

    def __init__(self, first_id: int, keep_tokens: bool):
        self.sequence, self.keep_tokens, self.rows = first_id, keep_tokens, []

    def close(self, window: list) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.add(doc_id, start, ids, total, self.sequence, offset, self.keep_tokens)
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id, start, ids, total, sequence, offset, with_tokens):
        data = ids.astype("<u4").tobytes()
        self.rows.append((doc_id, start, len(ids), zlib.crc32(data), total, sequence, offset, data if with_tokens else None))

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    return pa.schema([("id", id_type), *[(n, pa.int64()) for n in names], ("tokens", pa.binary())])


def _pack(path: str, keep_tokens: bool):
    def pack(batches):
        task = TaskContext.get().partitionId()
        pieces, free, windows, schema = _Pieces(task << 32, keep_tokens), [], [], None

        def put(doc_id, start, ids, total):
            while len(ids):
                if len(ids) >= LENGTH:
                    pieces.close([(doc_id, start, ids[:LENGTH], total)])
                    start, ids = start + LENGTH, ids[LENGTH:]
                    continue
                fits = [(room, i) for i, room in enumerate(free) if room >= len(ids)]
                if fits or len(free) < OPEN_WINDOWS:
                    if fits:
                        at = min(fits)[1]
                    else:
                        at = len(free)
                        free.append(LENGTH)
                        windows.append([])
                    windows[at].append((doc_id, start, ids, total))
                    free[at] -= len(ids)
                    ids = ids[:0]
                else:
                    at = min(range(len(free)), key=free.__getitem__)
                    room = free[at]
                    if room >= LEAST_PIECE:
                        windows[at].append((doc_id, start, ids[:room], total))
                        start, ids, room = start + room, ids[room:], 0
                    free[at] = room
                if free and free[at] < (LEAST_PIECE if len(ids) else 1):
                    pieces.close(windows.pop(at))
                    free.pop(at)

        for batch in blocks(batches, size=TEXT_BYTES):
            schema = schema or _schema(batch.schema.field("id").type)
            for doc_id, ids in zip(batch.column("id").to_pylist(), load(path).encode(batch.column("text"))):
                put(doc_id, 0, np.append(ids, np.uint32(END)), len(ids) + 1)
            yield pieces.take(schema)
        for window in windows:
            for doc_id, start, ids, total in window:
                pieces.add(doc_id, start, ids, total, None, task, True)
        if schema:
            yield pieces.take(schema)

    return pack


def _merge(keep_tokens: bool):
    def merge(key, table):
        """Lay open windows end to end and cut them at the sequence length."""
        table = table.sort_by([("offset", "ascending"), ("id", "ascending"), ("start", "ascending")])
        pieces = _Pieces(((1 << 30) + key[0].as_py()) << 32, keep_tokens)
        window, room = [], LENGTH
        for row in table.to_pylist():
            ids, start = np.frombuffer(row["tokens"], "<u4"), row["start"]
            while len(ids):
                window.append((row["id"], start, ids[:room], row["doc_tokens"]))
                start, ids, room = start + room, ids[room:], max(room - len(ids), 0)
                if not room:
                    pieces.close(window)
                    window, room = [], LENGTH
        if window:
            pieces.close(window)
        return pa.Table.from_batches([pieces.take(_schema(table.schema.field("id").type))])

    return merge


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", keep_tokens: bool = True
) -> DataFrame:
    """One row per piece of a document: ``start`` and ``length`` in the document's tokens,
    ``sequence_id`` and ``offset`` where it lies, a checksum, and the little-endian
    32-bit ``tokens`` themselves if ``keep_tokens``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
    )
    packed = materialize(texts.mapInArrow(_pack(tokenizer_path, keep_tokens), schema))
    # an open window's rows have the task's number in place of an offset
    left = packed.where("sequence_id is null").groupBy(F.floor(F.col("offset") / MERGED_TASKS).alias("tasks"))
    pieces = packed.where("sequence_id is not null").union(left.applyInArrow(_merge(keep_tokens), schema))
    return pieces.withColumnRenamed("id", id_col) if keep_tokens else pieces.withColumnRenamed("id", id_col).drop("tokens")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"), keep_tokens=False)
