"""Long passages that repeat across documents, from a sparse suffix array.

A suffix starts at every minimiser: a position whose word group has the least
hash among ``STRIDE`` neighbouring ones. The choice depends on the text alone, so
a passage of at least ``LEAST_WORDS`` words has a suffix near its start in every
document, at the same word. Suffixes are brought together by their first
``HEAD`` words, which lie inside the passage. Those with equal heads in different
documents are extended to the left and right: each of the ``STRIDE`` ways to lay
``LEAST_WORDS`` words over the suffix is sorted and compared with its neighbours.

Suffixes that a task sees several times with equal surroundings are settled there;
one of them goes on. Suffixes whose head is in more than ``COMMON`` places are not
grouped: a task gives each window of ``LEAST_WORDS`` words around them once for a block
of texts, and those of several documents are found by an aggregate and a join. So a
passage in very many documents makes no large group, whatever stands around it.

NULL, empty and short texts repeat nothing. Rows that share an id are one document:
a passage has to occur under two ids. Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bits import bit_table, may_contain
from quarry.llm.words import Words, blocks, hash_words, ngrams, run_hashes
from quarry.session import materialize

LEAST_WORDS = 50
STRIDE = 16
HEAD = LEAST_WORDS - STRIDE + 1
GROUP = 8
#: Suffixes that are sorted together in one group, about.
BUCKET_ROWS = 200_000
#: Most places of a head whose suffixes are sorted in one group.
COMMON = 10_000


def suffixes(words: Words) -> np.ndarray:
    """Positions of the minimisers that have at least ``HEAD`` words after them."""
    if len(words.hashes) < HEAD:
        return np.empty(0, np.int64)
    order = run_hashes(words.hashes, np.arange(len(words.hashes) - GROUP + 1), GROUP)
    if len(order) < STRIDE:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(order, STRIDE).argmin(axis=1)
    start = np.arange(len(least))
    end = np.repeat(words.rows[1:], words.counts)
    inside = start + STRIDE + GROUP - 1 <= end[: len(start)]
    at = np.unique((start + least)[inside])
    return at[at + HEAD <= end[at]]


def _heads(batches):
    for batch in blocks(batches):
        words = hash_words(batch.column("text"))
        at = suffixes(words)
        marks = batch.column("mark").take(pa.array(np.searchsorted(words.rows, at, "right") - 1))
        yield pa.RecordBatch.from_arrays([pa.array(run_hashes(words.hashes, at, HEAD).view(np.int64)), marks], ["head", "mark"])


def _surroundings(shared, common, buckets: int):
    def emit(batches):
        for batch in blocks(batches):
            words = hash_words(batch.column("text"))
            at = suffixes(words)
            head = run_hashes(words.hashes, at, HEAD)
            keep = may_contain(shared.value, head)
            if common is not None:
                keep &= ~may_contain(common.value, head)
            at, head = at[keep], head[keep]
            row = np.searchsorted(words.rows, at, "right") - 1
            ways = np.zeros((len(at), STRIDE), np.uint64)
            for left in range(STRIDE):
                start = at - left
                fits = (start >= words.rows[row]) & (start + LEAST_WORDS <= words.rows[row + 1])
                ways[fits, left] = run_hashes(words.hashes, start[fits], LEAST_WORDS) | np.uint64(1)
            mark = batch.column("mark").to_numpy()[row]
            # equal surroundings in several documents of this block: all ways repeat
            _, first, of = np.unique(np.c_[head, ways], axis=0, return_index=True, return_inverse=True)
            of = of.ravel()
            settled = np.zeros(len(first), bool)
            np.logical_or.at(settled, of, mark != mark[first][of])
            settled = settled[of]
            goes_on = ~settled
            goes_on[first] = True
            bucket = np.where(goes_on, (head % np.uint64(buckets)).astype(np.int64), -1 - at % buckets)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket), batch.column("id").take(pa.array(row)), pa.array(mark), pa.array(at - words.rows[row]),
                    pa.array(settled), pa.FixedSizeListArray.from_arrays(pa.array(ways.ravel().view(np.int64)), STRIDE).cast(pa.list_(pa.int64())),
                ],
                ["bucket", "id", "mark", "at", "settled", "ways"],
            )

    return emit


def _windows(common):
    """Windows around suffixes with common heads, and the spans that several documents of a block share."""

    def emit(batches):
        for batch in blocks(batches):
            words = hash_words(batch.column("text"))
            at = suffixes(words)
            at = at[may_contain(common.value, run_hashes(words.hashes, at, HEAD))]
            row = np.searchsorted(words.rows, at, "right") - 1
            start = at[:, None] - np.arange(STRIDE)
            fits = (start >= words.rows[row][:, None]) & (start + LEAST_WORDS <= words.rows[row + 1][:, None])
            start = np.unique(start[fits])
            row = np.searchsorted(words.rows, start, "right") - 1
            window = run_hashes(words.hashes, start, LEAST_WORDS)
            mark = batch.column("mark").to_numpy()[row]
            _, first, of = np.unique(window, return_index=True, return_inverse=True)
            settled = np.zeros(len(first), bool)
            np.logical_or.at(settled, of, mark != mark[first][of])
            settled = settled[of]
            goes_on = ~settled
            goes_on[first] = True
            on, done = np.flatnonzero(goes_on), np.flatnonzero(settled)
            breaks = (np.diff(start[done]) != 1) | (np.diff(row[done]) != 0)
            begin, last = done[np.r_[True, breaks][: len(done)]], done[np.r_[breaks, True][: len(done)]]
            of_row = words.rows[row]
            for i, j, name in ((on, on, pa.array(window[on].view(np.int64))), (begin, last, pa.nulls(len(begin), pa.int64()))):
                yield pa.RecordBatch.from_arrays(
                    [
                        name, batch.column("id").take(pa.array(row[i])), pa.array(mark[i]), pa.array(settled[i]),
                        pa.array(start[i] - of_row[i]), pa.array(start[j] - of_row[j] + LEAST_WORDS),
                    ],
                    ["window", "id", "mark", "settled", "start", "end"],
                )

    return emit


def _common_spans(texts: DataFrame, common, id_type: str) -> DataFrame:
    """``(id, start, end)`` of the repeated windows around common heads."""
    schema = f"window bigint, id {id_type}, mark bigint, settled boolean, start bigint, end bigint"
    near = materialize(texts.mapInArrow(_windows(common), schema))
    windows = near.where("window is not null")
    repeated = windows.groupBy("window").agg(F.min("mark").alias("a"), F.max("mark").alias("b"), F.max("settled").alias("s"))
    open_ = windows.where("not settled").join(repeated.where("a <> b or s").select("window"), "window")
    return near.where("window is null").select("id", "start", "end").unionByName(open_.select("id", "start", "end"))


def _extend(key, table):
    """The stretch of each suffix that another document repeats."""
    mark, at = table.column("mark").to_numpy(), table.column("at").to_numpy()
    settled = table.column("settled").to_numpy(zero_copy_only=False)
    ways = table.column("ways").combine_chunks().flatten().to_numpy().reshape(-1, STRIDE)
    left, right = np.full(len(at), -1), np.full(len(at), STRIDE)
    for i in range(STRIDE):
        way = ways[:, i]
        order = np.lexsort((mark, way))
        start = np.flatnonzero(np.r_[True, np.diff(way[order]) != 0])
        size = np.diff(np.append(start, len(order)))
        apart = mark[order][start] != mark[order][start + size - 1]
        # a settled suffix stands for several documents
        apart |= np.logical_or.reduceat(settled[order], start)
        repeated = np.zeros(len(at), bool)
        repeated[order] = np.repeat(apart, size)
        repeated &= way != 0
        left[repeated] = i
        right[repeated & (right == STRIDE)] = i
    found = pa.array(left >= 0)
    return pa.table(
        {"id": table.column("id"), "start": pa.array(at - left), "end": pa.array(at - right + LEAST_WORDS)}
    ).filter(found)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, passages)`` for every id with repeated passages: sorted, disjoint word spans."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("mark")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    heads = texts.select("text", "mark").mapInArrow(_heads, "head bigint, mark bigint")
    heads = heads.groupBy("head").agg(F.min("mark").alias("a"), F.max("mark").alias("b"), F.count("*").alias("n"))
    heads = materialize(heads.where("a <> b").select("head", "n"))
    often = F.col("n") > COMMON
    grouped, n_common = heads.agg(F.sum(F.when(~often, F.col("n"))), F.count_if(often)).first()
    buckets = 1 + (grouped or 0) // BUCKET_ROWS
    common = bit_table(heads.where(often).select("head")) if n_common else None
    schema = f"bucket bigint, id {id_type}, mark bigint, at bigint, settled boolean, ways array<bigint>"
    near = texts.mapInArrow(_surroundings(bit_table(heads.select("head")), common, buckets), schema)
    spans = near.groupBy("bucket").applyInArrow(_extend, f"id {id_type}, start bigint, end bigint")
    if n_common:
        spans = spans.unionByName(_common_spans(texts, common, id_type))
    span = F.struct("start", "end")

    def join(done, s):
        last = F.get(done, F.size(done) - 1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(wider))
        return F.when((F.size(done) > 0) & (last["end"] >= s["start"]), joined).otherwise(
            F.concat(done, F.array(s))
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    passages = F.aggregate(F.sort_array(F.collect_set(span)), none, join)
    return spans.groupBy(F.col("id").alias(id_col)).agg(passages.alias("passages"))


def document_repeats(spark, data_dir: str) -> DataFrame:
    """Every document with the passages of 50 words or more that other documents share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return docs.select("doc_id").join(find_repeats(docs), "doc_id", "left").select(
        "doc_id", F.coalesce(words, F.lit(0)).alias("n_repeated_words"), "passages"
    )
