"""Benchmark passages in training documents, found with a positional index.

1. A pass over the documents counts how often each benchmark word occurs.
2. Every benchmark window (13 consecutive words, or a shorter item whole) marks
   its rarest words as anchors.
3. A second pass stores the postings of anchor words: document and position.
   The position of a posting less that of the anchor in its item is where the
   item would start. Anchors that agree on it propose an exact phrase; anchors
   that agree within a few words are a proximity match.
4. Each proposed place is compared with the item word by word.

NULL and empty texts or items have no words and match nothing. Every input row
gives one output row, also where ids repeat or are NULL. Texts are read whole.
Input columns that have the name of an added one are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType
from pyspark.sql.window import Window

from quarry.llm.bits import bit_table, may_contain, maybe_in, split_rows
from quarry.llm.words import LETTERS, blocks, hash_words, ragged
from quarry.session import materialize

WINDOW = 13
ANCHORS = 3
NEAR_WORDS = 4
#: Bytes of text that are hashed at a time; the working arrays take many times as much.
TEXT_BYTES = 400_000


def _item_words(batches):
    for batch in blocks(batches):
        words = hash_words(batch.column("text"), LETTERS)
        terms = pa.ListArray.from_arrays(pa.array(words.rows, pa.int32()), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item"), terms], ["item", "terms"])


def _count_words(known):
    def count(batches):
        for batch in blocks(batches, size=TEXT_BYTES):
            hashes = hash_words(batch.column("text"), LETTERS).hashes
            terms, times = np.unique(hashes[may_contain(known.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(times)], ["term", "n"])

    return count


def _postings(known):
    def index(batches):
        for batch in blocks(batches, size=TEXT_BYTES):
            words = hash_words(batch.column("text"), LETTERS)
            at = np.flatnonzero(may_contain(known.value, words.hashes))
            row = np.searchsorted(words.rows, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.hashes[at].view(np.int64)),
                    batch.column("id").take(pa.array(row)),
                    pa.array((at - words.rows[row]).astype(np.int64)),
                ],
                ["term", "id", "position"],
            )

    return index


def anchors(texts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item, place, term, enough)``: words of items that are among the rarest of a window.

    ``enough`` is the least number of anchors that a matching window has.
    """
    terms = items.select("item", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
    known = bit_table(terms.select("term").distinct())
    counts = texts.select("text").mapInArrow(_count_words(known), "term bigint, n bigint")
    last = F.greatest(F.col("size") - window, F.lit(0))
    first = F.greatest(F.col("place") - window + 1, F.lit(0))
    starts = F.sequence(first, F.least("place", last))
    rarest = Window.partitionBy("item", "start").orderBy("n", "place")
    return (
        terms.join(counts.groupBy("term").agg(F.sum("n").alias("n")), "term", "left")
        .fillna(0, ["n"])
        .withColumn("start", F.explode(starts))
        .withColumn("rank", F.row_number().over(rarest))
        .where(F.col("rank") <= ANCHORS)
        .select("item", "place", "term", F.least("size", F.lit(ANCHORS)).alias("enough"))
        .distinct()
    )


def _verify(columns: list[str], text_col: str, window: int, joins):
    """Compare proposed places with the text; count the words inside matching windows.

    Rows whose mark ``_alone`` is in the table ``joins`` come a second time with their places, and are left out.
    """

    def verify(batches):
        for batch in blocks(batches, text_col, TEXT_BYTES):
            alone = batch.column("_alone")
            again = may_contain(joins.value, pa.compute.fill_null(alone, 0).to_numpy().view(np.uint64))
            batch = batch.filter(pa.compute.or_(alone.is_null(), pa.array(~again)))
            if not len(batch):
                continue
            words = hash_words(batch.column(text_col), LETTERS)
            places = batch.column("_places")
            per_row = pa.compute.fill_null(pa.compute.list_value_length(places), 0).to_numpy(zero_copy_only=False)
            flat = places.flatten()
            row = np.repeat(np.arange(len(batch)), per_row)
            begin, terms = flat.field(0).to_numpy(zero_copy_only=False), flat.field(2)
            size = pa.compute.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64)
            place = np.repeat(np.arange(len(row)), size)
            at = ragged(begin + words.rows[row], size)
            inside = (at >= words.rows[row][place]) & (at < words.rows[row + 1][place])
            same = np.zeros(len(at), bool)
            same[inside] = words.hashes.view(np.int64)[at[inside]] == terms.flatten().to_numpy()[inside]
            # a window matches if all of its words do
            agree = np.concatenate([[0], np.cumsum(same)])
            ends = np.cumsum(size)
            need = np.minimum(size, window)
            starts = ragged(ends - size, size - need + 1)
            of = np.repeat(np.arange(len(size)), size - need + 1)
            full = agree[starts + need[of]] - agree[starts] == need[of]
            starts, of = starts[full], of[full]
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            if len(starts):
                np.add.at(cover, at[starts], 1)
                np.add.at(cover, at[starts] + need[of], -1)
            hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
            found = np.unique(of)
            matched = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row[found], np.arange(len(batch) + 1)), pa.int32()),
                flat.field(1).take(pa.array(found)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(words.counts), pa.array(hit[words.rows[1:]] - hit[words.rows[:-1]]), matched],
                [*columns, "n_words", "n_hit", "_matched"],
            )

    return verify


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows), ``items``
    (sorted ids of the items found, as strings) and ``near_items`` (ids of items whose
    anchor words stand together without the exact phrase).

    ``benchmark`` has the columns ``item_id`` and ``text``.
    """
    docs = docs.drop("n_words", "n_hit", "items", "near_items")
    # rows that share an id but not a text are told apart
    key = F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    items = items.mapInArrow(_item_words, "item string, terms array<bigint>").where(F.size("terms") > 0)
    # equal texts are searched once, for all their ids
    items = items.groupBy("terms").agg(F.collect_set("item").alias("items"))
    items = materialize(items.select(F.xxhash64("terms").alias("item"), "terms", "items"))
    marks = materialize(anchors(texts, items, window))
    known = bit_table(marks.select("term").distinct())
    postings = texts.mapInArrow(_postings(known), "term bigint, id bigint, position bigint")
    begin = F.col("position") - F.col("place")
    meets = postings.join(marks, "term").select("id", "item", begin.alias("begin"), "place", "enough")
    cell = F.floor(F.col("begin") / NEAR_WORDS)
    close = (
        meets.withColumn("cell", F.explode(F.array(cell, cell + 1)))
        .groupBy("id", "item", "cell")
        .agg(F.collect_set(F.struct("begin", "place")).alias("meets"), F.first("enough").alias("enough"))
        .where(F.size(F.array_distinct("meets.place")) >= F.col("enough"))
    )
    begins = F.array_distinct(F.transform("meets", lambda m: m["begin"]))
    exact = F.filter(begins, lambda b: F.size(F.filter("meets", lambda m: m["begin"] == b)) >= F.col("enough"))
    close = close.groupBy("id", "item").agg(F.array_distinct(F.flatten(F.collect_list(exact))).alias("begins"))
    places = F.transform("begins", lambda b: F.struct(b.alias("begin"), F.col("items").alias("items"), F.col("terms").alias("terms")))
    found = (
        close.join(items, "item")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.flatten(F.collect_list(places)).alias("_places"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("_near"))
    )
    found = materialize(found)
    # Most documents have no such place, so their texts stay where they are. The others
    # are written first, so that no task runs two Python workers.
    joins = bit_table(found.select("_id"))
    some = materialize(docs.where(maybe_in(joins, key))).join(found, key == found["_id"], "left").drop("_id")
    joined = some.unionByName(docs.withColumn("_alone", key), allowMissingColumns=True)
    passed = [*docs.columns, "_near"]
    schema = joined.select(*passed).schema
    schema.add("n_words", LongType()).add("n_hit", LongType())
    schema.add("_matched", ArrayType(ArrayType(StringType())))
    none = F.array().cast("array<string>")
    matched = F.flatten("_matched")
    return joined.mapInArrow(_verify(passed, text_col, window, joins), schema).select(
        *docs.columns, "n_words", "n_hit",
        F.sort_array(F.array_distinct(matched)).alias("items"),
        F.sort_array(F.array_except(F.coalesce("_near", none), matched)).alias("near_items"),
    )


#: A document is contaminated if benchmark windows cover a word in 20 of its words.
SHARE = 20


def contaminated():
    return (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that benchmark windows cover too far; all columns stay as they are."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = find_benchmark_passages(texts, benchmark, "id", "text").where(contaminated())
    mark = lambda i, t: F.xxhash64(i, F.coalesce(t, F.lit("")))
    gone = materialize(found.select(mark("id", F.col("text")).alias("mark")).distinct())
    some, rest = split_rows(docs, mark(id_col, F.col(text_col)), gone)
    return rest.unionByName(some.join(gone, mark(some[id_col], some[text_col]) == gone["mark"], "left_anti"))


def document_contamination(spark, data_dir: str) -> DataFrame:
    """For every document, the words and items of the benchmark that it repeats."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
