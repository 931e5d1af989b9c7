"""Draw documents that resemble a target corpus, by importance weights.

Every run of one to three words falls into one of ``BUCKETS`` hash buckets. Counts of
all documents and of all target texts give each bucket a gain, the logarithm of how much
more common it is in the target. A document's weight is the sum of its gains; with a
random but repeatable Gumbel number added, the highest scores are a weighted draw without
replacement.

Exact ranks come from a parallel sort by regular sampling: every partition is sorted
and written as a run, each run gives rows at regular distances, and of these come
splitters that cut the whole order into segments of about equal size. Rows counted for
each segment give its first rank. Only segments with drawn documents are exchanged and
merged. The order ends with a row's place in the runs, so that even very many equal rows
are cut into segments.

NULL and empty texts have no features and weigh 0. Documents of fewer than ``MIN_WORDS``
words or without an id are returned but never drawn. Repeated rows count and rank as
documents of their own. An empty target gives gains that favour rare buckets only.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import crc
from quarry.llm.words import LETTERS, Words, blocks, find_words
from quarry.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
#: Rows that a segment gives to the choice of splitters, about.
SAMPLES = 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def features(text: pa.Array) -> tuple[np.ndarray, Words]:
    """The number of words of each text, and the buckets of its runs of one to three words."""
    data, starts, ends, rows = find_words(text, LETTERS)
    counts, size = np.diff(rows), ends - starts
    word = crc.checksums(_LOWER[data], starts, ends)
    space = np.full(len(word), crc.checksums(np.frombuffer(b" ", np.uint8), np.zeros(1, int), np.ones(1, int))[0])
    spaced = crc.join(space, word, size)
    left = np.repeat(rows[1:], counts) - np.arange(len(word))
    first_row = np.repeat(np.arange(len(counts)), counts)
    phrase, runs, row_of = word, [word], [first_row]
    for more in (1, 2):
        begin, longer = np.flatnonzero(left > more), np.zeros_like(word)
        longer[begin] = crc.join(phrase[begin], spaced[begin + more], size[begin + more] + 1)
        phrase = longer
        runs.append(phrase[begin])
        row_of.append(first_row[begin])
    row_of = np.concatenate(row_of)
    order = np.argsort(row_of, kind="stable")
    buckets = (np.concatenate(runs) % BUCKETS)[order].astype(np.int64)
    return counts, Words(buckets, np.searchsorted(row_of[order], np.arange(len(rows))))


def _count_buckets(batches):
    total = np.zeros(BUCKETS, np.int64)
    for batch in blocks(batches):
        total += np.bincount(features(batch.column("text"))[1].hashes, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts by bucket: one fixed-size table, whatever the corpus."""
    counts = texts.select("text").mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.toLocalIterator():
        total[row.bucket] = row.n
    return total


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    all_docs, all_target = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = [(t + 1.0) * all_docs / ((s + 1.0) * all_target) for s, t in zip(docs.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(doc_id: int, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _score(gain: np.ndarray, seed: int):
    def score(batches):
        for batch in blocks(batches):
            n_words, found = features(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(gain[found.hashes])])
            weight = total[found.rows[1:]] - total[found.rows[:-1]]
            ids = batch.column("id").to_pylist()
            noisy = [None if i is None else w + _noise(i, seed) for i, w in zip(ids, weight.tolist())]
            columns = [batch.column("id"), found.counts, weight, pa.array(noisy, pa.int64()), n_words]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "n_features", "weight", "score", "n_words"])

    return score


def _segments(splitters: np.ndarray):
    """Add the number of splitters before each row in the order of score, id and place."""

    def cut(batches):
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("score", "id", "place")], axis=1)
            score, doc_id, place = np.concatenate([keys, splitters]).T
            order = np.lexsort((place, doc_id, -score))
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order >= len(keys))
            yield batch.append_column("segment", pa.array(segment[: len(keys)]))

    return cut


def draw(
    docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document; ``rank`` is NULL if it is not drawn.

    ``percent`` of the documents that are long enough are drawn. ``id_col`` holds whole
    numbers; both tables have a column ``text_col``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(texts), bucket_counts(target.select(F.col(text_col).alias("text"))))
    scored = texts.mapInArrow(_score(gain, seed), "id bigint, n_features bigint, weight bigint, score bigint, n_words bigint")
    runs = scored.sortWithinPartitions(F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id())
    runs = materialize(runs)
    able = runs.where(f"id is not null and n_words >= {MIN_WORDS}")
    n_able = able.count()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, n_able // (parts * SAMPLES))
    regular = able.where((F.col("place").bitwiseAND((1 << 33) - 1)) % step == step // 2).select("score", "id", "place")
    samples = np.array(regular.orderBy(F.desc("score"), "id", "place").collect(), np.int64).reshape(-1, 3)
    splitters = samples[SAMPLES // 2 :: SAMPLES]
    cut = able.mapInArrow(_segments(splitters), able.withColumn("segment", F.lit(0).cast("bigint")).schema)

    sizes = np.zeros(len(splitters) + 1, np.int64)
    for row in cut.groupBy("segment").count().collect():
        sizes[row.segment] = row["count"]
    first = np.cumsum(sizes) - sizes
    n_drawn = percent * n_able // 100
    used = int(np.searchsorted(first, n_drawn))
    starts = spark.createDataFrame([(i, int(n)) for i, n in enumerate(first[:used])], "segment bigint, before bigint")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id", "place"))
    merged = cut.where(F.col("segment") < used).withColumn("nth", place).join(F.broadcast(starts), "segment")
    rank = F.col("before") + F.col("nth")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    none = F.lit(None).cast("bigint").alias("rank")
    return (
        merged.select(*columns, F.when(rank <= n_drawn, rank).alias("rank"))
        .union(cut.where(F.col("segment") >= used).select(*columns, none))
        .union(runs.where(f"id is null or n_words < {MIN_WORDS}").select(*columns, none))
    )


def benchmark_like_documents(spark, data_dir: str) -> DataFrame:
    """All documents with their weights; of the long ones, 5 in 100 are drawn to resemble the benchmark."""
    return draw(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
