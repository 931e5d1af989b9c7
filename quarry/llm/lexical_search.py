"""Exact ranked search: the best documents for each of many query texts, by their words.

A word counts the more, the fewer documents hold it; its part of a document's score grows
with its occurrences there, up to a limit, and is less in long documents. All scores are
integers, so they are equal on every machine.

Documents become vectors over the words of the queries. Each task works on segments of
them. There, the postings of a word are ordered by the similarity of their documents to a
few pivot documents and cut into blocks, and each block stores the highest value of every
word among its documents. With a query's weights this gives the most that any document of
the block can score. Blocks are tried from the highest such bound on, and are left out only
where it is below the query's k-th best score so far. Words that together cannot reach that
score need no blocks. A first k-th score comes from a sample of documents; no result depends
on it.

NULL and empty texts hold no words and are never found. Documents without an id count in the
statistics but are never returned; repeated rows are results of their own. Of queries that
share an id the one with the least text counts, and queries without words find nothing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import LETTERS, blocks, hash_words
from quarry.session import materialize

#: Queries and their distinct words in one pass over the documents, at most about.
QUERIES, WORDS = 500, 8_000
#: Entries of a segment's matrix of documents by words.
SEGMENT = 2**24
#: Documents of a posting block, and pivots that order them.
BLOCK, PIVOTS = 16, 16
#: Documents in the sample that gives the first k-th scores.
SAMPLE = 10_000


@dataclass
class Queries:
    """A block of queries: query ``i`` holds ``words[i]`` (places in ``vocabulary``) ``times[i]`` times."""

    ids: list
    vocabulary: np.ndarray
    words: list[np.ndarray]
    times: list[np.ndarray]


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    ids, found, seen = [], [], set()

    def block() -> Queries:
        vocabulary = np.array(sorted(seen), np.uint64)
        pairs = [np.unique(h, return_counts=True) for h in found]
        return Queries(list(ids), vocabulary, [np.searchsorted(vocabulary, h) for h, _ in pairs], [n for _, n in pairs])

    for row in queries.toLocalIterator():
        words = hash_words(pa.array([row.text], pa.string()), LETTERS).hashes
        if len(words):
            ids.append(row.id)
            found.append(words)
            seen.update(words.tolist())
        if len(ids) == QUERIES or len(seen) > WORDS:
            yield block()
            ids, found, seen = [], [], set()
    if ids:
        yield block()


def _vectors(vocabulary: np.ndarray):
    """The number of words of each text, and its counts of words of the vocabulary."""

    def count(batches):
        for batch in blocks(batches):
            words = hash_words(batch.column("text"), LETTERS)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == words.hashes
            place, times = np.unique((words.row_of() * len(vocabulary) + at)[known], return_counts=True)
            row, word = np.divmod(place, len(vocabulary))
            edges = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (word, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.counts), *lists], ["id", "n", "words", "times"])

    return count


def _count_documents(size: int):
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("words").flatten(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": held, "n": total[held]})

    return count


class Scorer:
    """Scores segments of documents and keeps each query's best ones."""

    def __init__(self, queries: Queries, weight: np.ndarray, n_docs: int, n_words: int, least: np.ndarray, k: int):
        self.queries, self.k, self.n_docs, self.n_words = queries, k, n_docs, n_words
        self.rarity = weight
        self.weight = [weight[w] * t.astype(np.float64) for w, t in zip(queries.words, queries.times)]
        self.least = least.copy()
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]

    def values(self, batch: pa.RecordBatch) -> np.ndarray:
        """Each document's value for each word, before the word's weight."""
        n = batch.column("n").to_numpy().astype(object if self.n_docs > 2**36 else np.int64)
        norm = (75 + 25 * n * self.n_docs // self.n_words).astype(np.int64)
        size = batch.column("words").value_lengths().to_numpy()
        row, word = np.repeat(np.arange(len(n)), size), batch.column("words").flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        table = np.zeros((len(n), len(self.queries.vocabulary)), np.int32)
        table[row, word] = 10**9 * times // (1000 * times + 12 * norm[row])
        return table

    def keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add scored documents to a query's best ones and raise its k-th score."""
        good = np.flatnonzero((scores >= self.least[query]) & (scores > 0))
        rows = self.best[query] + [(-int(s), int(i)) for s, i in zip(scores[good], ids[good])]
        self.best[query] = heapq.nsmallest(self.k, rows)
        if len(self.best[query]) == self.k:
            self.least[query] = max(self.least[query], -self.best[query][-1][0])

    def order(self, table: np.ndarray) -> np.ndarray:
        """Each document's place when those nearest to one pivot stand together."""
        scaled = table * self.rarity.astype(np.float32)
        scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
        near = scaled @ scaled[:: max(1, len(table) // PIVOTS)][:PIVOTS].T
        place = np.empty(len(table), np.int64)
        place[np.lexsort((-near.max(axis=1), near.argmax(axis=1)))] = np.arange(len(table))
        return place

    def search(self, ids: np.ndarray, table: np.ndarray) -> None:
        """Score the documents of all blocks that could hold one of a query's best."""
        order = np.argsort(self.order(table))
        ids, table = ids[order], table[order]
        highest = table.max(axis=0)
        asking: dict[int, list[int]] = {}
        for q, (words, weight) in enumerate(zip(self.queries.words, self.weight)):
            most = highest[words] * weight
            by_most = np.argsort(most)
            needed = by_most[np.cumsum(most[by_most]) >= self.least[q]]
            for word in words[needed[most[needed] > 0]].tolist():
                asking.setdefault(word, []).append(q)
        bounds = [[] for _ in self.queries.ids]
        for word, some in asking.items():
            holders = np.flatnonzero(table[:, word])
            others = np.unique(np.concatenate([self.queries.words[q] for q in some]))
            summary = np.maximum.reduceat(table[np.ix_(holders, others)], np.arange(0, len(holders), BLOCK), axis=0)
            for q in some:
                top = summary[:, np.searchsorted(others, self.queries.words[q])] @ self.weight[q]
                bounds[q] += [(t, holders[b * BLOCK : (b + 1) * BLOCK]) for b, t in enumerate(top) if t >= self.least[q]]
        for q, found in enumerate(bounds):
            found.sort(key=lambda b: -b[0])
            done, at, step = np.zeros(len(ids), bool), 0, 2 * self.k
            while at < len(found) and found[at][0] >= self.least[q]:
                docs = np.unique(np.concatenate([rows for top, rows in found[at : at + step] if top >= self.least[q]]))
                docs = docs[~done[docs]]
                done[docs] = True
                self.keep(q, ids[docs], table[np.ix_(docs, self.queries.words[q])] @ self.weight[q])
                at += step

    def result(self) -> pa.RecordBatch:
        rows = [(q, i, -s) for q, best in enumerate(self.best) for s, i in best]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["query", "doc", "score"])


def _search(scorer, blocked: bool):
    """Each task's best documents for every query, by blocks or by scoring all."""

    def search(batches):
        mine = scorer()
        rows = max(1, SEGMENT // len(mine.queries.vocabulary))
        for batch in batches:
            for begin in range(0, len(batch), rows):
                some = batch.slice(begin, rows)
                ids, table = some.column("id").to_numpy(), mine.values(some)
                if blocked:
                    mine.search(ids, table)
                else:
                    for q, (words, weight) in enumerate(zip(mine.queries.words, mine.weight)):
                        mine.keep(q, ids, table[:, words] @ weight)
        yield mine.result()

    return search


def _search_block(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(query, doc, score, rank)`` for the queries of one block, numbered from 0."""
    vectors = texts.mapInArrow(_vectors(queries.vocabulary), "id bigint, n bigint, words array<int>, times array<int>")
    vectors = materialize(vectors.where("n > 0"))
    total = vectors.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    size = len(queries.vocabulary)
    held = np.zeros(size, np.int64)
    counts = vectors.select("words").mapInArrow(_count_documents(size), "word bigint, n bigint")
    for row in counts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        held[row.word] = row.n
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in held.tolist()], np.float64)
    vectors = vectors.where("id is not null and size(words) > 0")

    def best(some: DataFrame, least: np.ndarray, blocked: bool) -> DataFrame:
        scorer = lambda: Scorer(queries, weight, total.docs, total.words, least, k)
        found = some.mapInArrow(_search(scorer, blocked), "query bigint, doc bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    sample = vectors.sample(min(1.0, SAMPLE / max(total.docs, 1)), seed=1)
    least = np.zeros(len(queries.ids))
    for row in best(sample, least, False).where(F.col("rank") == k).collect():
        least[row["query"]] = row.score
    return best(vectors, least, True)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", query_id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(query id, rank, doc id, score)``: the ``k`` best documents of each query, all if fewer score above 0.

    Equal scores go by ascending document id; document ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = asked.schema["id"].dataType.simpleString()
    result = spark.createDataFrame([], f"{query_id_col} {id_type}, rank int, {id_col} bigint, score bigint")
    for block in _query_blocks(asked.groupBy("id").agg(F.min("text").alias("text"))):
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"query bigint, {query_id_col} {id_type}")
        found = _search_block(texts, block, k).join(F.broadcast(ids), "query")
        result = result.unionByName(found.select(query_id_col, "rank", F.col("doc").alias(id_col), "score"))
    return result


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
