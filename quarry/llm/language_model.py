"""Bigram language-model scores from the counts of all training words and bigrams.

The probability of a word after ``v`` is::

    DISCOUNT * unigram(w) + (1 - DISCOUNT) * count(v, w) / count(v)

and ``unigram(w)`` at the start of a text or after a word that training never saw.

Words and bigrams that make up at least ``SHARE`` of all tokens are frequent;
there can be at most ``1 / SHARE`` of either, whatever the corpus holds, so their
counts are broadcast: exact ones of words, and those of bigrams in a log-frequency
Bloom filter, which rounds them to within a tenth. All other words and bigrams go
to shards: a rare word to that of its hash together with the bigrams it is part
of, a rare bigram of frequent words to that of its own. A shard counts exactly
what occurs in training texts and scores it at once. The number of shards follows
the number of tokens, and since its words and bigrams are rare, none fills a
shard. Where both words of a bigram are rare, the count of the first comes from a
join. A shard returns its sums for whole groups of texts at a time, so the rows
between the steps do not multiply with the shards.

A frequent bigram is frequent in at least one part of the corpus. A first pass
proposes the bigrams that are frequent in some part, a second counts those.

NULL and empty texts consist of the end mark alone. Each input row gets its own
score, also where ids repeat. Texts are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bits import bit_table, may_contain
from quarry.llm.count_filter import CountFilter, build_filter
from quarry.llm.words import Words, add_ends, blocks, hash_words, mix
from quarry.session import materialize

SHARE = 1e-6
SMOOTHING = 0.1
DISCOUNT = 0.2
END = 0x5EED0FE2D
#: Keys that a counting task gathers before it sums them up.
PART = 1_000_000
#: Tokens of the corpus for each shard.
SHARD_TOKENS = 4_000_000
#: Texts whose sums travel together, as a power of two.
GROUP_BITS = 12
#: What a rare word's shard gets: the word at the start of a text, after another word, or before a frequent one.
FIRST, AFTER, BEFORE = range(3)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in sorted keys, -1 for others."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Model:
    """Frequent words with their training counts, where a last 0 stands for all others, and frequent bigrams."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    grams: CountFilter | None = None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each frequent word, -1 for others."""
        return _find(self.words, hashes)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.types + 1))

    def odds(self, both: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Bigram part over unigram part of a word's probability, times the count of the word before."""
        return (1 - DISCOUNT) / DISCOUNT * both / self.unigram(second)

    def gain(self, both: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """What a bigram's count adds to the log10 probability of its second word."""
        # a rounded count may exceed that of the first word
        both = np.minimum(both, first)
        return np.log10(1 + self.odds(both, second) / np.maximum(first, 1))


def _tokens(text: pa.Array) -> Words:
    return add_ends(hash_words(text), END)


def _pairs(tokens: Words) -> np.ndarray:
    """Positions of tokens that have a successor in the same text."""
    follows = np.ones(len(tokens.hashes), bool)
    follows[tokens.rows[1:] - 1] = False
    return np.flatnonzero(follows)


def _bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One distinct key for each pair of positions of frequent words."""
    return mix((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64))


def _sum_up(batches, take):
    """Occurrences per key over a whole task: (keys, those in training texts, all, tokens seen).

    ``take`` gives the keys of one block's tokens and their positions. Sums are
    formed every ``PART`` keys, so memory follows the distinct keys.
    """
    parts, fresh, seen = [], 0, 0

    def merge():
        keys, trained, counts = (np.concatenate(x) for x in zip(*parts))
        key, of = np.unique(keys, return_inverse=True)
        return key, np.bincount(of, trained).astype(np.int64), np.bincount(of, counts).astype(np.int64)

    for batch in blocks(batches):
        tokens = _tokens(batch.column("text"))
        keys, at = take(tokens)
        trained = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        parts.append((keys, np.repeat(trained, tokens.counts)[at].astype(np.int64), np.ones(len(keys), np.int64)))
        fresh, seen = fresh + len(keys), seen + len(tokens.hashes)
        if fresh >= PART:
            parts, fresh = [merge()], 0
    if seen:
        yield *merge(), seen


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v.view(np.int64) for k, v in columns.items()})


def _count_words(batches):
    for key, n, uses, _ in _sum_up(batches, lambda t: (t.hashes, slice(None))):
        yield _table(term=key, n=n, uses=uses)


def _count_bigrams(model, share, candidates=None):
    def count(batches):
        def take(tokens: Words):
            at, pair = model.value.find(tokens.hashes), _pairs(tokens)
            pair = pair[(at[pair] >= 0) & (at[pair + 1] >= 0)]
            grams = _bigrams(at[pair], at[pair + 1])
            if candidates is not None:
                kept = may_contain(candidates.value, grams)
                grams, pair = grams[kept], pair[kept]
            return grams, pair

        for gram, n, uses, seen in _sum_up(batches, take):
            kept = uses >= share * seen if candidates is None else slice(None)
            yield _table(gram=gram[kept], n=n[kept], uses=uses[kept])

    return count


def _frequent(words: DataFrame, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words with at least ``floor`` uses, and their training counts with a 0 at the end."""
    table = words.where(F.col("uses") >= floor).select("term", "n").toArrow()
    keys, n = (c.to_numpy() for c in table.columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.append(n[order], 0)


def train(texts: DataFrame) -> tuple[Model, DataFrame, int]:
    """Counts from the columns ``text`` and ``held_out``: frequent ones, ``(term, n, uses)`` of all words, and all tokens."""
    sums = [F.sum("n").alias("n"), F.sum("uses").alias("uses")]
    words = materialize(texts.mapInArrow(_count_words, "term bigint, n bigint, uses bigint").groupBy("term").agg(*sums))
    none = F.lit(0)
    tokens, types, uses = words.agg(F.coalesce(F.sum("n"), none), F.count_if(F.col("n") > 0), F.coalesce(F.sum("uses"), none)).first()
    floor = max(SHARE * uses, 1.0)
    model = Model(*_frequent(words, floor), tokens, types)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    schema = "gram bigint, n bigint, uses bigint"
    proposed = texts.mapInArrow(_count_bigrams(shared, SHARE), schema).select("gram").distinct()
    counted = texts.mapInArrow(_count_bigrams(shared, SHARE, bit_table(proposed)), schema).groupBy("gram").agg(*sums)
    counted = counted.where(F.col("uses") >= floor).select(F.col("gram").alias("key"), F.col("n").alias("count"))
    model.grams = build_filter(materialize(counted))
    return model, words, uses


PACKED = ["texts", "lengths", "trained", "keys", "others", "roles"]


def _pack(shard: np.ndarray, row: np.ndarray, n: np.ndarray, trained: np.ndarray, *columns: np.ndarray):
    """One row for each shard: its entries, and the texts they come from with the number of entries of each."""
    order = np.lexsort((row, shard))
    shard, row = shard[order], row[order]
    run = np.flatnonzero(np.r_[True, (np.diff(shard) != 0) | (np.diff(row) != 0)][: len(row)])
    length = np.diff(np.append(run, len(row))).astype(np.uint32)
    begin = np.flatnonzero(np.r_[True, np.diff(shard) != 0][: len(row)])
    cut = lambda x, at: [part.tobytes() for part in np.split(x, at[1:])] if len(at) else []
    of_run = np.searchsorted(run, begin)
    packed = [cut(x, of_run) for x in (n[row[run]], length, trained[row[run]])] + [cut(c[order], begin) for c in columns]
    packed += [[None] * len(begin)] * (len(PACKED) - len(packed))
    return shard[begin], [pa.array(x, pa.binary()) for x in packed]


def _deal(shared, shards: int):
    """For each text, what frequent words and bigrams say of it; all others packed by shard."""

    def deal(batches):
        model = shared.value
        for batch in blocks(batches):
            tokens = _tokens(batch.column("text"))
            h, at, row = tokens.hashes, model.find(tokens.hashes), tokens.row_of()
            n = batch.column("row").field("n").to_numpy()
            trained = ~batch.column("row").field("held_out").to_numpy(zero_copy_only=False).astype(bool)
            count = model.counts[at]
            base = np.where(at >= 0, np.log10(model.unigram(count)), 0.0)
            gain = np.zeros(len(h))
            pair = _pairs(tokens)
            before = pair[(at[pair] < 0) & (at[pair + 1] >= 0)]
            pair = pair[(at[pair] >= 0) & (at[pair + 1] >= 0)]
            both = model.grams.find(_bigrams(at[pair], at[pair + 1]))
            gain[pair + 1] = model.gain(np.maximum(both, 0), count[pair], count[pair + 1])
            sums = lambda x: pa.array(np.add.reduceat(x, tokens.rows[:-1]))
            none = [pa.nulls(len(batch), pa.binary())] * len(PACKED)
            own = [batch.column("row"), pa.array(tokens.counts), sums((count > 0).astype(np.int64)), sums(base), sums(gain)]
            names = ["shard", "row", "n_tokens", "n_known", "base", "gain", *PACKED]
            yield pa.RecordBatch.from_arrays([pa.array(n % shards), *own, *none], names)

            pair = pair[both < 0]
            keys = (at[pair].astype(np.uint64) << np.uint64(32)) | at[pair + 1].astype(np.uint64)
            plain = _pack((mix(keys) % np.uint64(shards)).astype(np.int64), row[pair], n, trained, keys)
            rare = np.flatnonzero(at < 0)
            role = np.where(rare == tokens.rows[row[rare]], FIRST, AFTER)
            key = np.r_[h[rare], h[before]]
            other = np.r_[np.where(role == FIRST, np.uint64(0), h[rare - 1]), h[before + 1]]
            role = np.r_[role, np.full(len(before), BEFORE)].astype(np.uint8)
            shard = -1 - (key % np.uint64(shards)).astype(np.int64)
            for shard, packed in (plain, _pack(shard, row[np.r_[rare, before]], n, trained, key, other, role)):
                empty = [pa.nulls(len(shard), c.type) for c in own]
                yield pa.RecordBatch.from_arrays([pa.array(shard), *empty, *packed], names)

    return deal


def _score(shared):
    """Sums for each text over the words and bigrams of one shard."""

    def score(table: pa.Table) -> pa.Table:
        model = shared.value
        whole = table.filter(pa.compute.is_valid(table.column("row")))
        packed = table.filter(pa.compute.is_valid(table.column("keys")))
        read = lambda c, kind: np.frombuffer(b"".join(x or b"" for x in packed.column(c).to_pylist()), kind)
        length = read("lengths", np.uint32)
        text, trained = np.repeat(read("texts", np.int64), length), np.repeat(read("trained", bool), length)
        key, other, role = read("keys", np.uint64), read("others", np.uint64), read("roles", np.uint8)

        def counts(keys, which):
            _, of = np.unique(keys, return_inverse=True)
            return np.bincount(of, which)[of] if len(of) else np.zeros(0)

        open_ = np.empty(0, np.int64)
        if len(other):
            both = counts(mix(key * np.uint64(0xC2B2AE3D27D4EB4F) + other) + role, trained)
            count, at = counts(key, trained & (role != BEFORE)), model.find(other)
            known = (count > 0) & (role != BEFORE)
            base = np.where(role != BEFORE, np.log10(model.unigram(count)), 0.0)
            first = np.where(role == BEFORE, count, model.counts[at])
            second = np.where(role == BEFORE, model.counts[at], count)
            both[role == FIRST] = 0
            gain = model.gain(both, first, second)
            open_ = np.flatnonzero((at < 0) & (both > 0))
            gain[open_] = 0
            odds, context = model.odds(both, second)[open_], other[open_].view(np.int64)
        else:
            first, second = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
            gain = model.gain(counts(key, trained), model.counts[first], model.counts[second])
            known = base = np.zeros(len(key))
            odds, context = np.empty(0), open_
        texts, of = np.unique(text, return_inverse=True)
        group = np.r_[np.flatnonzero(np.diff(texts >> GROUP_BITS, prepend=-1)), len(texts)]
        sums = [np.bincount(of, x, len(texts)) for x in (known, base, gain)]
        own = pa.compute.struct_field(whole.column("row"), "n").to_numpy()
        each = np.arange(len(own) + 1)
        return pa.concat_tables(
            [
                _sums(each, own, *[whole.column(c).to_numpy() for c in ("n_known", "base", "gain")], row=whole.column("row"), n_tokens=whole.column("n_tokens")),
                _sums(group, texts, *sums),
                _sums(np.arange(len(open_) + 1), text[open_], context=context, odds=odds),
            ],
            promote_options="default",
        ).select(["row", "n_tokens", *SUMS, "context", "odds"])

    return score


#: Texts of one group, and for each of them known words, unigram part and bigram part of the score.
SUMS = {"texts": "array<bigint>", "known": "array<double>", "bases": "array<double>", "gains": "array<double>"}


def _sums(offsets: np.ndarray, texts: np.ndarray, *sums: np.ndarray, **columns) -> pa.Table:
    """One row for each run of texts between two offsets; sums not given are 0."""
    sums = [*sums, *[np.zeros(len(texts))] * (3 - len(sums))]
    values = [pa.array(texts, pa.int64()), *[pa.array(x.astype(float)) for x in sums]]
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), v) for v in values]
    return pa.table({**dict(zip(SUMS, lists)), **columns})


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each text of a group, with all that was summed up for it."""
    whole = table.filter(pa.compute.is_valid(table.column("row")))
    flat = lambda t, c: pa.compute.list_flatten(t.column(c)).to_numpy()
    own = flat(whole, "texts")
    order = np.argsort(own)
    at = order[np.searchsorted(own[order], flat(table, "texts"))]
    known, base, gain = (np.bincount(at, flat(table, c), len(own)) for c in list(SUMS)[1:])
    columns = {"n_known": known.astype(np.int64), "base": base, "gain": gain}
    return pa.table({"row": whole.column("row"), "n_tokens": whole.column("n_tokens"), **columns})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, token counts and log10 probabilities.

    The model learns from the documents where ``held_out`` is false. ``base_score``
    is the smoothed unigram model, ``score`` the bigram model.
    """
    # a document with an unknown mark takes no part in training
    held_out = F.coalesce(held_out, F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    model, words, tokens = train(texts.select("text", "held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(F.struct("id", "held_out", F.monotonically_increasing_id().alias("n")).alias("row"), "text")
    sums = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base double, gain double"
    dealt = rows.mapInArrow(_deal(shared, 1 + tokens // SHARD_TOKENS), f"shard bigint, {sums}, " + ", ".join(f"{c} binary" for c in PACKED))
    found = "row " + rows.schema["row"].dataType.simpleString() + ", n_tokens bigint, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())
    parts = materialize(dealt.groupBy("shard").applyInArrow(_score(shared), f"{found}, context bigint, odds double"))
    rest = parts.where("context is not null").join(words.select("term", F.col("n").alias("before")), F.col("context") == F.col("term"))
    rest = rest.withColumn("gains", F.array(F.log10(1 + F.col("odds") / F.col("before"))))
    total = parts.where("context is null").unionByName(rest.select(*parts.columns)).drop("context", "odds")
    total = total.groupBy(F.shiftright(F.col("texts")[0], GROUP_BITS).alias("group")).applyInArrow(_add_up, sums)
    # every known word but the end mark is followed by one that is discounted
    contexts = F.col("n_known") - int(model.tokens > 0)
    return total.select(
        F.col("row.id").alias(id_col), "row.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), (F.col("base") + F.col("gain") + contexts * float(np.log10(DISCOUNT))).alias("score"),
    )


def document_log_probabilities(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return score_texts(docs, held_out)
