"""Token ids of a corpus in Huffman-coded files that can be read in parts.

Documents are put in ascending order of their ids, tokenized once, and coded with
one canonical code for the whole corpus. Code lengths come from the counts of all
ids and are limited, so that one table look-up decodes an id. A file is a Parquet
table of independent blocks, in order of document id within a file and from file to
file. A block holds whole documents: their ids and sizes, the place of its first token
in the corpus, the coded bits, and the bit offset of every ``CHECKPOINT``-th token, from
which all its stretches are decoded side by side. ``code`` beside it holds the code lengths.

NULL and empty texts are the end mark alone. Rows with the same id stand together,
ordered by text; NULL ids come first. Texts are read whole.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import load, vocabulary_file
from quarry.llm.words import blocks
from quarry.session import checkpoint_root, fresh_output_dir

END = 0
LONGEST = 20
CHECKPOINT = 128


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code length of each symbol with a count, by package-merge; 0 for others."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, leaves = counts[used].astype(np.float64), np.empty(0), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(order < len(weights)))
        merged = merged[order][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    need = 2 * len(used) - 2
    for count in reversed(leaves):
        taken = count[need - 1] if need else 0
        lengths[used[:taken]] += 1
        need = 2 * (need - taken)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.uint64(1) << (LONGEST - lengths[order]).astype(np.uint64)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (LONGEST - lengths[order]).astype(np.uint64)
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids and the bit offsets of their checkpoints."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    word, shift = at >> 5, (64 - size - (at & 31)).astype(np.uint64)
    value = codes[ids] << shift
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    out = np.zeros(word[-1] + 3, np.uint64)
    out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), at[::CHECKPOINT]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and length for every ``LONGEST``-bit prefix."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST - lengths[order])
    symbols = np.zeros(1 << LONGEST, np.uint32)
    symbols[: spans.sum()] = np.repeat(order, spans)
    return symbols, lengths[symbols]


def decode_bits(data: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``n`` ids, all stretches between checkpoints one step at a time."""
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((len(at), CHECKPOINT), np.uint32)
    symbols, lengths = table
    for step in range(min(CHECKPOINT, n)):
        live = len(at) if (len(at) - 1) * CHECKPOINT + step < n else len(at) - 1
        here = at[:live]
        prefix = (pairs[here >> 5] << (here & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST)
        out[:live, step] = symbols[prefix]
        at[:live] += lengths[prefix]
    return out.ravel()[:n]


def _tokenize(path: str):
    def tokenize(batches):
        part = TaskContext.get().partitionId()
        for batch in blocks(batches):
            ids = [np.append(x, np.uint32(END)) for x in load(path).encode(batch.column("text"))]
            small = max(int(x.max()) for x in ids) < 1 << 16
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(len(ids), part, np.int64)),
                    "id": batch.column("id"),
                    "n": pa.array([len(x) for x in ids], pa.int64()),
                    "tokens": pa.array([x.astype("<u2" if small else "<u4").tobytes() for x in ids], pa.binary()),
                }
            )

    return tokenize


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    sizes = batch.column("n").to_pylist()
    return [np.frombuffer(b, f"<u{len(b) // n}") for b, n in zip(batch.column("tokens").to_pylist(), sizes)]


def _count(batches):
    """Occurrences of each token id, and as ``-1 - part`` the number of tokens of each part."""
    total, parts = np.zeros(0, np.int64), Counter()
    for batch in batches:
        for part, size in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist()):
            parts[-1 - part] += size
        for ids in _ids(batch):
            n = np.bincount(ids, minlength=len(total))
            n[: len(total)] += total
            total = n
    used = np.flatnonzero(total)
    keys, sizes = np.array([*parts], np.int64), np.array([*parts.values()], np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[keys, used]), pa.array(np.r_[sizes, total[used]])], ["token", "n"])


def _encode(shared):
    def encode(batches):
        lengths, codes, starts = shared.value
        part = None
        for batch in blocks(batches, "tokens"):
            if part is None:
                part = batch.column("part")[0].as_py()
                start = int(starts[part])
            ids = np.concatenate(_ids(batch))
            data, checkpoints = encode_bits(ids, lengths, codes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x], t) for x, t in (
                        (start, pa.int64()),
                        (batch.column("id").to_pylist(), pa.list_(batch.schema.field("id").type)),
                        (batch.column("n").to_pylist(), pa.list_(pa.int64())),
                        (checkpoints, pa.list_(pa.int64())),
                        (data, pa.binary()),
                    )
                ],
                ["start", "ids", "sizes", "checkpoints", "data"],
            )
            start += len(ids)

    return encode


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all documents, in order of ``id_col``, below the new folder ``path``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    tokens = ordered.mapInArrow(_tokenize(tokenizer_path), f"part bigint, id {id_type}, n bigint, tokens binary")
    # a checkpoint, unlike a table read back, keeps every part whole and the parts in order
    checkpoint_root(spark)
    tokens = tokens.checkpoint()
    counts = tokens.select("part", "n", "tokens").mapInArrow(_count, "token bigint, n bigint").groupBy("token").agg(F.sum("n"))
    token, n = (c.to_numpy() for c in counts.toArrow().columns)
    total = np.zeros(max(token.max(initial=0), 0) + 1, np.int64)
    total[token[token >= 0]] = n[token >= 0]
    parts = np.zeros(max((-token).max(initial=0), 0) + 1, np.int64)
    parts[-token[token < 0]] = n[token < 0]
    lengths = code_lengths(total)
    code = pa.table({"token": np.arange(len(lengths)), "length": lengths})
    spark.createDataFrame(code).coalesce(1).write.parquet(f"{path}/code")
    # one code per token id and one number per task
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths), np.cumsum(parts)))
    schema = f"start bigint, ids array<{id_type}>, sizes array<bigint>, checkpoints array<bigint>, data binary"
    tokens.mapInArrow(_encode(shared), schema).write.option("compression", "none").parquet(f"{path}/blocks")


def _decode(shared):
    def decode(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = decode_bits(row["data"].as_py(), row["checkpoints"].values.to_numpy(), int(ends[-1]), shared.value)
                data = ids.astype("<u4").tobytes()
                offsets = pa.array(np.r_[0, ends] * 4, pa.int64())
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(data)])
                starts = row["start"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.array(starts), pa.array(sizes), tokens.cast(pa.binary())], ["id", "start", "n_tokens", "tokens"]
                )

    return decode


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document's id, its first token's place in the corpus, size, and ``tokens``
    as little-endian 32-bit integers."""
    blocks_table = spark.read.parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/code").orderBy("token").toArrow().column("length").to_numpy()
    shared = spark.sparkContext.broadcast(decode_table(lengths))
    id_type = blocks_table.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, start bigint, n_tokens bigint, tokens binary"
    return blocks_table.mapInArrow(_decode(shared), schema).withColumnRenamed("id", id_col)


def document_token_files(spark, data_dir: str) -> DataFrame:
    """Every document's tokens as read back from Huffman-coded files, with a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = fresh_output_dir(spark, "token-files")
    write_token_files(docs, vocabulary_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
