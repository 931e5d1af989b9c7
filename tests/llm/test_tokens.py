"""Packed sequences and token files against the plain tokenizer."""

from __future__ import annotations

import glob
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, token_files, tokens
from quarry.llm.tokens import vocabulary_file

ODD = [
    None, "", " ", "a", "  two  spaces\n\n and\ttabs \n", "it's O'Neill'S nbsp \x1c\x1d x 　 wide",
    "ÀÉ <|endoftext|> Σας ́combining é", "word " * 6000, "x" * 3000, "\U0001f600\U0001f600 ok",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(900))) for _ in range(150)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, "a", 5), (3, "again", 5), (None, "no id", 5)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)


def plain(name, text, end):
    model = Tokenizer.from_file(vocabulary_file(name))
    model.encode_special_tokens = True
    return np.array([*model.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_holds_each_token_once(docs):
    rows, table = docs
    pieces = packing.pack_documents(table, vocabulary_file("word_bpe_49k.json")).collect()
    found = {}
    for p in pieces:
        assert p.length == len(p.tokens) // 4 and zlib.crc32(p.tokens) == p.ids_crc32
        found.setdefault(repr(p.doc_id), []).append((p.doc_tokens, p.start, p.tokens))
    for i, text, _ in rows:
        if i != 3:
            ids = plain("word_bpe_49k.json", text, 1)
            parts = sorted(found[repr(i)])
            assert b"".join(t for _, _, t in parts) == ids.tobytes() and parts[0][0] == len(ids), i
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(parts[-1]) <= packing.LENGTH
    total = sum(p.length for p in pieces)
    assert len(sequences) * packing.LENGTH < 1.03 * total + packing.LENGTH


def test_token_files_round_trip(spark, docs):
    rows, table = docs
    from quarry.session import fresh_output_dir

    path = fresh_output_dir(spark, "test")
    token_files.write_token_files(table, vocabulary_file("byte_bpe_50k.json"), path)
    start, expected = 0, []
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain("byte_bpe_50k.json", text, 0)
        expected.append((i, start, len(ids), ids.tobytes()))
        start += len(ids)
    got = sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.tokens)) for r in token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert got == expected
    for file in sorted(glob.glob(f"{path.removeprefix('file:')}/blocks/*.parquet")):
        written = [i for ids in pq.read_table(file).column("ids").to_pylist() for i in ids]
        assert written == [i for i, *_ in expected[: len(written)]]
        expected = expected[len(written) :]
    assert not expected


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *[2**i for i in range(40)], 5])
    lengths = token_files.code_lengths(counts)
    assert lengths[0] == 0 and lengths.max() <= token_files.LONGEST
    assert sum(2.0 ** -lengths[lengths > 0]) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, vocabulary_file("word_bpe_49k.json")).count() == 0


def test_new_pieces_are_learned_in_several_parts(monkeypatch):
    monkeypatch.setattr(tokens, "LEARNED", 7)
    path = vocabulary_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = ODD + [" ".join(f"w{i * j}" for i in range(20)) for j in range(9)]
    found = tokens.Tokenizer(path).encode(pa.array(texts))
    assert [x.tolist() for x in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
