"""Repeated passages against brute force; chat windows against the plain conversation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from quarry.llm import chat, repeats
from quarry.llm.tokens import load, vocabulary_file


@pytest.mark.parametrize("common", [repeats.COMMON, 5, 0])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 200)]
    docs = [(i, " ".join(word() for _ in range(rng.randrange(120)))) for i in range(30)]
    for i in range(30, 80):
        p = rng.choice(passages)
        p = p[rng.choice([0, 0, 5]) :]
        docs.append((i, " ".join([word() for _ in range(rng.randrange(40))] + p + [word() for _ in range(rng.randrange(40))])))
    twice = " ".join(word() for _ in range(60))
    docs += [(80, f"{twice} and {twice}"), (81, None), (82, ""), (None, docs[40][1]), (83, docs[3][1]), (84, docs[83 - 40][1].upper())]
    where = {}
    for i, t in docs:
        w = (t or "").lower().split()
        for s in range(len(w) - 49):
            where.setdefault(tuple(w[s : s + 50]), set()).add(i)
    expected = {}
    for i, t in docs:
        w = (t or "").lower().split()
        hit = {x for s in range(len(w) - 49) if len(where[tuple(w[s : s + 50])] - {None}) > 1 for x in range(s, s + 50)}
        if hit and i is not None:
            expected[i] = len(hit)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start long").repartition(3)
    got = {r.doc_id: sum(p.end - p.start for p in r.passages) for r in repeats.find_repeats(table).collect()}
    assert got == expected and 80 not in got
    assert repeats.find_repeats(table.limit(0)).count() == 0


def test_common_passage_makes_no_large_group(spark, monkeypatch):
    extend = repeats._extend

    def small(key, table):
        assert len(table) <= 100
        return extend(key, table)

    monkeypatch.setattr(repeats, "_extend", small)
    monkeypatch.setattr(repeats, "COMMON", 50, raising=False)
    passage = " ".join(f"p{i}" for i in range(55))
    docs = [(i, f"a{i} b{i} {passage} c{i} d{i}") for i in range(300)]
    found = repeats.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {i: [(2, 57)] for i, _ in docs}


def test_second_place_of_a_shared_passage(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("p", 60)
    shared = f"{words('a', 30)} {passage} {words('b', 30)}"
    docs = [(1, f"{shared} {words('c', 30)} {passage} {words('d', 30)}"), (2, shared)]
    found = repeats.find_repeats(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {1: [(0, 120), (150, 210)], 2: [(0, 120)]}


def test_chat_windows_say_each_turn_once(spark):
    # invented chat turns, some with control strings on purpose
    rng = random.Random(2)
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", "\\", "a\\<|b|>", "", None, "é\U0001f600 |>", "x y " * 2500]
    rows = []
    for c in [*range(12), None]:
        for t in range(rng.choice([1, 2, 40])):
            role = "system" if t == 0 and rng.random() < 0.5 else ["user", "assistant"][t % 2]
            rows.append((c, t, role, rng.choice(odd + ["text " * rng.randrange(1, 200)] * 5)))
    rows += [(3, 0, None, "no role"), (3, 1, "assistant", "again"), (3, 1, "assistant", "again"), (5, None, "a|>b<|", "odd role")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    expected = {}
    for c in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for i, t, r, x in rows if i == c))
        said = "".join(x for _, _, r, x in own if r == "assistant")
        turns = "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[c] = (len(own), sha(turns), len(said), sha(said))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(table.repartition(3)).collect()}
    assert got == expected
    windows = chat.format_conversations(table).collect()
    assert any(w.n_repeated for w in windows)
    tokenizer = load(vocabulary_file(chat.VOCABULARY))
    sizes = [len(ids) for ids in tokenizer.encode(pa.array([w.text for w in windows]))]
    turns = [w.text.count("<|end|>\n") for w in windows]
    assert all(size <= chat.WINDOW_TOKENS for size, n in zip(sizes, turns) if n > 1)
    assert max(sizes) > chat.WINDOW_TOKENS
    # a short first system turn is in every window that has room for it
    opening = {c: x or "" for c, t, r, x in rows if t == 0 and r == "system" and len(x or "") < 1000}
    later = [w for w, size in zip(windows, sizes) if w.conv_id in opening and size < chat.WINDOW_TOKENS / 2]
    assert later and all("<|system|>\n" in w.text for w in later)
    assert chat.conversation_digests(table.limit(0)).count() == 0
