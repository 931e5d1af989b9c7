"""Near-duplicate groups against a brute-force Jaccard join."""

from __future__ import annotations

import random
import re
import weakref

import numpy as np
import pyarrow as pa

from quarry.llm import bits, ngram_join, tokens


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def linked(a, b):
    both = len(a & b)
    return bool(a) and 100 * both >= 75 * (len(a) + len(b) - both)


def corpus(seed, groups=60):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([1, 4, 5, 8, 9, 12, 20, 60, 150, 700]))]
        if rng.random() < 0.3:
            base += passage
        texts.append(base)
        for _ in range(rng.randrange(5)):
            near = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                at = rng.randrange(len(near))
                near[at : at + rng.randrange(3)] = [word()] * rng.randrange(2)
                near = near or base
            texts.append(near + [word() for _ in range(rng.choice([0, 0, 1, len(base) // 6, len(base) // 4]))])
    return [" ".join(t) for t in texts]


def test_linked_sets_always_share_a_key():
    texts = corpus(1, 150)
    sets = ngram_join.shingle_sets(pa.array(texts))
    plain = [shingles(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if linked(plain[i], plain[j])]
    assert len(pairs) > 100
    found, times = np.unique(ngram_join.join_keys(sets)[1], return_counts=True)
    count = lambda key: times[np.searchsorted(found, key)]
    costs = [lambda key: count(key) - 1, lambda key: (count(key) > 1) * (1 + key % 3), lambda key: 1 + (key % 2 == 0)]
    for cost in (None, *costs):
        row, key = ngram_join.join_keys(sets, cost)
        keys = [set() for _ in texts]
        for r, k in zip(row.tolist(), key.tolist()):
            keys[r].add(k)
        assert all(keys[i] & keys[j] for i, j in pairs)


def expected_groups(docs):
    """``(id, set size, least linked id)`` by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in docs if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and i != j and linked(a, b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted(((i, len(s), None if i is None else find(i)) for i, s in sets), key=repr)


def test_groups_match_brute_force(spark):
    docs = list(enumerate(corpus(2)))
    docs += [(1000, None), (1001, ""), (1002, " \n"), (None, docs[3][1]), (5, docs[9][1]), (7, docs[7][1]), (1003, docs[20][1].upper())]
    expected = expected_groups(docs)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, component long").repartition(4)
    assert sorted([tuple(r) for r in ngram_join.link_documents(table).collect()], key=repr) == expected
    kept = ngram_join.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted([r.doc_id for r in kept.collect()], key=repr) == sorted({i for i, _, c in expected if i == c}, key=repr)
    texts = dict(kept.select("doc_id", "text").collect())
    assert texts.get(5, "") == min(t for i, t in docs if i == 5) or 5 not in texts


def test_many_versions_of_one_text(spark):
    """Versions of a text, from equal to too different, whose links form chains and islands."""
    rng = random.Random(5)
    texts = [[f"t{i}" for i in range(150)]]
    for _ in range(250):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(9)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        texts.append(text[: rng.choice([150, 150, 140, 125])])
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    expected = expected_groups(docs)
    assert 10 < len({c for _, _, c in expected}) < 200
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted([tuple(r) for r in ngram_join.link_documents(table).collect()], key=repr) == expected


def test_only_nearly_equal_sets_meet_by_their_rarest_shingles(spark):
    """Sets that share 60 of 100 shingles never meet, however many they are; linked ones always do."""
    rng = random.Random(6)
    apart = [{*range(60), *range(1000 * i, 1000 * i + 40)} for i in range(1, 41)]
    base = range(100_000, 100_100)
    near = [{x if rng.random() < 0.93 else rng.randrange(200_000, 10**6) for x in base} for _ in range(20)]
    sets = apart + near
    count = {x: sum(x in s for s in sets) for x in set().union(*sets)}
    rows = [(i, 0, x, len(s), count[x]) for i, s in enumerate(sets) for x in s if count[x] > 1]
    found = ngram_join._rarest(spark.createDataFrame(rows, "id long, of long, shingle long, n long, rows long")).collect()
    kept = [{} for _ in sets]
    for r in found:
        kept[r["id"]][r["shingle"]] = r["rest"]
    assert not any(kept[: len(apart)])
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j])]
    assert len(pairs) > 50
    for i, j in pairs:
        rest = max(min(kept[i][x], kept[j][x]) for x in kept[i].keys() & kept[j].keys())
        assert 7 * rest >= 3 * (len(sets[i]) + len(sets[j]))


def test_empty_table(spark):
    assert ngram_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tasks_need_little_memory():
    import tracemalloc

    rng = np.random.default_rng(4)
    words = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 300)) for _ in range(2000)]
    texts = pa.RecordBatch.from_pydict({"id": pa.array(range(len(words))), "text": pa.array(words)})
    hashes = pa.RecordBatch.from_pydict({"hash": pa.array([-1, 0, 0, 9, 12, 1 << 40], pa.int64())})
    tracemalloc.start()
    try:
        (table,) = bits._tables(iter([hashes]))
        table_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        n_keys = sum(len(batch) for batch in ngram_join._emit_keys()(iter([texts])))
        keys_peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    table = np.frombuffer(table.column("bits")[0].as_py(), np.uint8)
    assert np.flatnonzero(np.unpackbits(table)).tolist() == [0, 9, 12, (1 << bits.BITS) - 1]
    assert n_keys > 0
    assert table_peak < 30e6 and keys_peak < 60e6


def test_pairs_are_compared_in_little_memory():
    import tracemalloc

    counts = np.random.default_rng(5).integers(0, 3, (10_000, ngram_join.PARTS)).astype("<u2")
    sides = [[c.tobytes() for c in x] for x in (counts, np.r_[counts[:5000], counts[:5000]])]
    n = counts.sum(axis=1)
    columns = {"a": range(10_000), "b": range(10_000), "n_a": n, "n_b": n, "set_a": sides[0], "set_b": sides[1]}
    pairs = pa.RecordBatch.from_pydict(columns)
    tracemalloc.start()
    try:
        near = [x for batch in ngram_join._may_link(iter([pairs])) for x in batch.column("a").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert near == list(range(5000))
    assert peak < 20e6


def test_keys_are_counted_in_few_rows():
    texts = corpus(3) * 2
    half = len(texts) // 2 + 9
    parts = [pa.RecordBatch.from_pydict({"id": range(len(t)), "text": t}) for t in (texts[:half], texts[half:])]
    keys = [np.concatenate([b.column("key").to_numpy() for b in ngram_join._emit_keys()(iter([p]))]) for p in parts]
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    expected = dict(zip(key[times > 1].tolist(), (times[times > 1] >= ngram_join.FREQUENT).tolist()))
    lists = pa.Table.from_batches([b for p in parts for b in ngram_join._key_lists(7)(iter([p]))])
    assert len(lists) == 14 and len(key) > 5_000
    found = {}
    for part in range(7):
        table = ngram_join._shared_keys(lists.filter(pa.compute.equal(lists.column("part"), part)))
        found |= dict(zip(table.column("key").to_pylist(), [n >= ngram_join.FREQUENT for n in table.column("count").to_pylist()]))
    assert found == expected


def test_workers_drop_tokenizers_that_they_no_longer_need():
    known = weakref.ref(tokens.load(tokens.vocabulary_file("word_bpe_49k.json")))
    assert known() is not None
    texts = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["one two three", None]})
    assert [b.column("n_shingles").to_pylist() for b in ngram_join._profile(iter([texts]))] == [[1, 0]]
    assert known() is None
