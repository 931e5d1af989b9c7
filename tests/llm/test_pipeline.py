"""The stages over a small table with planted cases."""

from __future__ import annotations

import importlib.util
import os

from quarry.session import materialize

spec = importlib.util.spec_from_file_location(
    "corpus_pipeline", os.path.join(os.path.dirname(__file__), "..", "..", "corpus_pipeline.py")
)
pipeline = importlib.util.module_from_spec(spec)
spec.loader.exec_module(pipeline)


def test_each_stage_acts_on_what_is_left(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first().text
    clean = " ".join(f"plain{i} words{i}" for i in range(60))
    other = " ".join(f"other{i} text{i}" for i in range(60))
    # the password is made up for the test
    texts = [None, "too short", clean, clean + " end", f"{other} password=abcdefghijkl123", f"{item} {item[::-1]}"]
    # columns of the caller whose names the stages use themselves
    own = ["_id", "n_words", "items", "key", "mark", "row"]
    docs = spark.createDataFrame(
        [(i, t, "en", None, *[777 + i] * len(own)) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} long" for c in own),
    )
    kept = []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialize(stage(spark, docs, sf0001))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert all(r[c] == 777 + r.doc_id for r in docs.collect() for c in own)
    assert kept == [[2, 3, 4, 5], [2, 4, 5], [2, 4], [2, 4]]
    assert {r.doc_id: r.text for r in docs.collect()} == {2: clean, 4: f"{other} [SECRET]"}
    packed = pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {p.doc_id for p in packed} == {2, 4}
