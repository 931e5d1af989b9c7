"""Document quality rules as a short-circuit cascade of native expressions.

Each rule rejects a document by measures of its text. A bounded sample gives
every rule's run time and the share of documents it rejects; the cascade then
tries the rules in falling order of rejections per second inside one
``CASE WHEN``, so most bad documents never reach the expensive rules. Each text
is split into words once for all rules. The order changes only the speed, never
the verdict nor the rule that is named.

A NULL or empty text has no words and fails the length rule. Repeated rows are
judged one by one. Input columns pass through; a column of the input that has
the name of an added one is replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import let

SPACE = r"\x20\x09-\x0D"
#: Length in words of the windows that count as repeated text.
REPEAT_WINDOW = 8
#: Runs of each rule over the sample.
TIMINGS = 3


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def repeated_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur at least twice in the text."""

    def covered(grams: Column) -> Column:
        def places(ordered: Column) -> Column:
            def repeated(x: Column, i: Column) -> Column:
                same = lambda j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
                return F.when(same(i - 1) | same(i + 1), x["i"])

            return F.sort_array(F.filter(F.transform(ordered, repeated), lambda p: p.isNotNull()))

        def union_length(at: Column) -> Column:
            part = lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))
            return F.aggregate(F.transform(at, part), F.lit(0), lambda a, b: a + b)

        ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(ordered, places), union_length)

    def windows(hashes: Column) -> Column:
        gram = lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(width)])
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width), gram)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    count = let(
        let(hashes, windows),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)),
    )
    return F.when(F.size(tokens) < width, F.lit(0)).otherwise(count)


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


#: Measures of a text from its column and its word array.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: F.size(tokens),
    "word_chars": lambda text, tokens: F.char_length(F.array_join(tokens, "")),
    "n_symbols": lambda text, tokens: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, tokens: repeated_lines(text),
    "n_repeat_words": lambda text, tokens: repeated_words(tokens),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from measure name to column and returns a flag."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 20),
    Rule("repeated_text", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", lambda m: let(m("word_chars"), lambda c: (c < 2 * m("n_words")) | (c > 15 * m("n_words")))),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 20 * m("n_dup_lines") > m("n_words")),
)


def _measures(text: Column, tokens: Column) -> Callable[[str], Column]:
    return lambda name: MEASURES[name](text, tokens).cast("bigint")


def rank_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """Order rules by rejected sample documents per second of run time.

    Each rule runs alone over the same cached sample of ``sample_rows`` rows and
    their words. The fastest of ``TIMINGS`` runs counts, less that of an empty job.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = docs.select(text.alias("text")).limit(sample_rows).withColumn("tokens", words(F.col("text"))).cache()

    def run(test: Column) -> tuple[int, float]:
        job, seconds = sample.agg(F.count_if(test)), []
        for _ in range(TIMINGS):
            began = time.perf_counter()
            rejected = job.first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    try:
        sample.count()
        idle = run(F.col("text").isNull())[1]
        order = {}
        for rule in rules:
            rejected, seconds = run(rule.rejects(_measures(F.col("text"), F.col("tokens"))))
            cost = max(seconds - idle, 1e-3)
            order[rule.name] = (-rejected / cost, cost)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: order[r.name])


def _cascade(rules: Sequence[Rule], measure: Callable[[str], Column]) -> Column:
    """Name of the first rule, in the given order, that rejects; NULL if none does."""
    verdict = None
    for rule in rules:
        test = rule.rejects(measure)
        verdict = F.when(test, F.lit(rule.name)) if verdict is None else verdict.when(test, F.lit(rule.name))
    return F.lit(None).cast("string") if verdict is None else verdict


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """The documents that no rule rejects, with their own columns only."""
    order = rank_rules(docs, text_col, rules, sample_rows)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.where(let(words(text), lambda tokens: _cascade(order, _measures(text, tokens))).isNull())


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """All documents with every measure and ``failed_rule``, the first of ``rules`` that rejects, NULL for good ones."""
    order = rank_rules(docs, text_col, rules, sample_rows)
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = docs.withColumn("_tokens", words(text))
    measured = tokens.withColumns({n: f(text, F.col("_tokens")).cast("bigint") for n, f in MEASURES.items()})
    rejected = _cascade(order, F.col).isNotNull()
    return measured.drop("_tokens").withColumn("failed_rule", F.when(rejected, _cascade(rules, F.col)))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = judge(docs)
    base = BASE_RULES[0].rejects(F.col) | BASE_RULES[1].rejects(F.col)
    return judged.select(
        "doc_id", *MEASURES, base.alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule"
    )
