"""Personal data in text: patterns propose, checksums confirm, context scores.

Native expressions only. Patterns propose e-mail and IP addresses, card, phone
and IBAN numbers. Luhn sums confirm cards and mod-97 remainders confirm IBANs.
A word such as "card" or "phone" shortly before a span raises its score.

NULL and empty texts have no spans. Texts are read whole. Repeated rows are
scanned one by one. An input column named ``personal`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import count_kind, let, match_spans, no_spans, span_list

KINDS = ("email", "ip", "card", "phone", "iban")
#: Possessive quantifiers change no match here and keep long runs off the stack.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
}
#: A text without this character holds no match of the kind.
NEEDS = {"email": "@", "phone": "+", "ip": "."}
#: Score of a confirmed span without context, and words that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8}
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment|karte|tarjeta|carte",
    "phone": r"phone|call|\btel|mobile|fax",
    "iban": "iban|account|bank|konto|cuenta|compte",
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an IBAN's remainder is 1, its first four characters moved to the end."""
    joined = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(joined, F.lit(5), F.char_length(joined)), F.substring(joined, 1, 4))

    def add(rest: Column, ch: Column) -> Column:
        letter = (rest * 100 + F.ascii(ch) - 55) % 97
        return F.when(ch.rlike("[0-9]"), (rest * 10 + F.ascii(ch) - 48) % 97).otherwise(letter)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, ch: F.when(ch == "", r).otherwise(add(r, ch))) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.char_length(d).between(14, 19), luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.char_length(digits(value)).between(10, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    found = F.filter(
        match_spans(text, kind, KINDS.index(kind), PATTERNS[kind]), lambda s: _confirmed(kind, s["value"])
    )
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(no_spans()) if kind in NEEDS else found


def _scored(text: Column, span: Column) -> Column:
    base, near = F.lit(0.0), F.lit(False)
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.lower(F.substring(text, (begin + 1).cast("int"), (span["start"] - begin).cast("int")))
    for kind in KINDS:
        base = F.when(span["kind"] == kind, F.lit(SCORES[kind])).otherwise(base)
        near = F.when(span["kind"] == kind, before.rlike(CONTEXT[kind])).otherwise(near)
    return span.withField("score", base + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0)))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with ``personal``, an array of scored spans sorted by position and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.sort_array(F.concat(*[_spans(text, kind) for kind in KINDS]))
    return docs.withColumn("personal", F.transform(found, lambda s: _scored(text, s)))


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans as text, and scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal")
    base = F.filter(spans, lambda s: s["kind"] != "iban")
    return find_personal_data(docs).select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )
