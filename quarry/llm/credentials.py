"""Secrets in text: known credential shapes plus high-entropy strings.

Native expressions only. Assignments, access-key ids and long hexadecimal
strings are found by pattern. Further candidates are long unbroken strings;
one pass slides a fixed window over each, keeps the counts of the window's
characters up to date as one character enters and one leaves, and takes the
highest Shannon entropy seen. Hexadecimal and mixed strings have thresholds of
their own. What the allow list names (placeholder words, character sequences,
UUIDs) is left out before, so a key beside a placeholder word is still found.

NULL and empty texts have no spans. Texts are read whole. Repeated rows are
scanned one by one. An input column named ``secrets`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import count_kind, let, match_spans, no_spans, span_list

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Shorter runs never qualify, so the patterns ask for the least length at once.
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least entropy in bits per character of a window, by class of the string.
HEX_BITS = 3.0
MIXED_BITS = 3.8
#: No secrets: placeholder words, the rest of a string from a character sequence on, UUIDs,
#: and strings that end in EXAMPLE or EXAMPLEKEY, as published sample keys do.
ALLOWED = (
    r"(?i)^.*(?-i:EXAMPLE|EXAMPLEKEY)$|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|example|sample|dummy|placeholder|changeme|your[_-]|x{4,}|(0123456|1234567|abcdefg)[0-9a-z]*"
)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters of ``value``."""
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    slot = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")
    )

    def step(state: Column, i: Column) -> Column:
        def moved(x: Column) -> Column:
            entering, leaving = x["entering"], x["leaving"]
            more = F.get(state["counts"], entering)
            less = F.when(leaving >= 0, F.get(state["counts"], leaving) + F.when(leaving == entering, 1).otherwise(0))
            total = state["sum"] + weight(more + 1) - weight(more)
            total = total + F.when(leaving >= 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0))
            counts = F.transform(
                state["counts"],
                lambda n, j: n + F.when(j == entering, 1).otherwise(0) - F.when(j == leaving, 1).otherwise(0),
            )
            bits = F.log2(F.lit(float(window))) - total / window
            best = F.when(i >= window, F.greatest(state["best"], bits)).otherwise(state["best"])
            return F.struct(counts.alias("counts"), total.alias("sum"), best.alias("best"))

        leaving = F.when(i > window, slot(i - window)).otherwise(F.lit(-1))
        return let(F.struct(slot(i).alias("entering"), leaving.alias("leaving")), moved)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), start, step, lambda s: s["best"])


def _is_random(span: Column) -> Column:
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    least = lambda v: F.when(v.rlike("^-*[0-9a-fA-F]+-*$"), F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS))
    tested = lambda v: F.when(mixed(v), peak_entropy(v) >= least(v)).otherwise(F.lit(False))
    rest = F.regexp_replace(span["value"], ALLOWED, "-")
    return F.when(mixed(span["value"]), let(rest, tested)).otherwise(F.lit(False))


def known_secrets(text: Column) -> Column:
    """Spans of credential assignments, access-key ids and hexadecimal strings."""
    long_value = lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12
    return F.concat(
        F.filter(match_spans(text, "assign", 0, ASSIGN), long_value),
        F.when(F.contains(text, F.lit("AKIA")), match_spans(text, "access", 1, ACCESS)).otherwise(no_spans()),
        match_spans(text, "hex", 2, HEX),
    )


def random_strings(text: Column, known: Column) -> Column:
    """Spans of high-entropy strings that no known span overlaps."""
    free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.filter(match_spans(text, "entropy", 3, CANDIDATE), lambda s: free(s) & _is_random(s))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with ``secrets``, an array of spans sorted by position and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = let(known_secrets(text), lambda known: F.sort_array(F.concat(known, random_strings(text, known))))
    return docs.withColumn("secrets", spans)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Documents with every secret replaced by ``mask``; other columns unchanged.

    Overlapping spans are masked as one. A NULL text stays NULL.
    """
    from quarry.llm.spans import replace_spans

    text = F.col(text_col)
    found = let(known_secrets(text), lambda known: F.sort_array(F.concat(known, random_strings(text, known))))
    masked = let(found, lambda spans: F.when(F.size(spans) > 0, replace_spans(text, spans, mask)).otherwise(text))
    return docs.withColumn(text_col, F.when(text.isNotNull(), masked))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return find_secrets(docs).select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(spans).alias("spans"),
    )
