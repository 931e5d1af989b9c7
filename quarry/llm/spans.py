"""Text spans as native array columns: regular-expression matches with positions.

A span is a struct ``(start, rank, kind, end, value)``: code-point offsets with
an exclusive end, the kind's place in the caller's list, its name and the
matched text. Everything here is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def match_spans(text: Column, kind: str, rank: int, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``.

    The pieces between matches come from splitting at the same pattern, so a
    running sum of piece and match lengths gives each match's position.
    """

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g).cast("bigint"))
        steps = F.arrays_zip(found.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
        start = F.struct(F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            end = begin + F.char_length(x["value"])
            span = F.struct(
                begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                end.alias("end"), x["value"].alias("value"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(steps, start, step, lambda s: s["spans"])

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, place(found)).otherwise(no_spans()),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    return F.array_join(
        F.transform(
            F.sort_array(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with sorted ``spans`` replaced by ``mask``; overlapping ones as one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mask))))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.coalesce(parts, state["parts"]).alias("parts")
        )

    rest = lambda s: F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))
    return F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), rest(s)))
