"""Conversations formatted as training windows of limited length.

Lengths are token counts of whole formatted turns. A running sum of them cuts a
conversation into spans of whole turns; each turn is a target in one window. A
window also repeats the conversation's first system turn and a limited stretch of
the turns just before it. Repeated turns give context only: the loss mask covers
the texts of assistant turns among the targets, so each is learned once.

Targets get what the repeated turns leave of the window, so no window is longer
than asked but one that holds a single longer turn. A system turn is repeated
where it leaves the targets at least as much as the history gets.

The running sum is formed over the whole sorted table in parts, and every span
follows from the sum alone, so a very long conversation is spread over tasks.

The template writes ``<|role|>``, a line break, the text and ``<|end|>``. A
backslash after the first character disarms control strings inside roles and
texts, and backslashes are doubled; ``unescape`` reverses both. NULL roles and
texts are empty. Rows with the same conversation and turn are ordered by role and
text and all kept; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.spans import let
from quarry.llm.tokens import load, vocabulary_file
from quarry.llm.words import blocks
from quarry.session import materialize

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
VOCABULARY = "byte_bpe_50k.json"
#: Control strings of this and other common templates.
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), escape(role), F.lit("|>\n"))


def _count_tokens(path: str):
    @F.arrow_udf("bigint")
    def count(text: pa.Array) -> pa.Array:
        parts = blocks([pa.RecordBatch.from_arrays([text], ["text"])])
        return pa.array([len(ids) for part in parts for ids in load(path).encode(part.column("text"))], pa.int64())

    return count


def _turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Turns in order, numbered, with their tokens, those ``before`` in the conversation, and its first system turn."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", text("role"), text("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    said = F.concat(_head(F.col("role")), escape(F.col("text")), F.lit("<|end|>\n"))
    turns = turns.withColumn("tokens", _count_tokens(vocabulary)(said))
    turns = materialize(turns.withColumn("n", F.monotonically_increasing_id())).withColumn("part", F.shiftright("n", 33))
    sum_before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = turns.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", sum_before(Window.orderBy("part")).alias("of_part"))
    turns = turns.withColumn("of_turn", sum_before(Window.partitionBy("part").orderBy("n"))).join(parts, "part")
    turns = turns.select("conv_id", "n", "role", "text", "tokens", (F.col("of_part") + F.col("of_turn")).alias("before"))
    system = F.min(F.when(F.col("role") == "system", F.struct("n", "tokens")))
    first = turns.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("before").alias("_zero"), system.alias("system"))
    turns = turns.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")))
    return turns.withColumn("before", F.col("before") - F.col("_zero")).drop("_conv", "_zero")


def _spans(turns: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """Turns with their ``window``, its first token ``start`` and its tokens ``size``.

    The running sum is cut every ``room`` tokens. Turns that end between two cuts
    form a window; where they are too long together, the first of them, which
    began before the cut, gets its own.
    """
    system = F.when(F.col("system.tokens") <= window_tokens - 2 * history_tokens, F.col("system"))
    turns = turns.withColumn("system", system)
    turns = turns.withColumn("room", window_tokens - history_tokens - F.coalesce("system.tokens", F.lit(0)))
    cut = F.floor((F.col("before") + F.col("tokens") - 1) / F.col("room"))
    turns = turns.withColumn("cut", cut)
    together = Window.partitionBy("conv_id", "cut")
    alone = (F.sum("tokens").over(together) > F.col("room")) & (F.col("before") < F.col("cut") * F.col("room"))
    turns = turns.withColumn("window", 2 * F.col("cut") + F.when(alone, 0).otherwise(1))
    own = Window.partitionBy("conv_id", "cut", "window")
    return turns.withColumns({"start": F.min("before").over(own), "size": F.sum("tokens").over(own)}).drop("cut")


def format_conversations(
    conversations: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """``(conv_id, window, text, n_repeated, loss)`` from rows of conv_id, turn, role and text.

    Windows of a conversation are in order of ``window``, which may leave numbers
    out. ``n_repeated`` leading turns are context; ``loss`` lists the character
    spans of ``text`` to learn from, with exclusive ends. ``vocabulary`` is the
    tokenizer file that lengths are counted with.
    """
    turns = _turns(conversations, vocabulary or vocabulary_file(VOCABULARY))
    targets = materialize(_spans(turns, window_tokens, history_tokens)).withColumn("repeated", F.lit(False))
    windows = targets.select(F.col("conv_id").alias("_conv"), *[F.col(c).alias(f"_{c}") for c in ("window", "start", "size", "room")]).distinct()
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    is_system = F.coalesce(F.col("n") == F.col("system.n"), F.lit(False))

    # only turns near the end of their own window can lie close before another
    near = targets.where((F.col("start") + F.col("size") - F.col("before") <= history_tokens) & ~is_system)
    place = lambda at: F.floor(at / F.col("room"))
    near = near.withColumn("place", F.explode(F.sequence(place(F.col("before")), place(F.col("before") + history_tokens))))
    gap = F.col("_start") - F.col("before")
    close = (gap > 0) & (gap <= history_tokens) & (gap + F.col("_size") + system_tokens <= window_tokens)
    history = near.join(windows, same & (F.col("place") == F.floor(F.col("_start") / F.col("_room"))) & close).drop("place")
    fits = (F.col("_start") > F.col("before")) & (F.col("_size") + system_tokens <= window_tokens)
    system = targets.where(is_system).join(windows, same & fits)
    context = history.unionByName(system).withColumns({"window": F.col("_window"), "repeated": F.lit(True)}).select(targets.columns)

    turn = F.struct("n", "repeated", "role", "text")
    rows = targets.unionByName(context).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(_head(t["role"]).alias("head"), escape(t["text"]).alias("body"), (~t["repeated"] & (t["role"] == "assistant")).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.char_length(p["head"])
        end = begin + F.char_length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        loss = F.when(p["learn"], F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((end + len("<|end|>\n")).alias("at"), loss.alias("loss"))

    made = let(
        pieces,
        lambda p: F.struct(
            F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["body"], F.lit("<|end|>\n"))), "").alias("text"),
            F.aggregate(p, start, step, lambda s: s["loss"]).alias("loss"),
        ),
    )
    repeated = F.size(F.filter("turns", lambda t: t["repeated"]))
    return rows.select("conv_id", "window", repeated.alias("n_repeated"), made.alias("m")).select(
        "conv_id", "window", "m.text", "n_repeated", "m.loss"
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Windows with ``turns`` (role and text of the targets) and ``learned`` texts, parsed from ``text``."""
    parts = F.split("text", r"<\|end\|>\n", -1)
    targets = let(parts, lambda p: F.slice(p, F.col("n_repeated") + 1, F.greatest(F.size(p) - 1 - F.col("n_repeated"), F.lit(0))))
    field = lambda p, i: unescape(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>\n(.*)$", i))
    turns = F.transform(targets, lambda p: F.struct(field(p, 1).alias("role"), field(p, 2).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    return windows.withColumn("turns", turns).withColumn("learned", learned)


def _digest(batches):
    """Digests of conversations whose windows come in order, one at a time in memory."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind, now, row = None, None, None

    def close():
        values = [now, row[0], row[1].hexdigest(), row[2], row[3].hexdigest(), row[4]]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kind)], names)

    for batch in batches:
        kind = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for w in batch.to_pylist():
            if row is None or w["conv_id"] != now:
                if row:
                    yield close()
                now, row = w["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for t in w["turns"]:
                row[0] += 1
                row[1].update(f"{t['role']}\n{t['text']}\n".encode())
            for text in w["learned"]:
                row[2] += len(text)
                row[3].update(text.encode())
            row[4] += w["chars"]
    if row:
        yield close()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation: counts and SHA-256 digests of what its formatted windows say."""
    read = read_windows(format_conversations(conversations))
    read = read.select("conv_id", "window", "turns", "learned", F.char_length("text").cast("bigint").alias("chars"))
    kind = read.schema["conv_id"].dataType.simpleString()
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
