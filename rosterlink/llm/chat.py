"""Conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
A span takes the turns that start within STRIDE_TOKENS.  Only its last turn can
reach further; where that takes the span over SPAN_TOKENS, this turn becomes a span
of its own.  So a span exceeds its budget only if it is a single longer turn.

Each window opens with the conversation's system turn and repeats the end of the
span before its own, so that replies keep their context.  Both together take at most
HISTORY_TOKENS, unless the system turn alone is longer.  Only the assistant turns of
the window's own span are under the loss mask; repeated ones aren't, so every reply
is learned once.

A turn is written as <|turn|>role<|text|>text<|end|>.  Inside roles and texts
whatever could be a control string, of this or of other common templates, gets a
backslash after its first character, and `read_back` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows < or [ in control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
# Tokens of a window's own span, and of the turns repeated before it.
SPAN_TOKENS = 1536
HISTORY_TOKENS = 384
STRIDE_TOKENS = SPAN_TOKENS - 384
# Tokens are estimated from the UTF-8 bytes of a text, plus the marks around it.
BYTES_PER_TOKEN = 4
MARK_TOKENS = 4


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def windows(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conv_id, window, n_repeated, text, loss): the training windows of all conversations.

    `turns` has one row per turn.  `n_repeated` turns at the start of a window
    repeat earlier ones.  `loss` lists the (start, end) of the texts to learn, in
    characters of `text`.  Turns of equal number are ordered by role and text, so
    repeated rows follow each other; NULL numbers come first.  A NULL role or text
    is an empty one.  An empty table gives no windows.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        escaped(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("body"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("*", (F.ceil(F.octet_length("body") / BYTES_PER_TOKEN) + MARK_TOKENS).alias("tokens")).select(
        "*", F.row_number().over(order).alias("at"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("sum"),
    ).select(
        "*", F.floor(F.col("sum") / STRIDE_TOKENS).alias("stride"),
        ((F.col("at") == 1) & (F.col("role") == "system")).alias("system"),
    )
    in_stride = Window.partitionBy("conv_id", "stride")
    # A first turn stays where it is: it is a span of its own if no other turn fits beside it.
    breaks_out = (
        (F.max("at").over(in_stride) == F.col("at")) & (F.min("at").over(in_stride) < F.col("at"))
        & (F.sum("tokens").over(in_stride) > SPAN_TOKENS)
    )
    placed = placed.withColumn("window", 2 * F.col("stride") + breaks_out.cast("long"))
    # Where the span after a turn's own starts, and what the system turn leaves for repeats.
    by_span = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    placed = placed.select(
        "*", F.min("window").over(by_span).alias("next_window"), F.min("sum").over(by_span).alias("next_sum"),
        F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(order), F.lit(0)).alias("system_tokens"),
    )
    history = ~F.col("system") & (F.col("next_sum") - F.col("sum") + F.col("system_tokens") <= HISTORY_TOKENS)
    own_and_next = placed.select(
        "conv_id", "at", "role", "body",
        F.explode(F.array_compact(F.array(
            F.struct(F.col("window"), F.lit(True).alias("fresh")),
            F.when(history & F.col("next_window").isNotNull(), F.struct(F.col("next_window").alias("window"), F.lit(False).alias("fresh"))),
        ))).alias("in"),
    ).select("conv_id", "at", "role", "body", "in.window", "in.fresh")
    system = placed.where(F.col("system") & F.col("next_window").isNotNull()).select("conv_id", "at", "role", "body")
    later = placed.where("window > 0").select("conv_id", "window").distinct()
    repeated_system = later.join(system, "conv_id").select("conv_id", "at", "role", "body", "window", F.lit(False).alias("fresh"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    parts = own_and_next.unionByName(repeated_system).select(
        "conv_id", "window",
        F.struct("at", "fresh", head.alias("head"), "body", (F.col("fresh") & (F.col("role") == "assistant")).alias("learn")).alias("part"),
    )
    # A group is one window, so its size is bounded by the budgets and the longest turn.
    grouped = parts.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learn"], F.array_append(seen["spans"], F.struct(
                (seen["at"] + F.length(p["head"])).alias("start"),
                (seen["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"),
            ))).otherwise(seen["spans"]).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return grouped.select(
        "conv_id", "window", F.size(F.filter("parts", lambda p: ~p["fresh"])).alias("n_repeated"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        spans.alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars) of whole conversations, from their windows.

    `turns` are (role, text) in order, without repeats; `learned` is all text
    under the loss mask.
    """
    turn = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
    read = formatted.select(
        "conv_id", "window", F.length("text").cast("long").alias("chars"), "n_repeated",
        F.arrays_zip(
            F.regexp_extract_all("text", F.lit(turn), F.lit(1)).alias("role"),
            F.regexp_extract_all("text", F.lit(turn), F.lit(2)).alias("text"),
        ).alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"]))), "").alias("learned"),
    ).select(
        "conv_id", "chars", F.struct(
            "window",
            F.transform(
                F.slice("turns", F.col("n_repeated") + 1, F.size("turns")),
                lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")),
            ).alias("turns"),
            "learned",
        ).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.learned", "").alias("learned"), "formatted_chars"
    )
