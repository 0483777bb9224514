"""Chat conversations as training windows with a loss mask, in DataFrame functions only.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings that
occur inside a role or a text, these and those of common chat models, get a
backslash after their first character; reading removes it again.

Long conversations are cut into windows at turns. A window takes turns until the
next one would exceed its budget. It repeats the system turn and the turns just
before it, as many as prefix sums of the turns' tokens allow. The loss mask covers each assistant text in the one
window where it is new, never where it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 128

#: First character and rest of every control string.
_CONTROL = r"(\|(?:turn|text|end|im_start|im_end|endoftext|startoftext)\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Text in which no control string occurs; ``unescape`` gives the text back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def rough_tokens(text: Column) -> Column:
    """A quarter of the characters, a usual estimate of a text's tokens."""
    return F.ceil(F.char_length(text) / 4)


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
                         tokens: Callable[[Column], Column] = rough_tokens) -> DataFrame:
    """Cut conversations into formatted windows.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Returns per
    window: ``conv_id``, ``window`` (numbers ascend within a conversation),
    ``text`` (formatted), ``repeated`` (how many of its first turns repeat
    earlier ones) and ``loss`` (array of ``start, length`` in characters of
    ``text``, from 0).

    Turns are ordered by ``turn``, NULL last, then role and text. A NULL role or text is
    empty; rows with a NULL ``conv_id`` form one conversation. A window stays
    within ``window_tokens`` unless the system turn and a single other turn are
    longer: turns are never cut.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    piece = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"), escape(F.col("text")),
                     F.lit("<|end|>"))
    span = "struct<start:int,length:int>"
    target = F.when(F.col("role") == "assistant", F.struct(
        (F.char_length(escape(F.col("role"))) + 16).alias("start"), F.char_length(escape(F.col("text"))).alias("length")))
    rows = rows.withColumn("at", F.row_number().over(by_turn)) \
        .withColumn("n", (tokens(F.col("text")) + 8).cast("long")) \
        .withColumn("system", (F.col("at") == 1) & (F.col("role") == "system")) \
        .withColumn("piece", piece).withColumn("target", target.cast(span)).drop("role", "text")

    # Tokens before each turn, and the turns just before it that fit into the history. A system turn is never history.
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("before", F.when(~F.col("system"), F.sum(
        F.when(F.col("system"), 0).otherwise(F.col("n"))).over(so_far) - F.col("n")))
    recent = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history_tokens, -1)
    rows = rows.withColumn("history", F.count("before").over(recent).cast("int")) \
        .withColumn("history_n", F.coalesce(F.col("before") - F.min("before").over(recent), F.lit(0)))

    talks = rows.groupBy("conv_id").agg(
        F.max(F.when(F.col("system"), F.struct("piece", "n"))).alias("head"),
        F.array_sort(F.collect_list(F.when(~F.col("system"), F.struct(
            "at", "n", "history", "history_n", "piece", "target")))).alias("turns"))

    def place(state: Column, turn: Column) -> Column:
        """Add a turn to the open window, or open the next one with it, and with its history if that fits too."""
        number, budget = state["number"] + 1, window_tokens - F.coalesce("head.n", F.lit(0))
        fits = (number > 1) & (state["used"] + turn["n"] <= budget)
        recalls = turn["history_n"] + turn["n"] <= budget
        opened = F.struct(number.alias("first"), F.when(recalls, turn["history"]).otherwise(0).alias("repeated"))
        return F.struct(
            number.alias("number"),
            F.when(fits, state["used"] + turn["n"]).when(recalls, turn["history_n"] + turn["n"])
            .otherwise(turn["n"]).alias("used"),
            F.when(fits, state["starts"]).otherwise(F.concat(state["starts"], F.array(opened))).alias("starts"))

    nothing = F.struct(F.lit(0).alias("number"), F.lit(0).cast("long").alias("used"),
                       F.array().cast("array<struct<first:int,repeated:int>>").alias("starts"))
    # A conversation of nothing but a system turn is one window.
    alone = F.array(F.struct(F.lit(1).alias("first"), F.lit(0).alias("repeated")))
    talks = talks.withColumn("starts", F.when(F.size("turns") == 0, alone)
                             .otherwise(F.aggregate("turns", nothing, place)["starts"]))

    def window(start: Column, i: Column) -> Column:
        """Number, turns and count of repeated turns of the window with index ``i``."""
        first = start["first"] - start["repeated"]
        end = F.coalesce(F.get("starts", i + 1)["first"], F.size("turns") + 1)
        own = F.transform(F.slice("turns", first, end - first), lambda turn, k: F.struct(
            turn["piece"].alias("piece"), F.when(k >= start["repeated"], turn["target"]).alias("target")))
        head = F.when(F.col("head").isNotNull(), F.array(F.struct(
            F.col("head.piece").alias("piece"), F.lit(None).cast(span).alias("target"))))
        again = F.when(F.col("head").isNotNull() & (i > 0), 1).otherwise(0)
        return F.struct(i.cast("long").alias("window"), F.coalesce(F.concat(head, own), own).alias("parts"),
                        (start["repeated"] + again).alias("repeated"))

    windows = talks.select("conv_id", F.inline(F.transform("starts", window)))
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("loss")),
        lambda found, part: F.struct(
            (found["at"] + F.char_length(part["piece"])).alias("at"),
            F.when(part["target"].isNull(), found["loss"]).otherwise(F.concat(found["loss"], F.array(F.struct(
                (found["at"] + part["target"]["start"]).alias("start"),
                part["target"]["length"].alias("length"))))).alias("loss")))
    return windows.select("conv_id", "window", F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("text"),
                          "repeated", spans["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows.

    Returns per conversation: ``conv_id``, ``turns`` (array of ``role, text``, each
    turn once, in order), ``loss_text`` (all text under the loss mask, unescaped)
    and ``formatted_chars``.
    """
    pieces = F.slice(F.split("text", r"<\|turn\|>"), F.col("repeated") + 2, F.length("text") + 1)
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, "<|text|>", 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, "<|text|>", -1), "<|end|>", 1)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read_back = windows.select("conv_id", "window", turns.alias("turns"), F.array_join(targets, "").alias("loss_text"),
                               F.char_length("text").cast("long").alias("chars"))
    return read_back.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss_text"))).alias("w"),
        F.sum("chars").alias("formatted_chars")) \
        .select("conv_id", F.flatten(F.col("w.turns")).alias("turns"),
                F.array_join(F.col("w.loss_text"), "").alias("loss_text"), "formatted_chars")


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of conversations that were read back."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def format_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    """Training windows of all conversations."""
    return format_conversations(read(spark, root, "conversations"))
