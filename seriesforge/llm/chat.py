"""Conversations as training texts in windows of a token budget.

Turns are rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Strings inside roles and texts that
chat templates use for control, such as ``<|im_end|>``, ``</s>`` or ``[INST]``, are broken up by a
backslash, and backslashes are doubled, so every turn can be read back exactly.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns: turns that start in the
same half of the budget form a span, and a turn longer than that stands alone. A window holds the
conversation's opening system turn, as many of the last ``history`` turns before the span as still
fit, and the span. It exceeds the budget only where a single turn, with the system turn, does.

The loss covers the texts of the span's assistant turns. Repeated turns are masked, so each assistant
text is learned once. Turns are ordered by ``turn``, equal ones by role and text; null roles and texts
count as empty, repeated rows are turns of their own, and rows without a ``conv_id`` form one
conversation. An empty table gives no windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 2
TURN_TOKENS = 4  # the template's own marks

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def n_tokens(text: Column) -> Column:
    """Words and single marks: a stand-in for a tokenizer that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, repeated, loss`` for every window.

    ``repeated`` counts the leading turns that an earlier window holds too; ``loss`` lists the
    characters to learn as ``(start, length)``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sofar, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = (
        conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("n", F.row_number().over(order))
        .withColumn("tokens", n_tokens(F.col("text")) + TURN_TOKENS)
        .withColumn("piece", F.struct("n", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("learn")))
        .withColumn("system", F.first(F.when((F.col("n") == 1) & (F.col("role") == "system"), F.struct("piece", "tokens"))).over(sofar))
        .withColumn("room", F.greatest(budget - F.coalesce("system.tokens", F.lit(0)), F.lit(2)))
        .withColumn("counted", F.when((F.col("n") == 1) & F.col("system").isNotNull(), 0).otherwise(F.col("tokens")))
        .withColumn("before", F.coalesce(F.sum("counted").over(before), F.lit(0)))
        .withColumn("half", F.floor(2 * F.col("before") / F.col("room")))
        .withColumn("long", 2 * F.col("counted") > F.col("room"))
    )
    goes_on = (F.lag("half").over(order) == F.col("half")) & ~F.col("long") & ~F.lag("long").over(order)
    recent = F.collect_list(F.struct("piece", "before")).over(order.rowsBetween(-history, -1))
    spans = (
        turns.withColumn("starts", ~F.coalesce(goes_on, F.lit(False)))
        .withColumn("recent", F.when(F.col("starts"), recent))
        .withColumn("window", F.sum(F.col("starts").cast("long")).over(sofar))
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list("piece")).alias("span"),
            F.min("before").alias("before"),
            F.sum("counted").alias("tokens"),
            F.max("room").alias("room"),
            F.min_by("recent", "n").alias("recent"),
            F.min_by("system", "n").alias("system"),
        )
    )
    fits = F.filter("recent", lambda h: (F.col("before") - h["before"] + F.col("tokens") <= F.col("room")) & ((h["piece"]["n"] > 1) | F.col("system").isNull()))
    opening = F.filter(F.array("system.piece"), lambda p: p.isNotNull() & (F.col("window") > 1))
    spans = spans.withColumn("again", F.concat(opening, F.transform(fits, lambda h: h["piece"])))
    pieces = F.concat(
        F.transform("again", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text"), F.lit(False).alias("learn"))),
        F.transform("span", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text"), p["learn"].alias("learn"))),
    )
    spans = spans.select("conv_id", "window", F.size("again").alias("repeated"), pieces.alias("pieces"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + len(START) + F.length(p["role"]) + len(MIDDLE)
        spot = F.struct(start.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct(
            (start + F.length(p["text"]) + len(END)).alias("at"), F.when(p["learn"], F.concat(state["loss"], F.array(spot))).otherwise(state["loss"]).alias("loss")
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))
    rendered = F.transform("pieces", lambda p: F.concat(F.lit(START), p["role"], F.lit(MIDDLE), p["text"], F.lit(END)))
    return spans.select("conv_id", "window", F.array_join(rendered, "").alias("text"), "repeated", F.aggregate("pieces", nothing, advance, lambda s: s["loss"]).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns that each window adds, read back from its text: ``conv_id, window, turns, learned``."""
    pieces = F.split("text", r"<\|im_end\|>")
    added = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    sides = F.transform(added, lambda p: F.split(p, r"<\|im_sep\|>"))
    turns = F.transform(sides, lambda s: F.struct(unescape(s[0].substr(F.lit(len(START) + 1), F.length(s[0]))).alias("role"), unescape(s[1]).alias("text")))
    learned = F.transform("loss", lambda spot: unescape(F.col("text").substr(spot["start"] + 1, spot["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, both read back from its windows."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_turns(format_windows(conversations)).select(
        "conv_id", F.size("turns").alias("n"), "chars", F.struct("window", turns.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part")
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    turns, learned = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
