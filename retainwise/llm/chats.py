r"""Chats as training texts: windows of whole turns within a token budget, with a loss mask.

A turn is written as `<|role|>text<|/|>`.  Control strings that occur inside a
text get a backslash after their first character (one more, if they have some
already), which reading back takes away.

Prefix sums of the turns' tokens decide where a new window begins.  Every window
starts with the conversation's system turn, if it came before, and with as many
of the preceding turns, from however many windows, as fit the history budget.  The loss mask covers assistant
texts in the one window where they are new, so that each is learned once.

Everything here is a DataFrame expression; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
# Turns are grouped by this many turn numbers at most; a new group begins a new
# window.  Bounds what one task holds of a very long conversation.
GROUP_TURNS = 256

TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
TURN_TOKENS = 3   # the marks around a text
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
CLOSE = "<|/|>"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _opening(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"))


def _spans(turns: Column, budget: Column) -> Column:
    """Per turn: its window's number and the tokens before it."""
    start = F.struct(F.lit(0).alias("window"), F.lit(0).cast("long").alias("opened"), F.lit(0).cast("long").alias("sum"),
                     F.array().cast("array<struct<window: int, before: bigint>>").alias("places"))

    def add(done: Column, turn: Column) -> Column:
        after = done["sum"] + turn["tokens"]
        full = (after - done["opened"] > budget) & (done["sum"] > done["opened"])
        window = done["window"] + full.cast("int")
        return F.struct(window.alias("window"), F.when(full, done["sum"]).otherwise(done["opened"]).alias("opened"),
                        after.alias("sum"),
                        F.concat(done["places"], F.array(F.struct(window.alias("window"), done["sum"].alias("before"))))
                        .alias("places"))
    return F.aggregate(turns, start, add, lambda done: done["places"])


def _tokens_from(turns: Column, i: Column) -> Column:
    return F.aggregate(F.slice(turns, i + 1, F.size(turns)), F.lit(0).cast("long"), lambda n, t: n + t["tokens"])


def _earlier_turns(parts: DataFrame, history_tokens: int) -> DataFrame:
    """(earlier_conv, earlier_part, earlier): the turns before each part that fit the history budget.

    They have window -1, and their tokens count back from the part's beginning.
    """
    most = max(history_tokens // TURN_TOKENS, 1)

    def last(turns: Column) -> Column:
        return F.slice(turns, F.greatest(F.size(turns) - most + 1, F.lit(1)), most)

    # a turn that does not fit any more stays, without a long text, to keep out those before it
    ends = F.filter(last(F.col("turns")), lambda t, i: _tokens_from(last(F.col("turns")), i + 1) <= history_tokens)
    ends = F.transform(ends, lambda t: t.withField("text", F.when(t["tokens"] <= history_tokens, t["text"])))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(-most, -1)
    found = (parts.select("conv_id", "part", ends.alias("ends"))
             .select("conv_id", "part", F.flatten(F.collect_list("ends").over(before)).alias("ends"))
             .select("conv_id", "part", last(F.col("ends")).alias("ends")))
    placed = F.transform("ends", lambda t, i: F.struct(
        t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"), F.lit(-1).alias("window"),
        (-_tokens_from(F.col("ends"), i)).alias("before")))
    return found.select(F.col("conv_id").alias("earlier_conv"), F.col("part").alias("earlier_part"),
                        F.filter(placed, lambda t: -t["before"] <= history_tokens).alias("earlier"))


def chat_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                 history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of (conv_id, turn, role, text) rows.

    Returns conv_id, `part` and `window` (their order within the conversation),
    `text`, `n_repeated` (leading turns that an earlier window has as well), and
    `loss` (start and length, in characters of `text`, of each part to learn).

    Turns are ordered by number, then role and text, so repeated turns stay and
    stand side by side; those without a number come first.  Null roles and texts
    count as empty.  A turn longer than the budget has a window of its own.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / GROUP_TURNS), F.lit(-1)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                 (F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)) + TURN_TOKENS).cast("long")
                 .alias("tokens")).alias("t"))
    grouped = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    whole = (turns.groupBy(F.col("conv_id").alias("whole_conv"))
             .agg(F.min(F.when(F.col("t.role") == "system", F.col("t"))).alias("system"),
                  F.min("part").alias("first_part"), F.max("part").alias("last_part")))
    known = grouped.join(whole, grouped["conv_id"].eqNullSafe(whole["whole_conv"])).drop("whole_conv")
    earlier = _earlier_turns(known.where("first_part < last_part"), history_tokens)
    known = known.join(earlier, known["conv_id"].eqNullSafe(earlier["earlier_conv"])
                       & (known["part"] == earlier["earlier_part"]), "left")
    budget = F.greatest(window_tokens - history_tokens - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    placed = known.withColumn("places", _spans(F.col("turns"), budget)).withColumn(
        "turns", F.transform("turns", lambda t, i: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"), F.get("places", i)["window"].alias("window"), F.get("places", i)["before"].alias("before"))))
    placed = placed.withColumn("turns", F.concat(
        F.coalesce("earlier", F.array().cast(placed.schema["turns"].dataType)), "turns"))
    numbers = F.sequence(F.lit(0), F.element_at("places", -1)["window"])
    windows = placed.select("conv_id", "part", "turns", "system", F.explode(numbers).alias("window"))
    own = F.filter("turns", lambda t: t["window"] == F.col("window"))
    windows = windows.withColumn("own", own)
    opened = F.get("own", F.lit(0))["before"]
    windows = windows.withColumn("history", F.filter("turns", lambda t: (t["window"] < F.col("window"))
                                                     & (opened - t["before"] <= history_tokens)))
    return _formatted(windows)


def _formatted(windows: DataFrame) -> DataFrame:
    def plain(turns: Column, new: bool) -> Column:
        return F.transform(turns, lambda t: F.struct(
            t["role"].alias("role"), escape(t["text"]).alias("text"), F.lit(new).alias("new")))
    shown = F.concat("history", "own")
    first = F.get(shown, F.lit(0))
    earlier = F.col("system").isNotNull() & ~F.exists(shown, lambda t: (t["role"] == "system")
                                                      & t["turn"].eqNullSafe(F.col("system.turn"))
                                                      & (t["text"] == F.col("system.text")))
    earlier = earlier & (F.col("system.turn").isNull() | (F.col("system.turn") <= first["turn"]))
    system = F.when(earlier, F.array("system")).otherwise(F.array().cast("array<struct<turn: bigint, role: string, text: string, tokens: bigint>>"))
    turns = windows.select("conv_id", "part", "window", F.concat(plain(system, False), plain(F.col("history"), False), plain(F.col("own"), True)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSE))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def add(done: Column, turn: Column) -> Column:
        begin, length = done["at"] + F.length(_opening(turn["role"])), F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(CLOSE)).alias("at"),
                        F.when(turn["new"] & (turn["role"] == "assistant"), F.concat(done["loss"], span))
                        .otherwise(done["loss"]).alias("loss"))
    return turns.select(
        "conv_id", "part", "window", text.alias("text"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"),
        F.aggregate("turns", start, add, lambda done: done["loss"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns that a window's text was made from."""
    turns = F.split(text, r"<\|/\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<\|([^|]*)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|[^|]*\|>", "")).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text to learn, read back from its windows."""
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.greatest(F.size(read_turns(F.col("text"))), F.lit(1)))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id", F.length("text").alias("chars"), F.size(new).alias("turns"),
        F.struct("part", "window", F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), F.array_join(learned, "").alias("loss")).alias("w"))
    joined = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("turns").alias("n_turns"),
                                         F.sum("chars").alias("formatted_chars"))
    turns, loss = F.array_join("w.turns", ""), F.array_join("w.loss", "")
    return joined.select("conv_id", "n_turns", F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                         F.length(loss).cast("long").alias("loss_chars"),
                         F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
