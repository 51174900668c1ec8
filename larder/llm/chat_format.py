r"""Conversations as training windows of bounded length with a loss mask.

A running sum of turn tokens cuts a conversation into turn-aligned windows.  Each window
opens with the system turn and a little history, both masked, so that every assistant
turn is learned from exactly once.  A window keeps to its budget unless one of its turns alone
is too long for it, or the system turn takes most of it.

A turn is written ``<s>role``, a line break, its text and ``</s>``.  Inside roles and texts
``\``, ``<`` and ``[`` are written ``\b``, ``\l`` and ``\i``, so no text can imitate a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.words import table_path

OPEN, CLOSE = "<s>", "</s>"
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("[", "\\i")]
#: Most tokens of a window, and of the turns repeated in it besides the system turn.
WINDOW_TOKENS = 2_048
HISTORY_TOKENS = 512
#: A token is taken to be up to four letters or digits, or one other mark.
TOKEN = r"[\p{L}\p{N}]{1,4}|[^\p{L}\p{N}\s]"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_windows(turns: DataFrame) -> DataFrame:
    """(conv_id, window, formatted, loss, n_repeated, n_tokens) from ``turns`` (conv_id, turn, role, text).

    ``loss`` lists the (start, length) of each text to learn from, in characters of
    ``formatted``; the first ``n_repeated`` turns of a window stood in earlier ones.
    Null roles and texts are empty; turns with equal numbers follow role and text; rows
    without conv_id form one conversation.  No rows give no windows.
    """
    written = F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(CLOSE))
    rows = turns.select("conv_id", "turn", "role", "text", written.alias("written")).withColumn("size", F.length("written").cast("long"))
    rows = rows.withColumn("tokens", F.regexp_count("written", F.lit(TOKEN)).cast("long"))
    order, whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text"), Window.partitionBy("conv_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("past", F.sum("tokens").over(so_far)).withColumn("place", F.row_number().over(order))
    opening = (F.col("place") == 1) & (F.coalesce("role", F.lit("")) == "system")
    system = F.coalesce(F.max(F.when(opening, F.col("tokens"))).over(whole), F.lit(0))
    rows = rows.withColumn("room", F.greatest(F.lit(WINDOW_TOKENS - HISTORY_TOKENS) - system, F.lit(HISTORY_TOKENS)))
    # The running sum is cut into equal slots.  Turns inside one slot share a window; a turn
    # that crosses into the next slot gets its own, so no window outgrows a slot.
    start = F.col("past") - F.col("tokens")
    first, last = F.floor(start / F.col("room")), F.floor((F.col("past") - 1) / F.col("room"))
    rows = rows.withColumn("slot", first * 2 + (first != last).cast("long"))
    rows = rows.withColumn("opens", (F.col("slot") != F.lag("slot").over(order)).cast("long"))
    rows = rows.withColumn("window", F.coalesce(F.sum("opens").over(so_far), F.lit(0)))
    rows = rows.withColumn("window_end", F.max("past").over(Window.partitionBy("conv_id", "window"))).withColumn("last_window", F.max("window").over(whole))
    has_next = F.col("window") < F.col("last_window")
    near = F.col("window_end") - start <= HISTORY_TOKENS
    history = F.when(opening & (F.col("last_window") > 0), F.sequence(F.lit(1).cast("long"), F.col("last_window")))
    repeats = F.coalesce(history, F.when(has_next & near, F.array(F.col("window") + 1)), F.array().cast("array<bigint>"))
    own = F.array(F.struct("window", F.lit(False).alias("repeated")))
    again = F.transform(repeats, lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))
    placed = rows.select("conv_id", "place", "role", "written", "size", "tokens", F.explode(F.concat(own, again)).alias("at"))
    turn = F.struct("place", F.col("at.repeated").alias("repeated"), "written", F.length(escape(F.coalesce("role", F.lit("")))).alias("role_size"), (F.col("role") == "assistant").alias("answer"), "size")
    grouped = placed.groupBy("conv_id", F.col("at.window").alias("window")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("n_tokens")
    )
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,size:bigint>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        head = t["role_size"] + len(OPEN) + 1
        span = F.struct((state["at"] + head).cast("long").alias("start"), (t["size"] - head - len(CLOSE)).cast("long").alias("size"))
        spans = F.when(t["answer"] & ~t["repeated"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + t["size"]).alias("at"), spans.alias("spans"))

    return grouped.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.aggregate("turns", nothing, add)["spans"].alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"), "n_tokens",
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read from its formatted windows.

    Returns conv_id, n_turns, turns (role, line break, text, line break for each turn),
    loss (all text under the mask) and formatted_chars.
    """
    marked = F.split("formatted", CLOSE, -1)
    new = F.slice(marked, F.col("n_repeated") + 1, F.size(marked) - 1 - F.col("n_repeated"))
    turns = F.transform(new, lambda t: F.concat(unescape(F.substring(t, len(OPEN) + 1, F.length(t))), F.lit("\n")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["size"])))
    parts = windows.select(
        "conv_id", "window", F.size(new).alias("n"), F.array_join(turns, "").alias("turns"),
        F.array_join(learned, "").alias("loss"), F.length("formatted").alias("chars"),
    )
    in_order = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
    )
    return in_order.select(
        "conv_id", "n_turns", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.loss", "").alias("loss"), "formatted_chars"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and the learned text read back from the formatted ``turns``.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    return read_back(format_windows(turns)).select(
        "conv_id", "n_turns", F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
