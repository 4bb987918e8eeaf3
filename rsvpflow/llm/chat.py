"""Conversations as training text: budgeted windows with a loss mask.

Each turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Strings
in a text that chat templates use for control get a backslash after their first
character, so no text can open or close a turn; reading removes it again.

A long conversation is cut at turns. Prefix sums of turn tokens choose the spans, so that no
task needs a whole conversation. A later window first repeats the conversation's first system
turn and up to ``history`` tokens of the turns just before it. Only new assistant turns are under
the loss mask, so each is learned once. A window has ``budget`` tokens at most, repeated turns
included, unless a single turn doesn't fit beside the system turn: turns are never split.

Turns are ordered by ``turn``, then role and text, nulls first. A null role or text counts
as empty. Rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.ranking import running_totals
from rsvpflow.plans.storage import run_folder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates: a first character, then the rest.
FIRST = r"([<\[])"
REST = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"

TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
BUDGET, HISTORY = 1024, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + r"\\(\\*)" + REST, "$1$2$3")


def _in_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """The turns with their place: ``start`` and ``end`` in tokens of the conversation, and those of their window.

    The conversation is cut into stretches as long as the new turns of a window may be. A turn belongs to the
    stretch in which it ends. Only the first one of a stretch can begin before it; if the
    stretch's turns are too long together, that turn gets a window by itself.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + 4)
    first = F.min(F.struct("turn", "text", "tokens")).alias("system")
    system = rows.where("role = 'system'").groupBy(F.col("conv_id").alias("of")).agg(first)
    system = system.select("of", F.col("system.tokens").alias("system_tokens"))
    rows = rows.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    rows = rows.withColumn("system_tokens", F.coalesce("system_tokens", F.lit(0)))
    rows = running_totals(rows, ["turn", "role", "text"], "tokens", "start", group="conv_id")

    room = F.greatest(budget - history - F.col("system_tokens"), F.lit(1))
    rows = rows.withColumn("end", F.col("start") + F.col("tokens")).withColumn("room", room)
    rows = rows.withColumn("stretch", F.floor((F.col("end") - 1) / F.col("room")))
    stretch = Window.partitionBy("conv_id", "stretch")
    rows = rows.withColumns({
        "from": F.min("start").over(stretch), "cut": F.min("end").over(stretch), "to": F.max("end").over(stretch)
    })
    whole, leads = F.col("to") - F.col("from") <= F.col("room"), F.col("start") == F.col("from")
    return rows.select(
        "conv_id", "role", "text", "system_tokens", "start", "end",
        F.when(whole | leads, F.col("from")).otherwise(F.col("cut")).alias("window"),
        F.when(~whole & leads, F.col("cut")).otherwise(F.col("to")).alias("window_end"),
    )


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``loss`` and ``repeated``.

    ``window`` is the number of tokens of the conversation before its first new turn.
    ``loss`` lists the spans (``start``, ``length`` in characters of ``text``) to learn from;
    ``repeated`` is the number of turns at its start that earlier windows had.
    """
    spark = turns.sparkSession
    placed = _in_windows(turns, budget, history)
    folder = run_folder(spark, "chat-windows")
    placed.write.parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)

    left = budget - F.col("system_tokens") - (F.col("window_end") - F.col("window"))
    windows = placed.groupBy(F.col("conv_id").alias("of"), F.col("window").alias("into")).agg(
        F.min(F.greatest(F.least(F.lit(history), left), F.lit(0))).alias("free")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    # The system turn goes into every later window, and the turns just before a window into that one.
    turn = F.struct("start", "window", "text")
    system = placed.where("role = 'system'").groupBy("conv_id").agg(F.min(turn).alias("s"))
    system = system.select("conv_id", F.lit("system").alias("role"), "s.text", "s.start", "s.window")
    first = system.select(F.col("conv_id").alias("of"), F.col("start").alias("into"))
    recent = placed.where(F.col("window_end") - F.col("start") <= history)
    recent = recent.join(first, same & (F.col("start") == F.col("into")), "left_anti")
    recent = recent.join(windows, same & (F.col("window_end") == F.col("into")))
    recent = recent.where(F.col("window_end") - F.col("start") <= F.col("free"))
    system = system.join(windows, same & (F.col("into") > F.col("window")))
    columns = ["conv_id", "role", "text", "start"]
    again = recent.select(*columns, F.col("into").alias("window")).union(system.select(*columns, F.col("into").alias("window")))
    rows = placed.select(*columns, "window", F.lit(0).alias("old")).union(again.withColumn("old", F.lit(1)))

    rows = rows.withColumn("head", F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))).withColumn("body", escape(F.col("text")))
    piece = F.concat("head", "body", F.lit(CLOSE + "\n"))
    before = Window.partitionBy("conv_id", "window").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length(piece)).over(before), F.lit(0)) + F.char_length("head")
    learn = (F.col("old") == 0) & (F.col("role") == "assistant")
    rows = rows.select(
        "conv_id", "window", F.col("start").alias("n"), piece.alias("piece"), "old",
        F.when(learn, F.struct(start.alias("start"), F.char_length("body").alias("length"))).alias("loss"),
    )
    return rows.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "piece"))), lambda t: t["piece"]), "").alias("text"),
        F.sort_array(F.collect_list("loss")).alias("loss"),
        F.sum("old").alias("repeated"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns in formatted windows, each once: ``conv_id``, ``window``, ``n``, ``role`` and ``text``."""
    turns = F.posexplode(F.split("text", CLOSE.replace("|", r"\|") + "\n"))
    rows = windows.select("conv_id", "window", "repeated", turns.alias("n", "turn"))
    rows = rows.where(F.col("turn").startswith(OPEN) & (F.col("n") >= F.col("repeated")))
    line = F.instr("turn", "\n")
    return rows.select(
        "conv_id", "window", "n",
        F.url_decode(F.substring("turn", F.lit(len(OPEN) + 1), line - len(OPEN) - 1)).alias("role"),
        unescape(F.substring("turn", line + 1, F.char_length("turn"))).alias("text"),
    )


def read_loss(windows: DataFrame) -> DataFrame:
    """The texts under the loss mask: ``conv_id``, ``window``, ``start`` and ``text``."""
    spans = windows.select("conv_id", "window", "text", F.explode("loss").alias("span"))
    learned = F.substring("text", F.col("span.start") + 1, F.col("span.length"))
    return spans.select("conv_id", "window", "span.start", unescape(learned).alias("text"))
