"""Chat formatting: conversations as training windows of bounded length, with Spark's own functions only.

Prefix sums of turn tokens cut a conversation between turns. Every window opens with the system turn and the last turns
of the window before, both masked; each turn is trained on once. Sums run in two steps, within blocks of turns and over
the blocks' totals, so a conversation of any length is spread over tasks. Windows are strings in a template whose control
strings cannot occur in texts: there, a backslash is put into them, and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.session import stored

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
#: Tokens of new turns and of repeated ones in a window at most; a longer turn has a window to itself.
NEW_TOKENS, HISTORY_TOKENS = 2048, 512
#: Tokens are counted as runs of up to six word characters, or as single other visible characters.
TOKEN, TURN_TOKENS = r"\w{1,6}|[^\w\s]", 4
#: Turns that are summed in one step.
BLOCK_TURNS = 1024


def escaped(text: Column) -> Column:
    """A text without the opening of any control string: a backslash more stands between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _placed(turns: DataFrame) -> DataFrame:
    """The turns with the tokens before them in their conversation, and the number of the stretch they belong to.

    A stretch has half a window's tokens of turns, by where they start, or one turn that is longer than that.
    """
    order = ["turn", "role", "text"]
    size = F.regexp_count("text", F.lit(TOKEN)) + TURN_TOKENS
    ranked = turns.select("conv", "turn", "role", "text", size.cast("long").alias("size"), F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).alias("block"))
    long = F.when(F.col("size") > NEW_TOKENS // 2, 1).otherwise(0)
    in_block = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumns({"i": F.row_number().over(in_block), "before": F.sum("size").over(in_block) - F.col("size"), "breaks": 2 * F.sum(long).over(in_block) - long})
    blocks = ranked.groupBy("conv", "block").agg(F.sum("size").alias("tokens"), F.sum(long).alias("long"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv", "block", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"), F.coalesce(2 * F.sum("long").over(earlier), F.lit(0)).alias("breaks_before"), (F.row_number().over(Window.partitionBy("conv").orderBy("block")) == 1).alias("first"))
    start = F.col("offset") + F.col("before")
    stretch = F.struct((F.col("breaks_before") + F.col("breaks")).alias("breaks"), F.floor(start / (NEW_TOKENS // 2)).alias("half"))
    return ranked.join(blocks, ["conv", "block"]).select("conv", "role", "text", "size", start.alias("start"), stretch.alias("stretch"), (F.col("first") & (F.col("i") == 1) & (F.col("role") == "system")).alias("opens"))


def formatted(conversations: DataFrame) -> DataFrame:
    """Training windows: ``conv_id``, ``position``, ``window``, ``repeated`` and ``targets``.

    Rows are turns of ``conv_id``, ``turn``, ``role`` and ``text``, in the order of turn, role and text, nulls first; a null
    role or text is empty. ``position`` counts the conversation's tokens before the window's new turns and orders the
    windows; ``repeated`` is how many turns at the window's head stood in earlier ones; ``targets`` lists start and end, in
    characters of the window, of the assistant texts to be learned. Repeated rows are turns of their own, and rows without a
    conversation id are one conversation. No turn is left out or cut.
    """
    turns = conversations.select(F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = stored(_placed(turns), "chat")
    own = Window.partitionBy("conv", "stretch")
    placed = placed.withColumns({"window": F.min("start").over(own), "next": F.max(F.col("start") + F.col("size")).over(own)})
    # The turns at a window's end, except an opening system turn, come again in the next, which starts where this one ends.
    again = ~F.col("opens") & (F.col("next") - F.col("start") <= HISTORY_TOKENS)
    own_use, next_use = (F.struct(F.col(at).alias("at"), F.lit(new).alias("new")) for at, new in (("window", True), ("next", False)))
    uses = F.when(again, F.array(own_use, next_use)).otherwise(F.array(own_use))
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(NEW_LINE))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.concat(head, escaped(F.col("text")), F.lit(f"{END}\n"))
    target = F.col("use.new") & (F.col("role") == "assistant")
    shown = placed.withColumn("use", F.explode(uses)).select(
        "conv", F.col("use.at").alias("position"), F.struct("start", F.col("use.new").alias("new"), turn.alias("shown"), F.when(target, F.length(head)).alias("skip")).alias("turn")
    )
    windows = shown.groupBy("conv", "position").agg(F.sort_array(F.collect_list("turn")).alias("turns")).where("exists(turns, t -> t.new)")
    system = placed.where("opens").select("conv", F.col("start").alias("system_start"), turn.alias("system"))
    windows = windows.join(system, "conv", "left").withColumn("system", F.when(F.col("position") > 0, F.col("system")))
    body = F.concat(F.coalesce("system", F.lit("")), F.array_join("turns.shown", ""))
    return windows.select(
        F.col("conv.conv_id").alias("conv_id"), "position", body.alias("window"),
        (F.size(F.expr("filter(turns, t -> not t.new)")) + F.col("system").isNotNull().cast("int")).alias("repeated"),
        _targets(F.coalesce(F.length("system"), F.lit(0))).alias("targets"),
    )


def _targets(begin: Column) -> Column:
    """Starts and ends of the targets, from the lengths of the turns before them."""
    def add(state: Column, turn: Column) -> Column:
        start, end = state["at"] + turn["skip"], state["at"] + F.length(turn["shown"]) - len(END) - 1
        return F.struct((state["at"] + F.length(turn["shown"])).alias("at"), F.when(turn["skip"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"))))).alias("found"))

    nothing = F.struct(begin.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.aggregate("turns", nothing, add, lambda state: state["found"])


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each window and the texts to be learned, as arrays, taken from the formatted strings alone."""
    parts = F.slice(F.split("window", r"<\|im_start\|>", -1), F.col("repeated") + 2, F.size(F.split("window", r"<\|im_start\|>", -1)))

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.substring(part, F.lit(1), line - 1)
        text = F.substring(part, line + 1, F.length(part) - line - len(END) - 1)
        return F.struct(unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    learned = F.transform("targets", lambda t: unescaped(F.substring("window", t["start"] + 1, t["end"] - t["start"])))
    return windows.select("conv_id", "position", F.length("window").cast("long").alias("characters"), F.transform(parts, turn).alias("turns"), learned.alias("learned"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """For every conversation what its windows hold, read back from them: turns, texts to be learned and characters."""
    found = read_back(formatted(conversations)).select(
        F.struct("conv_id").alias("conv"),
        F.struct("position", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"),
        F.size("turns").cast("long").alias("n"), "characters",
    )
    whole = found.groupBy("conv").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("characters").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        F.col("conv.conv_id").alias("conv_id"), "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
