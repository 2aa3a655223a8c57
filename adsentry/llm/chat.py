"""Chat conversations as training windows of bounded length, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.llm.tables import stored

#: Estimated tokens of a window, and of the earlier turns that it may repeat.
WINDOW_TOKENS, HISTORY_TOKENS = 1_024, 256
#: Earlier turns that a window may repeat.
HISTORY_TURNS = 2
START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that the marks around a turn add to its text, where a tokenizer cuts them up.
MARK_TOKENS = 16


def escape(text: Column) -> Column:
    """Part every '<' from a '|' that follows it, or follows backslashes after it, by one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """Tokens of a text, estimated from above for tokenizers that don't know its words.

    Three letters, or one of any other characters but spaces, count 1.2 tokens; a character outside ASCII
    counts two more.
    """
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z]{1,3}|\n|[^\sA-Za-z]"))
    return F.ceil(1.2 * pieces + 2 * F.regexp_count(text, F.lit(r"[^\x00-\x7F]")))


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _read_role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows: conv_id, window, text, repeated, loss_spans.

    Running sums of the turns' tokens cut a conversation into spans of whole turns that fit into a
    window beside the system turn and the history; a turn that would cross a cut, or is longer
    than a window, has a window of its own. Each window repeats the system turn (a first turn of
    that role) and up to two earlier turns of 256 tokens in all, if its own turns leave room; `repeated` counts these.
    `loss_spans` (start from 0 and length, in characters of `text`) covers the texts of assistant
    turns, each in the one window where it is new. Control strings inside texts are escaped.

    Turns go by turn, role and text, null first. Null texts and roles are empty, null conv_ids
    form one conversation, and repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        (token_estimate(text) + MARK_TOKENS).cast("long").alias("tokens"))
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    turns = turns.withColumn("head", F.length(head)).withColumn("body", escape(F.col("text"))).withColumn(
        "part", F.concat(head, "body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("n", F.row_number().over(order)).withColumn("through", F.sum("tokens").over(so_far))
    is_system = (F.col("n") == 1) & (F.col("role") == "system")
    numbered = numbered.withColumn("system", F.first(F.when(is_system, F.struct("part", "tokens")), True).over(so_far))
    room = F.greatest(F.lit(1), WINDOW_TOKENS - HISTORY_TOKENS - F.coalesce("system.tokens", F.lit(0)))
    start = F.floor((F.col("through") - F.col("tokens")) / room)
    crosses = F.floor((F.col("through") - 1) / room) > start
    windowed = numbered.withColumn("window", 2 * start + crosses.cast("long"))
    opens = (F.col("n") > 1) & (F.lag("window").over(order) != F.col("window"))
    history, tokens = [], F.lit(0)
    for back in range(1, HISTORY_TURNS + 1):
        tokens = tokens + F.lag("tokens", back).over(order)
        usable = (F.col("n") - back >= 1 + F.col("system").isNotNull().cast("int")) & (tokens <= HISTORY_TOKENS) & (
            F.col("tokens") <= room)
        history.insert(0, F.when(usable, F.lag("part", back).over(order)))
    repeated = F.when(opens, F.array_compact(F.array(F.col("system.part"), *history))).otherwise(F.array().cast("array<string>"))
    rows = windowed.withColumn("again", repeated).withColumn("lead", F.array_join("again", "")).withColumn(
        "at", F.sum(F.length("lead") + F.length("part")).over(so_far) - F.length("part"))
    turn = F.struct("n", "part", "lead", "at", "head", F.length("body").alias("size"), "role")
    grouped = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.sum(F.size("again")).alias("repeated"),
        F.min(F.col("at") - F.length("lead")).alias("base"))
    targets = F.filter("turns", lambda t: t["role"] == "assistant")
    return grouped.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["lead"], t["part"])), "").alias("text"),
        "repeated", F.transform(targets, lambda t: F.struct(
            (t["at"] - F.col("base") + t["head"]).cast("int").alias("start"), t["size"].alias("length"))).alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Per window: conv_id, window, its new turns (role, text) and the texts under the loss mask, unescaped."""
    pieces = F.split("text", r"<\|im_end\|>\n")
    own = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))

    def read(piece: Column) -> Column:
        cut = F.locate("\n", piece)
        return F.struct(_read_role(F.substring(piece, F.lit(len(START) + 1), cut - 1 - len(START))).alias("role"),
                        unescape(F.substring(piece, cut + 1, F.length(piece))).alias("text"))

    return windows.select("conv_id", "window", F.length("text").alias("chars"), F.transform(own, read).alias("turns"),
                          F.transform("loss_spans", lambda s: unescape(
                              F.substring("text", s["start"] + 1, s["length"]))).alias("targets"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Write the windows of all conversations, read them back, and sum up each conversation.

    Returned per conv_id: n_turns, turns_sha256 (of role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (of all text under the loss mask), formatted_chars and n_windows.
    """
    read = read_windows(stored(chat_windows(conversations), "chat_windows"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    window = F.struct("window", said.alias("said"), F.array_join("targets", "").alias("target"))
    joined = lambda field: F.array_join(F.transform("all", lambda w: w[field]), "")
    return read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(window)).alias("all"), F.sum(F.size("turns")).alias("n_turns"),
        F.sum("chars").alias("formatted_chars"), F.count(F.lit(1)).alias("n_windows")).select(
        "conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("target")).cast("long").alias("loss_chars"), F.sha2(joined("target"), 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
