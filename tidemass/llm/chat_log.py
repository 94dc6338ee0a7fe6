"""Conversations rebuilt from a log of events, and rendered for training.

The log has the events of streamed answers in any order: pieces of text (``delta``), new
versions of a message (``edit``) and fresh starts of an answer (``regenerate``). Each
message is folded from its own events; then the messages of a conversation are rendered
as one text in which control strings mark the turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
#: A control string, with any number of backslashes after its first character.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
MASKED_IN = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the last state of every message.

    ``events`` needs ``conv_id, message, seq, role, kind, text``. In the order of ``seq``
    a ``delta`` adds its text, an ``edit`` replaces all text so far by its own and a
    ``regenerate`` drops it. Null texts are empty. Events with equal ``seq`` are taken in the
    order of kind and text. An edit that is delivered twice counts once; a piece of text that
    is delivered twice is there twice.
    """
    parts = F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))
    grouped = events.groupBy("conv_id", "message").agg(F.max("role").alias("role"), F.sort_array(parts).alias("parts"))
    # counted from the end: the last event that starts the text anew, or all of them
    since = F.array_position(F.reverse(F.transform("parts", lambda x: F.coalesce(x.kind.isin("edit", "regenerate"), F.lit(False)))), True)
    last = F.when(since > 0, since).otherwise(F.size("parts")).cast("int")
    current = F.slice("parts", F.size("parts") - last + 1, last)
    text = F.array_join(F.transform(current, lambda x: F.when(x.kind == "regenerate", "").otherwise(x.text)), "")
    return grouped.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: each conversation as one text.

    ``loss_spans`` are start and length, in characters of ``formatted``, of the texts that a
    model is trained to write: those of the assistant. Messages come in the order of
    ``message``, nulls first.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE))
    body = escape(F.col("text"))
    pieces = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
    order = Window.partitionBy("conv_id").orderBy("message")
    before = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("piece")
    span = F.struct((before + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))
    pieces = pieces.withColumn("span", F.when(F.col("role") == MASKED_IN, span)).select("conv_id", F.struct("message", "piece", "span").alias("turn"))
    turns = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda x: x.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role, text``."""
    closed = F.split(formatted, CLOSE)
    opened = F.transform(F.slice(closed, 1, F.size(closed) - 1), lambda x: F.split(F.substring(x, len(OPEN) + 1, 1 << 30), r"\[/INST\]", 2))
    return F.transform(opened, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def read_masked(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, with control strings as they were written."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, x.start + 1, x.length))), "")


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from rendered conversations."""
    read = rendered.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_masked(F.col("formatted"), F.col("loss_spans")).alias("masked")
    )
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
