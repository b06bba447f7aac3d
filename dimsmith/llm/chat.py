"""Chat logs rebuilt from their events and rendered for training.

A log holds events in sequence: streamed pieces of a message, edits and
regenerations. Each conversation is sorted, its events are folded into final
messages, and the messages are rendered with control strings around them. The
assistant's words are marked as those that training learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# A backslash goes before every backslash and into every control string of this and other common templates.
_CONTROL = r"(?=\\)|(?<=<)(?=[|/<]|s>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, _CONTROL, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id``, ``message``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and
    ``text``. A ``delta`` is added to its message; an ``edit`` or a
    ``regenerate`` discards what the message held and starts it anew. Events
    count in the order of ``seq``. A null text adds nothing; the role is the
    first that is not null, else empty.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                                               F.coalesce("text", F.lit("")).alias("text"))))
    restart = F.coalesce(F.array_max(F.transform(F.filter("log", lambda x: x.kind.isin("edit", "regenerate")), lambda x: x.seq)),
                         F.get("log", F.lit(0))["seq"])
    current = F.filter("log", lambda x: F.col("restart").isNull() | (x.seq >= F.col("restart")))
    return (events.groupBy("conv_id", "message").agg(log.alias("log")).withColumn("restart", restart)
            .select("conv_id", "message",
                    F.coalesce(F.get(F.filter("log", lambda x: x.role != ""), F.lit(0))["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform(current, lambda x: x.text), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the start and end of each assistant text in the UTF-8
    bytes of ``formatted``, in order.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    pieces = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("piece")).over(earlier), F.lit(0)) + F.octet_length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.octet_length("body")).alias("end")))
    turns = F.array_sort(F.collect_list(F.struct("message", "piece", "span")))
    return (pieces.select("conv_id", "message", "piece", span.alias("span")).groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda x: x.piece), "").alias("formatted"),
                    F.filter(F.transform("turns", lambda x: x.span), lambda x: x.isNotNull()).alias("loss_spans")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render logs that hold whole messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row is a message, repeated rows too; equal turns are ordered by role,
    then text. Null turns come first. Other columns are not read.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = rows.select("conv_id", number.alias("message"), number.alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    return render(fold_events(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role and text of each message) and ``loss_text``, taken from the rendered form."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda x: x != "")
    parts = F.transform(pieces, lambda x: F.split(x, r"<\|text\|>"))
    turns = F.transform(parts, lambda x: F.struct(unescape(F.substr(x[0], F.lit(len(TURN) + 1))).alias("role"), unescape(x[1]).alias("text")))
    # the array binds the bytes once for all spans
    learned = F.transform(F.array(F.col("formatted").cast("binary")), lambda data: F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substring(data, (s.start + 1).cast("int"), (s.end - s.start).cast("int")).cast("string"))), ""))
    return formatted.withColumns({"turns": turns, "loss_text": learned[0]})


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return read_back(format_conversations(rows)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
