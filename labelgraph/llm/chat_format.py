"""Training text from chat logs: rebuild each conversation from its events, then render it.

A log holds what happened, not what a conversation says in the end: answers
arrive in pieces, messages are edited, and answers are generated again. Events
are partitioned by conversation and sorted by sequence number. Windows over
them find which events still count, so nothing is folded one event at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Escaped text has a second bar after every "<|", so it holds neither a turn's marks nor this one for a line end in a role.
LINE_END = "<|n|>"


def turns_as_events(turns: DataFrame) -> DataFrame:
    """The log of finished ``turns(conv_id, turn, role, text)``: one event for each row, in order of ``turn``.

    Rows with the same turn are messages of their own, in order of role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select("conv_id", order.alias("message"), order.alias("seq"), F.lit("delta").alias("event"),
                        "role", "text")


def rebuild_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, messages)`` from ``events(conv_id, message, seq, event, role, text)``.

    ``message`` numbers a conversation's messages, ``seq`` its events. The event
    ``delta`` appends its text to the message, ``edit`` replaces what the message
    said, and ``regenerate`` does so too and removes all later messages that the
    conversation had by then. Null texts and roles are empty. A message has the
    role of its first event that counts. Events with the same ``seq`` follow in
    order of their text, and unknown events count as ``delta``.
    """
    conversation = Window.partitionBy("conv_id")
    message = Window.partitionBy("conv_id", "message")
    replaced = F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("seq"))).over(message)
    branched = F.max(F.when(F.col("event") == "regenerate", F.col("seq"))).over(
        conversation.orderBy("message").rangeBetween(Window.unboundedPreceding, -1))
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    pieces = F.array_sort(F.collect_list(F.struct("seq", text, role)))
    return (events.withColumns({"_branched": branched, "_replaced": replaced})
            .where("(_branched is null or seq > _branched) and (_replaced is null or seq >= _replaced)")
            .groupBy("conv_id", "message").agg(pieces.alias("pieces"))
            .select("conv_id", F.struct("message", F.get("pieces", 0)["role"].alias("role"),
                                        F.array_join("pieces.text", "").alias("text")).alias("whole"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("whole")).alias("messages")))


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, segments)``: each conversation as one training text and its loss mask.

    ``segments`` cuts ``formatted`` into ``(text, loss)``; only the messages of
    ``learn_role`` are under the loss. Marks inside messages are escaped, so no
    message can open or close a turn, and ``read_turns`` gives back every text.
    A conversation becomes one row, so it must fit into one.
    """
    role = lambda m: F.replace(escape(m["role"]), F.lit("\n"), F.lit(LINE_END))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    rendered = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit(TURN_START), role(m), F.lit("\n")), F.lit(False)),
        segment(escape(m["text"]), m["role"] == learn_role),
        segment(F.lit(TURN_END), F.lit(False)))))
    return (rebuild_conversations(events).select("conv_id", rendered.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of every turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")
    role = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.replace(F.substr(role(turn), F.lit(len(TURN_START) + 1)), F.lit(LINE_END), F.lit("\n"))).alias("role"),
        unescape(F.substr(turn, F.length(role(turn)) + 2)).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learnt = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "")
