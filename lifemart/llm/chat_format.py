"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds one row per event: streamed pieces of a message, edits and
regenerations. ``fold_events`` sorts each message's events by sequence and
folds them into its final text; ``render`` orders a conversation's messages
and writes them with one template::

    <turn user>How do I sort a list?</turn>
    <turn assistant>Call sorted(list).</turn>

``&`` and ``<`` inside texts are written as entities, so no text can open or
close a turn, and ``read_turns`` gives back exactly what went in.

All steps are DataFrame expressions. Both groupings combine rows before they
shuffle, and pieces are sorted and joined in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, CLOSE = "<turn ", ">", "</turn>\n"
#: Events that put their own text in place of all that the message said before; any other kind adds to it.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` without characters that mean something to the template."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """Undo ``escape``; ampersands come last, so that an escaped entity stays text."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, seq, role, text) of an event log.

    ``events`` has conv_id, message_id, seq, kind, role and text. The text of a
    message is that of its last event of a kind in ``RESETS`` and of all events
    behind it, in order of seq. Its place in the conversation is its first seq,
    its role that of its first event that names one. Null texts are empty; null
    seqs come first; events of one message with equal seqs are ordered by kind
    and text.
    """
    event = F.struct(
        "seq", (~F.coalesce(F.col("kind").isin(*RESETS), F.lit(False))).alias("adds"), F.coalesce("text", F.lit("")).alias("text")
    )
    folded = events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_list(event)).alias("log"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("first"),
    )
    last_reset = F.array_max(F.transform("log", lambda e, i: F.when(e["adds"], 0).otherwise(i)))
    pieces = F.slice("log", last_reset + 1, F.size("log"))
    return folded.select(
        "conv_id",
        F.col("log")[0]["seq"].alias("seq"),
        F.col("first.role").alias("role"),
        F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss_runs.

    Messages are ordered by seq, those with equal seqs by role and text; equal
    rows are turns of their own. A null role is written as an empty one.
    ``loss_runs`` has an entry per turn: the characters before the text to learn
    (``skip``) and that text's length (``take``), which is 0 for turns of roles
    other than ``learn_from``.
    """
    turn = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit(">"), F.lit("&gt;")), F.lit(TEXT))
    take = lambda t: F.when(t["role"] == learn_from, F.length(escape(t["text"]))).otherwise(0)
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(CLOSE))), "").alias(
            "formatted"
        ),
        F.transform("turns", lambda t: F.struct(F.length(head(t)).alias("skip"), take(t).alias("take"))).alias(
            "loss_runs"
        ),
    )


def _parts(formatted: Column) -> Column:
    """The turns of a training text without their closing marks."""
    parts = F.split(formatted, CLOSE)
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(formatted: Column) -> Column:
    """The turns of a training text as array<struct<role, text>>."""

    def read(part: Column) -> Column:
        role = F.replace(F.substring_index(part, TEXT, 1), F.lit(OPEN), F.lit(""))
        text = F.substring(part, F.instr(part, TEXT) + 1, F.length(part))
        return F.struct(
            unescape(F.replace(role, F.lit("&gt;"), F.lit(">"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(_parts(formatted), read)


def read_loss_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    learn = F.zip_with(_parts(formatted), loss_runs, lambda part, run: F.substring(part, run["skip"] + 1, run["take"]))
    return unescape(F.array_join(learn, ""))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and check them by what can be read back from the training texts.

    Each row of ``conversations`` (conv_id, turn, role, text) is one message.
    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 of the text under the loss mask, and
    formatted_chars.
    """
    events = conversations.select(
        "conv_id",
        F.monotonically_increasing_id().alias("message_id"),
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
    formatted = render(fold_events(events))
    turns, loss = read_turns(F.col("formatted")), read_loss_text(F.col("formatted"), F.col("loss_runs"))
    read = formatted.select("conv_id", F.length("formatted").alias("formatted_chars"), turns.alias("turns"), loss.alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
