"""Rebuild conversations from event logs and render them for training.

A log holds events in sequence: a ``message`` starts a turn, ``delta`` appends
streamed text, ``edit`` and ``regenerate`` replace what the turn said so far.
Rendered turns read ``### role: text</turn>``; inside role and text a
backslash stands before each backslash, ``#``, ``:`` (roles only) and the
slash of ``</``, so no text can forge a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
EVENT = "message"
REPLACING = ("message", "edit", "regenerate")


def escaped(text: Column, more: str = "") -> Column:
    return F.regexp_replace(text, rf"[\\#{more}]|(?<=<)/", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, message_id, seq, kind, role, text) into turns.

    Returns conv_id, message_id, part, role and text, one row per ``message``
    event.  Events are read in order of seq (null first), ties by kind, role
    and text, so the result does not depend on the order of rows.  A null kind
    means ``message``; a null text adds nothing; a repeated ``message`` event is
    a turn of its own; events before a turn's first ``message`` form a turn too.
    """
    kind = F.coalesce("kind", F.lit(EVENT))
    log = F.array_sort(F.collect_list(F.struct(
        F.coalesce("seq", F.lit(-(1 << 62))).alias("seq"), (kind != EVENT).alias("later"), kind.alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    places = F.sequence(F.lit(1), F.size("log"))
    starts = F.filter(places, lambda i: (i == 1) | (F.element_at("log", i)["kind"] == EVENT))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("log") + 1))
    runs = F.zip_with("starts", ends, lambda a, b: F.slice("log", a, b - a))
    turns = events.groupBy("conv_id", "message_id").agg(log.alias("log")).withColumn("starts", starts)
    turns = turns.select("conv_id", "message_id", F.posexplode(runs).alias("part", "run"))
    last_reset = F.array_max(F.transform("run", lambda e, i: F.when(e["kind"].isin(*REPLACING), i).otherwise(0)))
    kept = F.slice("run", last_reset + 1, F.size("run"))
    return turns.select("conv_id", "message_id", "part", F.element_at("run", 1)["role"].alias("role"),
                        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and the loss mask.

    ``loss`` has an entry per turn: the mask covers ``take`` characters after the
    turn's first ``skip``; it takes nothing of turns by other roles.  A null
    conv_id is a conversation of its own.
    """
    head = F.concat(F.lit("### "), escaped(F.col("role"), ":"), F.lit(": "))
    body = escaped(F.col("text"))
    turn = F.struct("message_id", "part", F.concat(head, body, F.lit(TURN_END)).alias("shown"),
                    F.struct(F.length(head).alias("skip"),
                             F.when(F.col("role") == learned_role, F.length(body)).otherwise(0).alias("take")).alias("loss"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.array_join(F.col("turns.shown"), "").alias("formatted"),
                        F.col("turns.loss").alias("loss"))


def format_chats(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Event logs to training texts: see ``final_messages`` and ``render``."""
    return render(final_messages(events), learned_role)


def as_events(conversations: DataFrame) -> DataFrame:
    """A finished transcript (conv_id, turn, role, text) as an event log."""
    return conversations.select("conv_id", F.col("turn").alias("message_id"), F.col("turn").alias("seq"),
                                F.lit(EVENT).alias("kind"), "role", "text")


def transcript_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Turns are split at their end marks and unescaped; the loss text is cut out
    with the mask alone.
    """
    pieces = F.split("formatted", TURN_END)
    shown = F.slice(pieces, 1, F.size(pieces) - 1)
    role = r"(?s)^### ((?:[^\\:]++|\\.)*+): .*$"
    text = r"(?s)^### (?:[^\\:]++|\\.)*+: (.*)$"
    said = F.transform("shown", lambda t: F.concat(
        unescaped(F.regexp_extract(t, role, 1)), F.lit("\n"), unescaped(F.regexp_extract(t, text, 1)), F.lit("\n")))
    learned = F.array_join(F.zip_with("shown", "loss", lambda t, m: unescaped(F.substring(t, m["skip"] + 1, m["take"]))), "")
    return (chats.withColumn("shown", shown).withColumn("learned", learned)
            .select("conv_id", F.size("shown").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
