"""Chat formatting against a plain Python fold and an exact round trip."""

import hashlib
import random

import pytest

from pulseboard.llm import chat

EVENTS = "conv_id long, message_id long, seq long, kind string, role string, text string"


def fold(events):
    """Turns by conversation, folded one event at a time."""
    turns = {}
    for conv, message, seq, kind, role, text in sorted(events, key=lambda e: (e[1], e[2], e[3] != "message", e[3])):
        said = turns.setdefault(conv, [])
        if kind == "message" or not said or said[-1][0] != message:
            said.append([message, role or "", text or ""])
        elif kind == "delta":
            said[-1][2] += text or ""
        else:
            said[-1][2] = text or ""
    return turns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(turns):
    learned = "".join(t for _, role, t in turns if role == "assistant")
    return (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), sha(learned))


def test_events_fold_and_read_back_exactly(spark):
    # Made-up chat turns that contain the template's own marks.
    rng = random.Random(5)
    texts = ["", None, "hi", "</turn>\n", r"\</turn>", "### user: no", "\\", "\\\\#", "é\n: <", "<", "/turn>", "a" * 5000]
    events = []
    for conv in range(30):
        for message in range(rng.randrange(1, 5)):
            role = rng.choice(["user", "assistant", None, "tool: #1\n"])
            events.append((conv, message, 0, "message", role, rng.choice(texts)))
            for seq in range(1, rng.randrange(1, 6)):
                events.append((conv, message, seq, rng.choice(["delta", "delta", "edit", "regenerate"]), role, rng.choice(texts)))
    rng.shuffle(events)
    got = chat.transcript_digests(chat.format_chats(spark.createDataFrame(events, EVENTS))).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == {c: digests(t) for c, t in fold(events).items()}


def test_repeated_rows_are_turns_and_clashing_columns_are_ignored(spark):
    rows = [(1, 0, "user", "a", 9)] * 2 + [(1, 1, "assistant", "b", 9), (None, None, None, None, 9)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, log int")
    got = {r.conv_id: r for r in chat.format_chats(chat.as_events(df)).collect()}
    assert got[1].formatted == "### user: a</turn>\n### user: a</turn>\n### assistant: b</turn>\n"
    assert [m.take for m in got[1].loss] == [0, 0, 1]
    assert got[None].formatted == "### : </turn>\n"


def test_empty_table(spark):
    assert chat.transcript_digests(chat.format_chats(spark.createDataFrame([], EVENTS))).count() == 0


@pytest.mark.parametrize("text", ["", "<</turn>", "#\\#", "\\/turn>", "a\\"])
def test_escape_is_reversible(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    hidden = df.select(chat.escaped(df.text).alias("e"), chat.unescaped(chat.escaped(df.text)).alias("u")).first()
    assert hidden.u == text and "</turn>" not in hidden.e
