"""Chat logs folded into messages and rendered for training.

A log has one row per event: ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and
``text``. A ``message`` starts a message, a ``delta`` adds streamed text to it, an ``edit``
replaces its text, and ``regenerate`` empties it for a new answer, whose deltas follow.
Logs are partitioned by conversation, sorted by turn and sequence, and folded as a stream,
so a task holds one message at a time, however long the conversation is.

The rendered text of a turn is ``<|turn|>role``, a line break, the text and ``<|end|>``.
Control strings start with ``<|``. Inside roles and texts a backslash is put into every
``<|`` and one more into every run of backslashes between ``<`` and ``|``, so texts can
hold no control string and come back unchanged. A span marks the assistant's text, the
only part that a model learns from.

Results for odd input: NULL roles and texts are empty; a NULL turn comes first; an event
without a message before it starts one; repeated rows are messages of their own; rows with
a NULL conversation form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.session import stored


TURN, END = "<|turn|>", "<|end|>"
LEARNED = "assistant"
_ROWS = 1000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    """Roles stand in one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def _messages(events: Iterator[dict]) -> Iterator[tuple[int | None, str, str]]:
    """Folds sorted events into (conversation, role, text)."""
    conv = role = None
    turn: object = None
    parts: list[str] | None = None
    for e in events:
        kind, text = e["kind"] or "message", e["text"] or ""
        if parts is None or kind == "message" or (conv, turn) != (e["conv_id"], e["turn"]):
            if parts is not None:
                yield conv, role or "", "".join(parts)
            conv, turn, role, parts = e["conv_id"], e["turn"], e["role"], [text]
        elif kind == "delta":
            parts.append(text)
        elif kind in ("edit", "regenerate"):
            parts = [text]
        else:
            raise ValueError(f"unknown kind of event: {kind}")
        role = e["role"] or role
    if parts is not None:
        yield conv, role or "", "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from batch.slice(start, _ROWS).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def as_events(conversations: DataFrame) -> DataFrame:
    """Finished messages (``conv_id``, ``turn``, ``role``, ``text``) as events of a log."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def render(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``place``, ``formatted``, and the learned span of it.

    ``learn_from`` and ``learn_to`` are code points in ``formatted``; NULL without a span.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("formatted", pa.string()), ("learn_from", pa.int64()), ("learn_to", pa.int64())]
    )

    def rendered(events: Iterator[dict]) -> Iterator[tuple]:
        last, place = (), 0
        for conv, role, text in _messages(events):
            place = place + 1 if (conv,) == last else 0
            last = (conv,)
            head, body = f"{TURN}{_role(role)}\n", escape(text)
            span = (len(head), len(head) + len(body)) if role == LEARNED else (None, None)
            yield conv, place, f"{head}{body}{END}", *span

    ordered = events.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return ordered.mapInArrow(
        lambda batches: _batches(rendered(_rows(batches)), schema),
        "conv_id long, place long, formatted string, learn_from long, learn_to long",
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Reads rendered messages back: turns, learned text and lengths of each conversation."""
    schema = pa.schema(
        [
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ]
    )

    def summed(rows: Iterator[dict]) -> Iterator[tuple]:
        conv: tuple = ()
        for row in rows:
            if conv != (row["conv_id"],):
                if conv:
                    yield *conv, n, turns.hexdigest(), learned, loss.hexdigest(), chars
                conv, n, learned, chars = (row["conv_id"],), 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            written = row["formatted"]
            role, _, text = written.removeprefix(TURN).removesuffix(END).partition("\n")
            turns.update(f"{_plain_role(role)}\n{unescape(text)}\n".encode())
            if row["learn_from"] is not None:
                masked = unescape(written[row["learn_from"] : row["learn_to"]])
                loss.update(masked.encode())
                learned += len(masked)
            n += 1
            chars += len(written)
        if conv:
            yield *conv, n, turns.hexdigest(), learned, loss.hexdigest(), chars

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        lambda batches: _batches(summed(_rows(batches)), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats finished conversations, stores the result and describes it as read back."""
    return digests(stored(render(as_events(conversations)), "formatted-chats"))
