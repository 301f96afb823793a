"""Convert a chat service's event log into training text with a loss mask.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a ``kind``,
and, depending on the kind, a ``role`` and ``text``:

- ``message`` starts a message with its full text or first chunk, and ``delta`` appends streamed text;
- ``edit`` replaces the text, and ``regenerate`` discards it for a new attempt, which deltas may continue;
- ``delete`` removes the message until a later ``message``, ``edit`` or ``regenerate`` event restores it.

Events may arrive out of order, and exact duplicates are applied once. Ties in ``seq`` are broken by ``EVENT_KINDS``
order, then by role and text. Null numbers sort last, and events with a null ``conv_id`` form one conversation. Null
text is treated as an empty string, as is the role of a message that never sets one. Events with an unknown or null
kind are ignored, as are extra columns. An empty log produces an empty result.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
)

from tidebook.llm.chat_template import parse, render, unescape
from tidebook.llm.rows import map_rows

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "message_id": pa.int64(),
        "formatted": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    events: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Replay events into final messages and render them (see ``chat_template``).

    Each output row has ``conv_id``, the ``turn`` and ``message_id`` of its first message, the ``formatted`` text, and
    a ``loss_mask`` of the spans written by ``loss_roles``. To bound task and row size, conversations longer than
    ``part_turns`` turns are split across rows, to be concatenated in ``turn`` and ``message_id`` order.
    Messages with a null turn go in a separate final row.
    """
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        *(col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")),
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
        floor(col("turn") / part_turns).alias("part"),
    )
    kind_rank = array_position(lit(list(EVENT_KINDS)), col("kind"))
    order = [
        *map(asc_nulls_last, ("conv_id", "turn", "message_id", "seq")),
        kind_rank,
        "role",
        "text",
    ]

    def render_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, _), part_rows in groupby(rows, itemgetter("conv_id", "part")):
            replayed = (
                (key, _replay_events(group))
                for key, group in groupby(part_rows, itemgetter("turn", "message_id"))
            )
            for messages in batched(
                ((key, turn) for key, turn in replayed if turn), part_turns
            ):
                yield conv_id, *messages[0][0], *render(
                    (turn for _, turn in messages), loss_roles
                )

    return map_rows(
        valid_events.repartition("conv_id", "part").sortWithinPartitions(*order),
        render_parts,
        _PART_SCHEMA,
    )


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for comparison with their source or a copy.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask. The parts of a conversation must be hashed
    sequentially, but only one is needed in memory at a time.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conv_parts:
                for role, text in parse(part["formatted"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_mask"]:
                    loss_text = unescape(part["formatted"][span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                formatted_chars += len(part["formatted"])
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    order = map(asc_nulls_last, ("conv_id", "turn", "message_id"))
    return map_rows(
        parts.repartition("conv_id").sortWithinPartitions(*order),
        compute_digests,
        _DIGEST_SCHEMA,
    )


def _replay_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Apply a message's events in order and return its final role and text, or None if it is deleted."""
    role, chunks, deleted = "", [], False
    for event, _ in groupby(events):
        role = event["role"] or role
        if event["kind"] == "delta":
            chunks.append(event["text"])
        else:
            chunks = [event["text"]]
            deleted = event["kind"] == "delete"
    return None if deleted else (role, "".join(chunks))
