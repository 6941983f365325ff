"""Build training texts from chat logs in which messages may be streamed, edited or regenerated.

A log has one row per event: `conv_id`, `turn` (the message it applies to), `seq` (the event order
within a turn), `kind`, `role` and `text`. The event kinds are:

    message     starts a new message; multiple messages in one turn are all kept, in order
    delta       appends text to the turn's latest message
    edit        replaces the text of that message
    regenerate  restarts that message with this text, and later deltas append to it
    delete      removes that message
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slatewright.llm.arrays import split_batches
from slatewright.llm.columns import null_to_empty
from slatewright.operators.groups import join_lookup

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int32(),
        "is_whole": pa.bool_(),
        "n_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(SPAN_TYPE),
    }
)
BATCH_CHARS = 4 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `role_open`, the role, `role_close`, the text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting one into each control string,
    as in `<\\/s>`. This prevents a message from injecting a turn and is always reversible.
    """

    role_open: str = "<s><|"
    role_close: str = "|>\n"
    turn_end: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError("A control string needs two characters, and no backslash.")
        for marker in (self.role_close, self.turn_end):
            overlaps = any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if overlaps or not any(
                control in marker for control in self.control_strings
            ):
                raise ValueError(
                    f"{marker!r} must hold a control string and not overlap itself."
                )

    def escape(self, text: str) -> str:
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def header(self, role: str) -> str:
        return self.role_open + self.escape(role) + self.role_close

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation."""
        for turn in rendered.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.role_open).partition(self.role_close)
            yield self.unescape(role), self.unescape(text)


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert final messages (`conv_id`, `turn`, `role`, `text`) to an event log."""
    return messages.selectExpr(
        "conv_id", "turn", "0L AS seq", "'message' AS kind", "role", "text"
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Replay each conversation's events and render its final messages.

    Returns `conv_id`, `part`, `piece`, `n_turns`, the rendered `text` and its `loss_spans`: the
    code point ranges covering the texts of trained roles. A typical conversation is a single row
    with `is_whole` set. A long one is split across tasks into parts of `turns_per_part` turn
    numbers, and a part starts a new piece after `piece_chars` characters. Order its rows by part
    and piece to reassemble it.

    Null roles and texts are treated as empty, and a null kind as `message`. Rows with a null
    `conv_id` form one conversation. Null parts, turns and sequence numbers sort last; ties are
    broken by kind (messages first), role and text. Events other than messages are deduplicated,
    and unknown kinds are skipped. If all messages are deleted, the text is empty.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    log = events.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn DIV {turns_per_part}").alias("part"),
        "turn",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Flag each part of a multipart conversation with a leading sentinel row whose kind is null.
    parts = log.select("conv_id", "part").distinct()
    multipart_chats = parts.groupBy("conv_id").count().where("count > 1")
    sentinels = join_lookup(parts, multipart_chats, ["conv_id"], "left_semi")
    log = log.unionByName(sentinels, allowMissingColumns=True)
    event_order = [
        F.asc_nulls_last("seq"),
        F.col("kind") != "message",
        "kind",
        "role",
        "text",
    ]
    sorted_log = log.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", F.isnotnull("kind"), F.asc_nulls_last("turn"), *event_order
    )
    render = partial(_format_partition, template, piece_chars)
    return sorted_log.mapInArrow(render, from_arrow_schema(RENDERED_SCHEMA))


def replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Yield the final role and text of each message, given events sorted by turn and sequence."""
    for _, turn_events in groupby(events, itemgetter("turn")):
        role, chunks, previous = "", None, None
        for event in turn_events:
            kind, text = event["kind"], event["text"]
            if kind == "message":
                if chunks is not None:
                    yield role, "".join(chunks)
                role, chunks = event["role"], [text]
            elif kind == "delete":
                chunks = None
            elif kind in ("edit", "regenerate"):
                role, chunks = role or event["role"], [text]
            elif kind == "delta" and event != previous:
                role, chunks = role or event["role"], chunks or []
                chunks.append(text)
            previous = event
        if chunks is not None:
            yield role, "".join(chunks)


def _render(
    messages: Iterable[tuple[str, str]], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple[dict, bool]]:
    """Render the messages of one part, yielding `(piece, is_last)` pairs."""
    turns, spans, length = [], [], 0
    for role, text in messages:
        if length >= piece_chars:
            yield {
                "n_turns": len(turns),
                "text": "".join(turns),
                "loss_spans": spans,
            }, False
            turns, spans, length = [], [], 0
        header = template.header(role)
        body = template.escape(text)
        if role in template.trained_roles:
            spans.append((length + len(header), length + len(header) + len(body)))
        turns.append(header + body + template.turn_end)
        length += len(turns[-1])
    yield {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}, True


def _format_partition(
    template: ChatTemplate, piece_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches, "text", BATCH_CHARS)
    events = (row for batch in batches for row in batch.to_pylist())
    rows, buffer_size = [], 0
    for (conv_id, part), part_events in groupby(events, itemgetter("conv_id", "part")):
        is_only_part = (first := next(part_events))["kind"] is not None
        pieces = _render(
            replay_events(chain([first], part_events)), template, piece_chars
        )
        for piece, (rendered, is_last) in enumerate(pieces):
            key = {"conv_id": conv_id, "part": part, "piece": piece}
            rows.append(
                {**key, "is_whole": is_only_part and is_last and not piece, **rendered}
            )
            buffer_size += len(rendered["text"]) + 64
            if buffer_size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, RENDERED_SCHEMA)
                rows, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RENDERED_SCHEMA)
