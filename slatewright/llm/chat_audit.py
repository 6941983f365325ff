"""Parse rendered conversations to audit their completeness and loss mask coverage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from slatewright.llm.arrays import split_batches
from slatewright.llm.chat import BATCH_CHARS, ChatTemplate

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
PIECE_COLUMNS = ("part", "piece", "text", "loss_spans")


def audit_rendered_chats(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests per conversation using only the rendered text and loss mask.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. SHA-256 is sequential, so the pieces of
    a long conversation stream through a single task, one batch at a time. Single-row conversations
    are hashed map-side in the same pass, so only their digests are shuffled.
    """
    df = rendered.select("conv_id", "is_whole", *PIECE_COLUMNS)
    schema = StructType(
        [*from_arrow_schema(DIGEST_SCHEMA), *df.select(*PIECE_COLUMNS).schema]
    ).toNullable()
    partial_df = df.mapInArrow(
        partial(_digest_whole_chats, template, to_arrow_schema(schema)), schema
    )
    partial_df = partial_df.repartition("conv_id")
    partial_df = partial_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "piece"
    )
    return partial_df.mapInArrow(
        partial(_digest_split_chats, template), from_arrow_schema(DIGEST_SCHEMA)
    )


def _digest_whole_chats(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace single-row conversations with their digests and pass other rows through."""
    for batch in split_batches(batches, "text", BATCH_CHARS):
        rows = [
            (
                {"conv_id": row["conv_id"], **_digest([row], template)}
                if row["is_whole"]
                else row
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_split_chats(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = split_batches(batches, "text", BATCH_CHARS)
    rows = (row for batch in sub_batches for row in batch.to_pylist())
    digest_rows = (
        next(group) if digest else {"conv_id": conv_id, **_digest(group, template)}
        for (conv_id, digest), group in groupby(
            rows, itemgetter("conv_id", "turns_sha256")
        )
    )
    for chunk in batched(digest_rows, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), DIGEST_SCHEMA)


def _digest(pieces: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for piece in pieces:
        counts["formatted_chars"] += len(piece["text"])
        for role, text in template.parse(piece["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in piece["loss_spans"]:
            text = template.unescape(piece["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
