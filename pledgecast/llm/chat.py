"""Format conversations as training text with a loss mask, using vectorized columnar operations.

To avoid building a string per turn, offsets are computed from the segment lengths of a whole batch. Markers,
roles and texts are then scattered into a single buffer that backs the Arrow result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pledgecast.llm import batches as arrow
from pledgecast.llm.batches import Batches
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import with_running_totals

PART_BYTES = 1024 * 1024
_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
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
_DIGESTS_PER_BATCH = 1_000
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    The loss mask covers the texts of `trained_roles`. Within roles and texts, markers and `reserved`
    strings (tokenizer special tokens) are escaped with a backslash after their first character, and literal
    backslashes are doubled. Escaping is reversible and prevents a text from injecting another turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffixes = [
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        ]
        if any(
            marker.startswith(suffix) or suffix.startswith(marker)
            for marker in self.markers
            for suffix in suffixes
        ):
            raise ValueError(
                "markers must not overlap, or the end of a text could begin one"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The turn delimiters, in order."""
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape special tokens and backslashes in `text`."""
        tokens = ("\\", *self.markers, *self.reserved)
        pattern = "|".join(
            rf"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        # Most texts contain none of the tokens' first characters, and checking that is much cheaper than the regex.
        may_need_escaping = reduce(
            or_, map(text.contains, sorted({token[0] for token in tokens}))
        )
        return when(
            may_need_escaping, regexp_replace(text, pattern, r"$0\\")
        ).otherwise(text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` for each turn of a formatted conversation or part."""
        for turn in formatted_text.split(self.turn_end)[:-1]:
            role, text = turn.removeprefix(self.turn_start).split(self.role_end)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as `conv_id, part, n_turns, text, loss_spans, complete`.

    `loss_spans` holds the zero-based `start` and `end` code point offsets of the texts to train on. A
    conversation of up to `part_bytes` produces one `complete` row. Longer ones are split into parts of about
    that size and formatted in parallel; concatenate them in `part` order for the full text. Turns are never split.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    normalized = turns.select(
        col("conv_id").cast("long"),
        concat_ws("", col("conv_id").cast("string")).alias("conversation"),
        "turn",
        *map(arrow.whole_text, ("role", "text")),
    )
    with_size = normalized.withColumn(
        "size",
        octet_length("role") + octet_length("text") + len("".join(template.markers)),
    )
    sort_cols = [asc_nulls_last("turn"), "role", "text"]

    def format_turns(df: DataFrame, complete: bool) -> DataFrame:
        sorted_turns = df.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *sort_cols
        )
        escaped_cols = (
            template.escape(col(name)).alias(name) for name in ("role", "text")
        )
        formatted = arrow.map_batches(
            sorted_turns.select("conv_id", "part", *escaped_cols),
            lambda batches: (
                _format_parts(batch, template)
                for batch in _align_batches_to_parts(batches)
            ),
            _FORMATTED_SCHEMA,
        )
        return formatted.withColumn("complete", lit(complete))

    conv_sizes = with_size.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = LookupTable.computed(
        conv_sizes.where(col("size") > part_bytes).select("conversation"),
        "conversation",
    )
    formatted = format_turns(
        oversized.join(normalized, "left_anti").withColumn("part", lit(0).cast("long")),
        complete=True,
    )
    if oversized.is_empty:
        return formatted
    with_running_size = with_running_totals(
        oversized.join(with_size, "left_semi"), ["conversation"], sort_cols, ["size"]
    )
    with_part = with_running_size.withColumn(
        "part", expr(f"(running_size - size) DIV {part_bytes}")
    )
    return formatted.union(format_turns(with_part, complete=False))


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit checksums and counts: `conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`.

    `turns_sha256` hashes the role and text of every parsed turn, each followed by a line feed. The loss
    columns cover the unescaped text within the loss spans. SHA-256 is sequential, so all parts of a long
    conversation stream through a single task, which keeps one batch in memory at a time.
    """

    def digest_batches(batches: Batches) -> Batches:
        parts = (
            part for batch in arrow.split_batches(batches) for part in batch.to_pylist()
        )
        rows = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(rows, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_DIGEST_SCHEMA)

    columns = ["conv_id", "part", "text", "loss_spans"]
    schema = from_arrow_schema(_DIGEST_SCHEMA).toDDL()
    complete, partial = (
        formatted.where(condition).select(*columns)
        for condition in ("complete", "NOT complete")
    )
    sorted_parts = partial.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return arrow.map_batches(complete, digest_batches, schema).union(
        arrow.map_batches(sorted_parts, digest_batches, schema)
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _find_part_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row of each part in a sorted batch."""
    keys = [
        batch["conv_id"].fill_null(0),
        batch["conv_id"].is_null().cast(pa.int64()),
        batch["part"],
    ]
    keys = np.stack([key.to_numpy() for key in keys])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _align_batches_to_parts(batches: Batches) -> Batches:
    """Regroup rows into small batches that end on part boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in arrow.split_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        last_part_start = _find_part_starts(rows)[-1]
        if last_part_start:
            yield rows[:last_part_start]
        pending = [rows[last_part_start:]]
    yield from pending


def _format_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(turns)) for marker in template.markers
    )
    segments = [turn_start, turns["role"], role_end, turns["text"], turn_end]
    text_index = 3
    segment_buffers = [arrow.get_bytes_and_offsets(segment) for segment in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in segment_buffers], axis=1)
    offsets = arrow.lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, (data, _) in enumerate(segment_buffers):
        output[arrow.concat_ranges(offsets[i : -1 : len(segments)], lengths[:, i])] = (
            data
        )
    part_bounds = np.append(_find_part_starts(turns), len(turns))
    part_offsets = pa.array(offsets[part_bounds * len(segments)], pa.int32())

    char_offsets = arrow.lengths_to_offsets(
        np.stack([pc.utf8_length(segment) for segment in segments], axis=1).ravel()
    )
    part_char_starts = np.repeat(
        char_offsets[part_bounds[:-1] * len(segments)], np.diff(part_bounds)
    )
    loss_mask = pc.is_in(
        turns["role"], pa.array(template.trained_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    span_bounds = [
        (char_offsets[i :: len(segments)] - part_char_starts)[loss_mask]
        for i in (text_index, text_index + 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_bounds[:-1]),
            "part": turns["part"].take(part_bounds[:-1]),
            "n_turns": np.diff(part_bounds),
            "text": pa.StringArray.from_buffers(
                len(part_bounds) - 1, part_offsets.buffers()[1], buffer
            ),
            "loss_spans": arrow.to_list_array(
                spans, arrow.lengths_to_offsets(loss_mask)[part_bounds]
            ),
        }
    )
