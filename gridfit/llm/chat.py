r"""Conversations as training text, assembled column-wise, with a loss mask.

A turn is laid out as ``<|im_start|>role``, a new line, its text and ``<|im_end|>``, and a
new line. Control strings inside roles and texts are escaped: the first character of
``<|``, ``<s>``, ``</s>``, ``[INST]`` or ``[/INST]`` gets a backslash behind it, one more
than it had, so that no text can open or close a turn and ``unescaped`` gives it back.

The layout works on whole Arrow batches: lengths and offsets of all pieces are computed
first, then headers and contents are copied into one preallocated buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfit.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
_CONTROL = r"(\||/?s>|/?INST\])"
#: Output bytes whose source positions are worked out at a time.
COPY_BYTES = 1 << 20

FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start: long, length: long>>"


def gathered(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Buffer:
    """One buffer with the given pieces of ``source``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    buffer = pa.allocate_buffer(total * source.itemsize)
    out = np.frombuffer(buffer, source.dtype)
    shift = starts - (ends - lengths)
    for at in range(0, total, COPY_BYTES):
        stop = min(at + COPY_BYTES, total)
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(ends, stop)
        inside = np.minimum(ends[first:last + 1], stop) - np.maximum((ends - lengths)[first:last + 1], at)
        out[at:stop] = source[np.arange(at, stop) + np.repeat(shift[first:last + 1], inside)]
    return buffer


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.fill_null(""), r"(<|\[)(\\*)" + _CONTROL, r"\1\2\\\3")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.frombuffer((START + "\n" + END).encode(), np.uint8)
    for batch in batches:
        turns = batch.column(1)
        rows, per_row = turns.flatten(), np.diff(turns.offsets.to_numpy())
        count = len(rows)
        role = pc.replace_substring(rows.field("role").fill_null(""), "%", "%25")
        role = _escaped(pc.replace_substring(role, "\n", "%0A"))
        role_data, role_at = text_bytes(role)
        text_data, text_at = text_bytes(_escaped(rows.field("text")))
        source = np.concatenate([marks, role_data, text_data])
        starts, lengths = np.zeros((2, count, 5), np.int64)
        starts[:, 1], lengths[:, 1] = len(marks) + role_at[:-1], np.diff(role_at)
        starts[:, 3], lengths[:, 3] = len(marks) + len(role_data) + text_at[:-1], np.diff(text_at)
        for k, mark, size in ((0, 0, len(START)), (2, len(START), 1), (4, len(START) + 1, len(END))):
            starts[:, k], lengths[:, k] = mark, size
        data = gathered(source, starts.ravel(), lengths.ravel())
        ends = np.concatenate([[0], np.cumsum(lengths.sum(1))])
        row_at = np.concatenate([[0], np.cumsum(per_row)])
        offsets = pa.array(ends[row_at], pa.int32())
        formatted = pa.StringArray.from_buffers(len(batch), offsets.buffers()[1], data)
        spoken = pc.equal(rows.field("role").fill_null(""), ASSISTANT).to_numpy(zero_copy_only=False)
        begins = ends[:-1] + lengths[:, :3].sum(1) - np.repeat(ends[row_at[:-1]], per_row)
        masked = np.concatenate([[0], np.cumsum(spoken)])[row_at]
        spans = pa.ListArray.from_arrays(pa.array(masked, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(begins[spoken]), pa.array(lengths[spoken, 3])], ["start", "length"]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(per_row, pa.int64()), formatted, spans],
                                         ["conv_id", "n_turns", "formatted", "loss_spans"])


def format_conversations(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` text and the byte spans that count for the loss.

    Turns are ordered by ``turn``, ties by role and text; nulls come first. Null roles and
    texts are empty. ``loss_spans`` cover the texts of assistant turns. Rows without
    ``conv_id`` form one conversation.
    """
    rows = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    return whole.mapInArrow(_format, FORMATTED).withColumnRenamed("conv_id", conv_id)


def unescaped(text: Column) -> Column:
    """Undo the escaping of control strings."""
    return F.regexp_replace(text, r"(<|\[)(\\*)\\" + _CONTROL, "$1$2$3")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    def turn(piece: Column) -> Column:
        at = F.instr(piece, F.lit("\n"))
        role = unescaped(F.substring(piece, F.lit(len(START) + 1), at - len(START) - 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(F.substring(piece, at + 1, F.length(piece))).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    # The one-element array names the bytes, so that they are made once for all spans.
    texts = F.transform(F.array(formatted.cast("binary")), lambda data: F.array_join(F.transform(
        spans, lambda x: unescaped(F.substring(data, x["start"].cast("int") + 1, x["length"].cast("int"))
                                   .cast("string"))), ""))
    return texts[0]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and summarises what can be read back from the result."""
    rows = format_conversations(conversations).select(
        "conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("masked"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
