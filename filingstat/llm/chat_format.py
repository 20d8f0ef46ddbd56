"""Conversations as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import whole_groups

# A turn is written as its header, its text and END. The role stands in the header.
HEADER = "<|turn:{}|>\n"
END = "<|end|>\n"
TRAINED_ROLE = "assistant"
# Strings that tokenizers or this template read as control: a backslash after their first
# character makes them plain text. One more is added to those that have some already, so
# that taking one away always gives the text back.
_ESCAPE = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(r"<\|turn:([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each string starts and ends in them."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def assemble(parts: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """Write parts[0][0], parts[1][0], ..., parts[0][1], ... into one buffer, and the ends of its rows.

    Segment lengths give the place of every segment by a running sum. For each part, source
    and target indices of all of its bytes follow from the two and are copied at once.
    """
    sources = [_bytes(part) for part in parts]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources], axis=1)
    ends = lengths.ravel().cumsum()
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    target = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for column, (data, offsets) in enumerate(sources):
        length = lengths[:, column]
        within = np.arange(offsets[0], offsets[-1])
        target[np.repeat(starts[:, column] - offsets[:-1], length) + within] = data[within]
    return pa.py_buffer(target), ends.reshape(lengths.shape)[:, -1]


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) of every conversation, from (conv_id, turn, role, text).

    Turns follow each other by number; turns with the same number by role and text. Null
    text and null roles count as empty, and a bar in a role becomes a space. ``loss`` lists
    the start and end of what a model is trained on, in code points of ``formatted``: the
    text of each assistant turn, without its header and end. Rows without a conv_id are
    left out.
    """
    rows = (turns.where("conv_id is not null").select(
        "conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "|", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    header_before, header_after = HEADER.split("{}")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["conv_id"]):
            table = table.combine_chunks()
            role, text = (table.column(name).combine_chunks() for name in ("role", "text"))
            conv = table.column("conv_id").to_numpy()
            header = pc.binary_join_element_wise(header_before, role, header_after, "")
            content = escape(text)
            end = pa.array([END]).take(pa.array(np.zeros(len(conv), dtype=np.int64)))
            buffer, row_ends = assemble([header, content, end])
            last = np.append(np.flatnonzero(np.diff(conv)), len(conv) - 1)
            formatted = pa.LargeStringArray.from_buffers(
                len(last), pa.py_buffer(np.append(0, row_ends[last]).astype(np.int64)), buffer)
            sizes = [pc.utf8_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
                     for part in (header, content, end)]
            stop = np.cumsum(sum(sizes))
            first = np.append(0, last[:-1] + 1)
            start = stop - sum(sizes)
            start_of_text = start + sizes[0] - np.repeat(start[first], np.diff(np.append(first, len(conv))))
            trained = np.asarray(pc.equal(role, TRAINED_ROLE))
            spans = np.stack([start_of_text, start_of_text + sizes[1]], axis=1)[trained].ravel()
            cuts = np.append(0, 2 * np.cumsum(trained)[last]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[last]), formatted.cast(pa.string()), pa.ListArray.from_arrays(cuts, spans)],
                ["conv_id", "formatted", "loss"])

    return rows.mapInArrow(build, "conv_id long, formatted string, loss array<long>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation was made of."""
    return [(role, unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_digests(chats: DataFrame) -> DataFrame:
    """Check values read back from formatted conversations.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of
    the roles and texts, and of the text under the loss mask.
    """
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(formatted: str, loss: list[int]) -> tuple:
        turns = read_back(formatted)
        trained = "".join(unescape(formatted[a:b]) for a, b in zip(loss[::2], loss[1::2]))
        return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(formatted))

    @F.pandas_udf(columns)
    def digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([digest(*row) for row in zip(formatted, loss)],
                            columns=[c.split()[0] for c in columns.split(", ")])

    return chats.select("conv_id", digests("formatted", "loss").alias("d")).select("conv_id", "d.*")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what can be read back from the result."""
    return chat_digests(format_chats(conversations))
