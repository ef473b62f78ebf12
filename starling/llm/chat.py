"""Conversations as token sequences with a loss mask.

Every turn is encoded by itself. Its marks are ids beyond the vocabulary, spliced in as numbers, so no text
can forge them. A turn's place follows from the lengths of the turns before it, and so does the mask of
the assistant's words. For trainers that want text, marks are also written as control strings; such
strings inside a text are escaped, and the escape can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import load_encoder

START, END = "<|im_start|>", "<|im_end|>"
# A control string, any <|name|>, gets a backslash after its "<" inside a text; if it has some there, one more.
_PLAIN = re.compile(r"<(\\*\|\w+\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|\w+\|>)")


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def encode_turns(turns: DataFrame, tokenizer: str, start_id: int, end_id: int) -> DataFrame:
    """Add to each turn its ids: start mark, role and line end, escaped text, end mark and line end.

    `head` and `tail` count the ids around the text.
    """
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        line_end = encoder.encode("\n")
        for part in parts:
            ids, heads = [], []
            for role, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                head = np.r_[np.uint32(start_id), encoder.encode(escape(role) + "\n")]
                ids.append(np.r_[head, encoder.encode(escape(text)), np.uint32(end_id), line_end].astype(np.int32))
                heads.append(len(head))
            yield pa.record_batch(
                [part.column(0), part.column(1), part.column(2), part.column(3), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(heads, pa.int32()), pa.array([1 + len(line_end)] * len(ids), pa.int32())],
                names=["conv_id", "turn", "role", "text", "ids", "head", "tail"])

    return turns.mapInArrow(encode, "conv_id long, turn long, role string, text string, ids array<int>, head int, tail int")


def format_conversations(turns: DataFrame, tokenizer: str, start_id: int = 50257, end_id: int = 50258) -> DataFrame:
    """One row per conversation: conv_id, input_ids, and loss_spans, the (start, stop) of assistant texts.

    turns: conv_id, turn, role, text. Null roles and texts count as empty, and line ends in roles as spaces.
    A null turn comes first; turns that share a number follow each other by role and text, and repeated rows
    stay. Other columns are ignored and an empty table gives no rows.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.translate(role, "\n", " ").alias("role"), text.alias("text"))
    encoded = encode_turns(rows, tokenizer, start_id, end_id)
    part = F.struct("turn", "role", "text", "ids", "head", "tail")
    ordered = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("turns"))

    def place(sums: Column, t: Column) -> Column:
        stop = sums["at"] + F.size(t["ids"])
        span = F.struct((sums["at"] + t["head"]).alias("start"), (stop - t["tail"]).alias("stop"))
        spans = F.when(t["role"] == "assistant", F.concat(sums["spans"], F.array(span))).otherwise(sums["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"))
    return ordered.select("conv_id", F.flatten(F.transform("turns", lambda t: t["ids"])).alias("input_ids"),
                          F.aggregate("turns", nothing, place)["spans"].alias("loss_spans"))


def as_text(ids: np.ndarray, encoder, start_id: int = 50257, end_id: int = 50258) -> str:
    """Token ids as text, with marks as control strings."""
    marks = np.flatnonzero((ids == start_id) | (ids == end_id))
    parts, at = [], 0
    for mark in marks:
        parts += [encoder.decode(ids[at:mark]), START if ids[mark] == start_id else END]
        at = mark + 1
    return "".join([*parts, encoder.decode(ids[at:])])


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    turns = []
    for part in text.split(START)[1:]:
        role, _, content = part.removesuffix("\n").removesuffix(END).partition("\n")
        turns.append((unescape(role), unescape(content)))
    return turns
