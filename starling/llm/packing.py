"""Best-fit packing of tokenised documents into fixed-length training sequences.

Pieces are dealt to partitions of bounded size and alike lengths. Each is packed by best-fit decreasing
and gets a lower bound on its number of sequences from dual feasible functions. A packing that meets the
bound is proven optimal and stays, but for its emptiest sequence. The other partitions exchange the
pieces of all sequences that have room left. What is exchanged is packed again, as long as that
saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import load_encoder, texts_of
from starling.session import store

PARTITION_PIECES = 8192
ROUNDS = 6
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of n tokens: full ones, but the first may be shorter."""
    first = n - (n - 1) // capacity * capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode documents (doc_id, text), end each with `end_id` and cut those beyond `capacity` tokens.

    A null text counts as empty. Returns a row per piece with the CRC-32 of its ids.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for part in parts:
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), texts_of(part.column(1)), strict=True):
                ids = encoder.encode(text).astype("<u4").tobytes() + end
                rows += [(doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths, by dual feasible functions.

    Such a function keeps every set of pieces that fits a sequence within its capacity, so the sum of
    its values is a bound. One family drops pieces below a threshold and rounds those above its
    complement up to a whole sequence; the other rounds down to multiples of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    pieces_from, tokens_from = np.cumsum(count[::-1])[::-1], np.cumsum((count * size)[::-1])[::-1]
    low = np.arange(1, capacity // 2 + 1)
    high = capacity - low + 1
    best = np.max(pieces_from[high] * capacity + tokens_from[low] - tokens_from[high], initial=0)
    bounds = [-(-int(best) // capacity)]
    for k in range(1, 25):
        share, rest = np.divmod((k + 1) * size, capacity)
        # A length that is an exact multiple of capacity / (k + 1) keeps its own share.
        value = np.where(rest == 0, size * k, share * capacity)
        bounds.append(-(-int((count * value).sum()) // (capacity * k)))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each piece, longest first, into the fullest sequence that has room; (sequence, offset)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            where = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            where, room, opened = opened, capacity, opened + 1
        sequence[i], offset[i] = where, capacity - room
        if left := room - need:
            with_room[left].append(where)
            rooms |= 1 << left
    return sequence, offset


def _pack_partition(capacity: int, pass_number: int):
    def pack(part: pa.Table) -> pa.Table:
        part = part.sort_by([(name, "ascending") for name in ("doc_id", "piece", "start", "ids_crc32", "length")])
        lengths = part["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        settled = filled == capacity
        if len(filled) == fewest_sequences(lengths, capacity):
            settled = np.arange(len(filled)) != filled.argmin()
        first_id = (pass_number << 56) + (part["_part"][0].as_py() << 20)
        added = {"sequence_id": first_id + sequence, "offset": offset, "_settled": settled[sequence]}
        for name, values in added.items():
            part = part.append_column(name, pa.array(values))
        return part.drop_columns("_part")
    return pack


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES,
         rounds: int = ROUNDS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ...) of 1..capacity tokens.

    Sequences are filled without gaps from offset 0.
    """
    def deal(rows: DataFrame, number: int) -> DataFrame:
        parts = -(-rows.count() // partition_pieces) or 1
        # Neighbours in order of length go to different partitions, so all get the same mix.
        in_order = rows.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
        dealt = in_order.withColumn("_part", F.monotonically_increasing_id() % parts)
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, " \
                 "sequence_id long, offset long, _settled boolean"
        return store(dealt.groupBy("_part").applyInArrow(_pack_partition(capacity, number), schema), "packed")

    packed = deal(pieces, 0)
    done, loose = packed.where("_settled"), packed.where("not _settled")
    for number in range(1, rounds + 1):
        before = loose.select("sequence_id").distinct().count()
        if not before:
            break
        again = deal(loose.select(pieces.columns), number)
        if again.select("sequence_id").distinct().count() >= before:
            break
        done, loose = done.unionByName(again.where("_settled")), again.where("not _settled")
    return done.unionByName(loose).drop("_settled")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode, cut and pack documents (doc_id, text); one row per piece with its place in a sequence.

    Texts are encoded whole, however long. Empty and null texts are a piece holding only the end token; repeated rows
    and those without a doc_id are packed each; an empty table gives no rows; other columns of `docs` are ignored.
    """
    return pack(store(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
