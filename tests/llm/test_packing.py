"""Packed pieces hold every token once, in sequences that are as few as can be."""

import zlib

import numpy as np
import tokenizers

from starling.llm import packing


def test_every_token_is_packed_once(spark, tokenizer):
    words = ["alpha", " beta", "\n", " gamma ", "é", "  ", "12"]
    texts = [None, "", "a"] + ["".join(words[(i * j) % 7] for j in range(i * 3)) for i in range(1, 60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, tokenizer, capacity=32).collect()
    library = tokenizers.Tokenizer.from_file(tokenizer)
    sequences = {}
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(len(mine)))
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 32 for r in mine[1:])
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 32
    lengths = np.array([r.length for r in rows])
    assert packing.fewest_sequences(lengths, 32) <= len(sequences) <= packing.fewest_sequences(lengths, 32) + 1


def test_bound_never_exceeds_an_optimal_packing():
    rng = np.random.default_rng(5)
    for _ in range(200):
        # Whole sequences cut at random: their number is optimal.
        lengths = []
        n = int(rng.integers(1, 12))
        for _ in range(n):
            cuts = np.sort(rng.choice(np.arange(1, 60), int(rng.integers(0, 4)), replace=False))
            lengths += list(np.diff(np.r_[0, cuts, 60]))
        assert packing.fewest_sequences(np.array(lengths), 60) == n


def test_partitions_exchange_pieces(spark):
    rng = np.random.default_rng(6)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(rng.integers(1, 1025, 6000))]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA)
    alone = packing.pack(pieces, 1024, partition_pieces=300, rounds=0)
    together = packing.pack(pieces, 1024, partition_pieces=300)
    count = lambda df: df.select("sequence_id").distinct().count()
    least = packing.fewest_sequences(np.array([r[3] for r in rows]), 1024)
    assert together.count() == len(rows)
    assert least <= count(together) <= 1.002 * least
    assert count(together) < count(alone)


def test_no_documents(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_ids_stay_exact_beside_missing_ones(spark, tokenizer):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(None, "a"), (big, "b"), (big, "b"), (None, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (0, 2), (big, 2), (big, 2)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4
