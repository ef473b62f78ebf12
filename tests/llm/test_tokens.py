"""Token ids and counts equal those of the tokenizer's own library."""

import os
import random

import sentencepiece
import tokenizers

from starling.llm import jobs, joins, token_counts
from starling.llm.encoding import load_encoder
from starling.session import scratch_path

PARTS = ["a", "Hello", " ", "  ", "\n", "\t", "é", "ñandú", "日本", "🙂", "'s", "'ll", "123", "4", "<|endoftext|>", "</s>", "...",
         "%%%", " ", "́", "\x00", "x" * 300, "ß", "\r\n", "the", "tion", "Ġ"]


def texts():
    rng = random.Random(9)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(1500)]


def test_ids_of_byte_level_vocabulary(tokenizer):
    library, encoder = tokenizers.Tokenizer.from_file(tokenizer), load_encoder(tokenizer)
    for text in texts():
        ids = encoder.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text


def test_other_vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    words, pieces = os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "piece_bpe_32k.model")
    library, model = tokenizers.Tokenizer.from_file(words), sentencepiece.SentencePieceProcessor(model_file=pieces)
    for text in texts()[:100]:
        assert list(load_encoder(words).encode(text)) == library.encode(text, add_special_tokens=False).ids
        assert list(load_encoder(pieces).encode(text)) == model.encode(text)


def test_counts_come_from_the_cache(spark, tokenizer):
    library = tokenizers.Tokenizer.from_file(tokenizer)
    first = [(i, t, 0) for i, t in enumerate([None, "", "a b", "a b", "x" * 5000, *texts()[:200]])]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, digest int")
    cache = scratch_path(spark, "cache-test")
    for rows in ([], first, first + [(1000, "new words", 1), (1001, "a b", 1), (1001, "a b", 1)]):
        got = sorted(token_counts.count_tokens(frame(rows), tokenizer, cache, limit=100).collect())
        n = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in rows]
        assert [tuple(r) for r in got] == [(i, len((t or "").encode()), k, k > 100) for (i, t, _), k in zip(rows, n)]
        stored = spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache).count()
        assert stored == len({t or "" for _, t, _ in rows})


def test_documents_without_an_id_are_counted(spark, tokenizer):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (4, "one two")], "doc_id long, text string")
    got = token_counts.count_tokens(docs, tokenizer, scratch_path(spark, "cache-test"))
    assert sorted((r.doc_id or 0, r.n_bytes) for r in got.collect()) == [(0, 5), (0, 7), (4, 7)]


def test_long_lists_of_new_texts(spark, tokenizer, monkeypatch):
    rows = [(i, f"text {i % 30}") for i in range(40)] + [(None, "text 1"), (None, "unnamed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = []
    for most in (100, 12, 3):  # broadcast the new ones, broadcast the others, or broadcast neither
        monkeypatch.setattr(joins, "BROADCAST_IDS", most)
        counts.append(sorted(token_counts.count_tokens(docs, tokenizer, scratch_path(spark, "cache-test")).collect(), key=repr))
    assert len(counts[0]) == 42 and counts[0] == counts[1] == counts[2]


def test_a_named_cache_serves_later_runs(spark, tiny):
    cache = scratch_path(spark, "cache-test")
    spark.conf.set(jobs.TOKEN_CACHE, cache)
    try:
        first = sorted(jobs.document_tokens(spark, tiny).collect())
        stored = spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache).count()
        assert sorted(jobs.document_tokens(spark, tiny).collect()) == first
    finally:
        spark.conf.unset(jobs.TOKEN_CACHE)
    assert spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache).count() == stored > 0
