"""Fingerprints and groups equal those of a plain comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from starling.llm import simhash


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_of_texts(spark):
    rng = random.Random(3)
    vocabulary = ["Été", "ÀB", "word", "Is", "the", "x\xa0y", " ", "İ", "run"] + [f"w{i}" for i in range(80)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 200))] for _ in range(60)]
    texts = [None, "", " \n", "A b", "a B"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\t".join(near))
    docs = spark.createDataFrame([(i + 10, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i + 10].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i + 10].component_id - 10 for i in range(len(texts))] == plain_groups(values, 3)


def test_long_lists_are_compared_in_blocks(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = {centre} | {rng.getrandbits(64) for _ in range(50)}
    while len(values) < 400:  # a dense group in which many fingerprints share bytes
        x = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 5)):
            x ^= 1 << rng.randrange(64)
        values.add(x)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 3, 7):
        links = simhash.close_fingerprints(distinct, bits, list_rows=16).distinct().collect()
        unsigned = [v % (1 << 64) for v in signed]
        assert all(0 < ((a ^ b) % (1 << 64)).bit_count() <= bits for a, b in links)
        place = {v: i for i, v in enumerate(signed)}
        root = list(range(len(signed)))

        def find(i, root=root):
            while root[i] != i:
                i = root[i]
            return i
        for a, b in links:
            x, y = sorted((find(place[a]), find(place[b])))
            root[y] = x
        assert [find(i) for i in range(len(root))] == plain_groups(unsigned, bits)


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    assert simhash.near_duplicates(twice).where(F.col("component_id") == 1).count() == 2
