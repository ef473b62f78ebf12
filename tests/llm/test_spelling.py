"""Near words, forms and roots equal those of a comparison of all pairs of words."""

import random
import re
from collections import Counter
from itertools import permutations

from starling.llm.spelling import LONG, near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:]))


def plain_variants(texts, least_letters=5, least_count=3):
    found = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if c >= least_count and len(w) >= least_letters}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n[w], len(near[w]), n.get(form[w])
    return out


def got(spark, texts, **how):
    rows = [(i % 7 or None, t, "x") for i, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string"), **how).collect()
    assert len({r.word for r in found}) == len(found)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


def test_variants_of_random_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abeéÉzñ", k=rng.randint(4, 7))) for _ in range(250)}
    texts = [" ".join(rng.choices(sorted(words), [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(12)]
    texts += [None, "", "1 2 ?", texts[0], texts[0].upper()]
    expected = plain_variants(texts)
    assert len(expected) > 50 and any(f for f, *_ in expected.values())
    assert got(spark, texts) == expected
    assert got(spark, texts, least_letters=1, least_count=1) == plain_variants(texts, 1, 1)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    found = got(spark, [f"{w} " * 3 * 2**i for i, w in enumerate(chain)])
    assert {r[1] for r in found.values()} == {"bbbbb"}
    assert found["aaaaa"][0] == "aaaab"


def test_no_words(spark):
    assert got(spark, [None, "", "a b c"]) == {}
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_very_long_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("ab", k=n)) for n in range(LONG - 2, LONG + 4)} | {"a" * n for n in range(LONG - 2, LONG + 4)}
    for _ in range(3):
        for word in sorted(words)[:60]:
            at = rng.randrange(len(word))
            words.add(word[:at] + rng.choice(["", "a", "b", "ab", "ba"]) + word[at + 1:])
    texts = [" ".join(rng.choices(sorted(words), [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(5)]
    expected = plain_variants(texts)
    assert sum(n_near > 0 for *_, n_near, _ in expected.values()) > 50
    assert got(spark, texts) == expected


def test_words_of_the_same_letters_are_not_compared_in_pairs(spark):
    words = [("".join(letters), 3) for letters in permutations("abcdefgh")] + [("abcdefgx", 9)]  # 800 million pairs
    near = {r.word: (r.n_near, r.best.word) for r in near_words(spark.createDataFrame(words, "word string, n long")).collect()}
    assert near == {"abcdefgh": (1, "abcdefgx"), "abcdefgx": (1, "abcdefgx")}
