"""Spelling variants of words: which frequent word a rarer one, an edit away, most likely stands for.

Every word is listed under what is left of it without one of its letters, for each letter, and under itself.
Words that differ by one replaced letter leave the same rest without the letter at that place; a word with an
inserted letter leaves the other word. So the words of a list are all near each other, and what is asked about
them is counted list by list: no pairs are made, and the work grows with the letters of the words. Very long
words, whose rests would take much space, are compared in pairs that share their first or their last half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.encoding import texts_of
from starling.session import store

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
WORDS_HELD = 100_000  # counts held by a task before it passes them on
LONG = 64  # letters of a word from which on near words are sought by halves


def lower_ascii(text: str) -> str:
    """`text` with A to Z in lower case and all other characters as they are."""
    return text.encode("utf-8").lower().decode("utf-8")


def count_words(docs: DataFrame) -> DataFrame:
    """Every word (a longest run of letters, A to Z in lower case) of the whole texts, with its number of occurrences."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                   names=["word", "n"])
        found: Counter[str] = Counter()
        for part in parts:
            for text in texts_of(part.column(0)):
                found.update(WORD.findall(lower_ascii(text)))
                if len(found) > WORDS_HELD:
                    yield batch()
                    found.clear()
        yield batch()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near_by_letter(words: DataFrame) -> DataFrame:
    """Near words among words of up to LONG letters, in rows as `near_words` adds up."""
    whole = F.col("_place") == 0
    # Without any letter of a run of equal ones a word leaves the same rest; only the first counts as deleted.
    deleted = F.expr("_place = 1 OR (_place > 1 AND substring(word, _place, 1) <> substring(word, _place - 1, 1))")
    itself = F.struct((-F.col("n")).alias("minus_n"), "word")
    rest, place = Window.partitionBy("_rest"), Window.partitionBy("_rest", "_place")
    listed = (words.where(F.length("word") <= LONG)
              .select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("_place"))
              .withColumn("_rest", F.expr("if(_place = 0, word, concat(left(word, _place - 1), substring(word, _place + 1)))")))
    # By rest first: rows dealt out by rest also serve for rest and place.
    counted = (listed.withColumns({"_longer": F.count_if(deleted).over(rest), "_best_of_all": F.min(itself).over(rest),
                                   "_shorter": F.min(F.when(whole, itself)).over(rest)})
               .withColumns({"_replaced": F.count("*").over(place) - 1, "_best": F.min(itself).over(place)}))
    inserted = F.when(deleted & F.col("_shorter").isNotNull(), 1).otherwise(0)
    return counted.select("word", F.when(whole, F.col("_longer")).otherwise(F.col("_replaced") + inserted).alias("n_near"),
                          F.when(whole, F.col("_best_of_all")).otherwise(F.least("_best", "_shorter")).alias("best"))


def _near_by_half(words: DataFrame) -> DataFrame:
    """Near words of which at least one has more than LONG letters, in rows as `near_words` adds up."""
    def halves(length: str) -> str:
        return (f"explode(array(xxhash64('first', {length}, left(word, {length} div 2)), "
                f"xxhash64('last', {length}, right(word, {length} div 2)))) AS half")

    size = "length(word)"
    shorter = words.where(F.length("word") >= LONG).selectExpr("word", "n", halves(size))
    longer = words.where(F.length("word") > LONG)
    others = (longer.selectExpr("word", "n", halves(size)).unionByName(longer.selectExpr("word", "n", halves(f"({size} - 1)")))
              .toDF("other", "n_other", "half"))
    once = F.expr("length(word) < length(other) OR word < other")
    pairs = shorter.join(others, "half").where(once & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "n_other").distinct()  # both halves can be equal
    ways = F.array(F.struct("word", F.struct((-F.col("n_other")).alias("minus_n"), F.col("other").alias("word")).alias("best")),
                   F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("minus_n"), "word").alias("best")))
    return pairs.select(F.explode(ways).alias("way")).select("way.word", F.lit(1).alias("n_near"), "way.best")


def near_words(words: DataFrame) -> DataFrame:
    """How many of `words` (word, n) are exactly one inserted, deleted or replaced letter from each, and the best of them.

    best (minus_n, word) is the most frequent near word, of equally frequent ones the smallest; it can be the word
    itself if none is more frequent. Words without near words are left out.
    """
    found = _near_by_letter(words).unionByName(_near_by_half(words)).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """For each row (word, form), the word reached by following forms to the last; a word without a form is its own root.

    Every step doubles how far a word has got, so there are few even for long chains.
    """
    reached = store(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next")).where("root <> _next")
        moved = store(reached.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word with the frequent word it is a variant of: word, form, root, n, n_near and form_n.

    Words have at least `least_letters` letters and `least_count` occurrences in all whole texts of `docs`
    (column text; others are ignored). A word's form is its most frequent near word (ties: the smallest in
    code-point order) if that occurs at least twice as often; root follows forms to the last. Null and
    empty texts hold no words, repeated rows count each time, and an empty table gives an empty result.
    """
    words = store(count_words(docs).where(F.col("n") >= least_count).where(F.length("word") >= least_letters), "words")
    near = near_words(words)
    often = -F.col("best.minus_n") >= 2 * F.col("n")
    formed = store(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.minus_n")).alias("form_n")), "forms")
    return formed.join(roots(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
