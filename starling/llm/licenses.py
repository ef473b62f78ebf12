"""Licences that documents carry, recognised by their sentences.

Texts are cut into normalised sentences, known licence sentences are replaced by identifiers, and a
document's sequence of identifiers is matched against rules: each names a licence and the sentences
that state it, in order. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GPL_TERMS = """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""

# Licence (SPDX name), the name of a notice that states it, and the notice as its publisher words it. Where authors
# often change or leave out a part, the part that states the licence is listed by itself too.
NOTICES = [
    ("Apache-2.0", "apache-header", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "apache-license", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "apache-notice", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "mit-grant", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""),
    ("MIT", "mit-notice", "Released under the MIT License."),
    ("MIT", "mit-licensed", "Licensed under the MIT License."),
    ("ISC", "isc-grant", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""),
    ("BSD-3-Clause", "bsd-3", f"""{_BSD_2}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""),
    ("BSD-2-Clause", "bsd-2", _BSD_2),
    ("GPL-3.0-only", "gpl3-notice", "This work is licensed under the GNU General Public License, version 3."),
    *((f"GPL-{version}.0-or-later", f"gpl{version}-{name}{part}", start + _GPL_TERMS.format(stop, version))
      for version in (2, 3) for part, stop in (("", ","), ("-either", ";"))
      for name, start in (("free", "This program is free software: "), ("comma", "This program is free software, "),
                          ("terms", ""))),
    ("MPL-2.0", "mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "cc-by-nc-notice", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "cc-by-notice", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "cc-by-work",
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "cc-by-sa-notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "cc-by-sa-work",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "cc0-notice", "This work is dedicated to the public domain under CC0 1.0."),
]

# A stop, but not that of "v. 2.0", or a line without letters and digits, such as an empty line of a comment.
SENTENCE_END = r"(?<!\b[vV])[.!?:;]+(?=\s)|\n[^\p{L}\p{N}\n]*\n"


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column) -> Column:
    """Sentences with their line: an array of (line, sentence, text) structs, in reading order.

    Licence notices stand on lines of their own, while longer terms wrap over lines. A text is therefore
    cut twice: line by line (line counts from 0), and over line ends (line is -1).
    """
    def cut(part: Column, line: Column) -> Column:
        return F.transform(F.split(part, SENTENCE_END),
                           lambda s, i: F.struct(line.alias("line"), i.alias("sentence"), s.alias("text")))

    by_line = F.flatten(F.transform(F.split(text, "\n"), lambda part, k: cut(part, k)))
    return F.concat(by_line, cut(text, F.lit(-1)))


def known_sentences(spark: SparkSession) -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Sentences by identifier, and rules (licence, identifiers in order), of all NOTICES.

    Notices are cut and normalised by the expressions that documents go through, so they always agree.
    Item numbers and other sentences without letters are left out.
    """
    cut = F.filter(F.transform(F.split("text", SENTENCE_END), normalised), lambda s: s.rlike(r"\p{L}"))
    notices = spark.createDataFrame(NOTICES, "license string, name string, text string")
    ids, rules = {}, []
    for license, name, plain in notices.select("license", "name", cut).collect():
        rules.append((license, [ids.setdefault(s, f"{name}-{k}" if len(plain) > 1 else name)
                                for k, s in enumerate(plain, 1)]))
    return {i: s for s, i in ids.items()}, rules


def find_licenses(docs: DataFrame, known: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Licences stated in whole documents (doc_id, text): a row for each document that states any.

    Returns doc_id, licenses (sorted SPDX names) and sentences (identifiers found, in order). Rules match
    where their sentences follow one another among a document's licence sentences. A rule that
    is the beginning of a longer matching one is left out. Null and empty texts state nothing. Texts that
    share a doc_id are read each on its own and reported in one row; those without one have a row each, equal
    ones together. Other columns are ignored. `known` and `rules` replace, together,
    those of `known_sentences`.
    """
    spark = docs.sparkSession
    if known is None or rules is None:
        known, rules = known_sentences(spark)
    names = F.broadcast(spark.createDataFrame([(s, i) for i, s in known.items()], "plain string, id string"))
    found = (docs.select("doc_id", F.xxhash64("text").alias("read"), F.posexplode(sentences(F.col("text"))).alias("place", "part"))
             .select("doc_id", "read", "place", (F.col("part.line") < 0).alias("wrapped"),
                     normalised(F.col("part.text")).alias("plain"))
             .join(names, "plain"))
    sequence = F.transform(F.array_sort(F.collect_set(F.struct("place", "id"))), lambda x: x["id"])
    sequences = found.groupBy("doc_id", "read", "wrapped").agg(sequence.alias("ids"))

    def stated(ids: Column, rule: list[str]) -> Column:
        return F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|")).contains(f"|{'|'.join(rule)}|")

    def unless_longer(ids: Column, name: str, rule: list[str]) -> Column:
        holds = stated(ids, rule)
        for _, other in rules:
            if len(other) > len(rule) and other[:len(rule)] == rule:
                holds = holds & ~stated(ids, other)
        return F.when(holds, F.lit(name))

    matched = F.filter(F.array(*(unless_longer(F.col("ids"), name, rule) for name, rule in rules)),
                       lambda x: x.isNotNull())
    return (sequences.select("doc_id", F.when(F.col("doc_id").isNull(), F.col("read")).alias("unnamed"), "wrapped", "ids",
                             matched.alias("names"))
            .groupBy("doc_id", "unnamed")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("licenses"),
                 F.max_by("ids", F.struct(F.size("ids"), "wrapped")).alias("sentences"))
            .where(F.size("licenses") > 0).drop("unnamed"))
