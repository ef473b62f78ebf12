"""Licences are recognised by their sentences in order, wrapped or not."""

import textwrap

from starling.llm import licenses

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
       "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
       "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
       "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
       "of the Software.")


def test_recognised_licences(spark):
    wrapped = "\n\n".join(textwrap.fill(p, 60) for p in MIT.split("\n\n"))
    backwards = "\n\n".join(reversed(MIT.split("\n\n")))
    texts = {
        1: (f"Some code\n\n{MIT}", ["MIT"]), 2: (f"# x\n\n{wrapped}\n\nMore.", ["MIT"]), 3: (backwards, None),
        4: ("no stop before\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        5: ("Licensed under CC BY-NC 4.0.\nwords here. Released under the MIT License! End", ["CC-BY-NC-4.0", "MIT"]),
        6: ("Not released under the MIT license we know", None), 7: (None, None), 8: ("", None),
        9: ("LICENSED UNDER CC BY 4.0. " * 3000, ["CC-BY-4.0"]),
        10: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    }
    frame = spark.createDataFrame([(i, t, "s") for i, (t, _) in texts.items()], "doc_id long, text string, id string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame.union(frame.where("doc_id = 1"))).collect()}
    assert got == {i: names for i, (_, names) in texts.items() if names}
    assert licenses.find_licenses(frame.where("false")).count() == 0


def test_longer_rules_win(spark):
    known = {"a": "first", "b": "second", "c": "third"}
    rules = [("A", ["a"]), ("AB", ["a", "b"]), ("BC", ["b", "c"])]
    rows = [(1, "First. Second."), (2, "First. Third. Second."), (3, "First. Other. Second. Third."), (4, "Second.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame, known, rules).collect()}
    assert got == {1: ["AB"], 2: ["A"], 3: ["AB", "BC"]}


# The notices as their publishers print them, line ends included.
APACHE = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_official_notices(spark):
    printed = [("Apache-2.0", APACHE), ("GPL-3.0-or-later", GPL_3), ("GPL-2.0-or-later", GPL_2), ("MPL-2.0", MPL),
               ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3), ("MIT", MIT)]
    printed += [(name, text) for name, _, text in licenses.NOTICES]
    forms = (str, lambda t: f"int x;\n/*\n{textwrap.indent(t, ' * ', lambda line: True)}\n */\nint y;")
    rows = [(name, form(text)) for name, text in printed for form in forms]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(rows)}


def test_repeated_and_unnamed_documents(spark):
    rows = [(1, BSD_3), (1, BSD_3), (2, MIT), (2, GPL_2), (None, BSD_3), (None, MIT), (None, MIT), (3, None), (4, "")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    got = sorted((r.doc_id or 0, *r.licenses) for r in licenses.find_licenses(frame).collect())
    assert got == [(0, "BSD-3-Clause"), (0, "MIT"), (1, "BSD-3-Clause"), (2, "GPL-2.0-or-later", "MIT")]
