import math
import re

from docflow.llm.licenses import NOTICES, find_notices, scan_licences, usual_notices


def brute(files, least=0.8):
    def words(t):
        return re.findall("[a-z0-9]+", (t or "").lower())
    n, split = len(files), [words(t) for t in files]
    weigh = lambda t: (math.log((n + 1) / max(1, sum(t in w for w in split))) + 1)**2
    square = {t: weigh(t) for w in [*split, *(words(x) for _, x in usual_notices())] for t in set(w)}
    out = {}
    for i, text in enumerate(split):
        for name, notice in usual_notices():
            b, size = set(words(notice)), len(words(notice))
            total, at = sum(square[t] for t in b), [p for p, t in enumerate(text) if t in b]
            for start in at[::max(1, size // 20)]:
                a = set(text[start:max(p for p in at if p < start + size) + 1])
                score = round(sum(square[t] for t in a & b) / math.sqrt(sum(square[t] for t in a) * total), 12)
                if (set(words(name)) & b) - {"0"} <= a and score >= least and (-score, start, name) < out.get(i, (1, 0, "")):
                    out[i] = (-score, start, name)
    return {i: (name, round(-s, 9)) for i, (s, _, name) in out.items()}


TEXTS = ["x = 1\n" + NOTICES["MIT"], "the of and\nlicensed under the apache license version 2.0 now", NOTICES["GPL-3.0"] + "\n" + NOTICES["MIT"],
         "Licensed under CC BY-NC 4.0 and more words of which none is in a notice", "public places and licenses", None, "", "\n\n",
         "released under the license", *[f"{NOTICES[k]} {'also ' * i}" for i, k in enumerate(NOTICES)], *["the version of this work"] * 20]


def test_notices_equal_brute_force(spark):
    files = spark.createDataFrame(list(enumerate(TEXTS)), "item long, text string").repartition(3)
    got = {r["item"]: (r.licence, round(r.score, 9)) for r in find_notices(files).collect()}
    assert got == brute(TEXTS) and len(got) > 10


def test_files_inherit_from_the_nearest_folder(spark):
    mit, isc, gpl = (NOTICES[k] for k in ("MIT", "ISC", "GPL-3.0"))
    rows = [("a/LICENSE", mit), ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/COPYING.txt", isc), ("a/b/own.py", gpl + "\ncode"),
            ("a/b/c/README", gpl), ("ab/z.py", "code"), ("top.py", "code"), (None, mit), (None, "code"), ("a/x.py", "code"), ("", "code")]
    got = scan_licences(spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, licence int").repartition(2)).collect()
    found = [(r.path, r.licence, r.inherited_from) for r in got]
    assert sorted(found, key=str) == sorted([("a/LICENSE", "MIT", None), ("a/x.py", "MIT", "a"), ("a/x.py", "MIT", "a"), ("a/b/c/y.py", "ISC", "a/b"),
                            ("a/b/COPYING.txt", "ISC", None), ("a/b/own.py", "GPL-3.0", None), ("a/b/c/README", "GPL-3.0", None),
                            ("ab/z.py", None, None), ("top.py", None, None), (None, "MIT", None), (None, None, None), ("", None, None)], key=str)


def test_a_folder_at_the_top_and_no_files(spark):
    rows = spark.createDataFrame([("LICENSE", NOTICES["MIT"]), ("src/a.py", "x")], "path string, text string")
    assert {(r.path, r.licence, r.inherited_from) for r in scan_licences(rows).collect()} == {("LICENSE", "MIT", None), ("src/a.py", "MIT", "")}
    assert scan_licences(rows.where("false")).count() == 0


def test_whole_texts_titles_headers_and_tags(spark):
    texts = dict(sorted(usual_notices(), key=lambda n: len(n[1])))
    cases = [("MIT", "MIT License"), ("MIT", "Copyright (c) Acme\n\n" + texts["MIT"]), ("BSD-3-Clause", "Copyright (c) Acme\n" + texts["BSD-3-Clause"]),
             ("BSD-2-Clause", texts["BSD-2-Clause"]), ("GPL-3.0", texts["GPL-3.0"]), ("GPL-2.0", texts["GPL-2.0"]), ("MPL-2.0", texts["MPL-2.0"]),
             ("LGPL-3.0", texts["LGPL-3.0"]), ("Apache-2.0", texts["Apache-2.0"]), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
             ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
             ("GPL-3.0", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
              "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nimport os"),
             (None, "released under the license"), (None, "int main() { return 0; }")]
    files = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "item long, text string")
    got = {r["item"]: r.licence for r in find_notices(files).collect()}
    assert [got.get(i) for i in range(len(cases))] == [licence for licence, _ in cases]


def test_words_beside_a_notice_do_not_hide_it_in_a_large_table(spark):
    files = spark.createDataFrame([(-1, "Copyright Acme. Released under the MIT License."), (-2, "Acme is licensed under the Apache License, Version 2.0.")],
                                  "item long, text string").union(spark.range(100_000).selectExpr("id", "'the code of ' || id"))
    assert {(r["item"], r.licence, r.score) for r in find_notices(files).collect()} == {(-1, "MIT", 1.0), (-2, "Apache-2.0", 1.0)}


def test_a_licence_far_into_a_very_long_file(spark):
    texts = dict(sorted(usual_notices(), key=lambda n: len(n[1])))
    files = spark.createDataFrame([(1, "int x;\n" * 200_000 + texts["MIT"]), (2, texts["GPL-3.0"] * 40)], "item long, text string")
    got = {r["item"]: r.licence for r in find_notices(files).collect()}
    assert got == {1: "MIT", 2: "GPL-3.0"}
