"""Finds licence notices by TF-IDF cosine, and passes licence files on to the files below their folder."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import join_back, save

#: Usual one-line notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Titles and names of licences, and what files say of them at their head, with SPDX identifiers.
HEADERS = [
    ("AGPL-3.0", "GNU Affero General Public License version 3"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *[(licence, text.format(name)) for licence, name, version in [
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3")]
      for text in (f"{{}} version {version}", f"""This program is free software; you can redistribute it and/or modify it under the
        terms of the {{}} as published by the Free Software Foundation; either version {version} of the License, or (at your option)
        any later version.""")],
]
#: An SPDX tag names its licence, or an expression of several, itself.
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9(][a-z0-9.+() -]*[a-z0-9+)])"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
TERM = r"[^a-z0-9]+"
BROADCAST_ROWS = 1_000_000
#: Words of a file that are searched for a notice at once, or as many as the notice has.
PART_WORDS = 1000


def usual_notices() -> list[tuple[str, str]]:
    """One-line notices, titles, file headers and full licence texts, each with its SPDX identifier."""
    texts = [f for f in package_files("docflow.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return sorted([*NOTICES.items(), *HEADERS, *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)])


def _listed(terms: Iterable[str]) -> Column:
    """A constant array of terms."""
    return F.split(F.lit(" ".join(sorted(terms))), " ")


def _notice(licence: str, text: str, square: dict[str, float], least: float) -> dict:
    """What the search needs of a notice.

    A stretch that scores ``least`` holds terms with ``least**2`` of the notice's squared weight: so one of ``heavy``, and
    ``fewest`` terms at least. ``named`` are the terms that are in the licence's identifier too, its name and version.
    """
    words = re.findall("[a-z0-9]+", text.lower())
    terms = sorted(set(words), key=lambda t: (-square[t], t))
    total = math.fsum(square[t] for t in terms)
    need, heavy, fewest, left, got = least**2 * total * (1 - 1e-9), [], 0, total, 0.0
    for t in terms:
        if left >= need:
            heavy.append(t)
            left -= square[t]
        if got < need:
            fewest += 1
            got += square[t]
    named = sorted(set(re.findall("[a-z0-9]+", licence.lower())) & set(terms) - {"0"})
    return {"licence": licence, "words": len(words), "terms": terms, "squares": [square[t] for t in terms], "total": total,
            "heavy": heavy, "fewest": fewest, "named": named}


def find_notices(files: DataFrame, notices: Iterable[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """The best notice of each file: ``item``, ``licence`` and ``score``, for files that have one.

    ``files`` has ``item`` (unique) and ``text``; ``notices`` are pairs of licence and text. A notice is compared with
    stretches of the file of at most as many words as it has, across line ends, from one of its terms to another. So a title,
    a header wrapped over lines and a full text are found alike, whatever stands beside them. Stretches begin at each of
    its terms, or for long notices at some of them, a twentieth of its length apart. Both are sparse vectors of distinct terms, weighted
    by how few files hold them, and compared by cosine. A stretch must hold the name and version that the notice has in common
    with the licence's identifier, so that version 2 isn't taken for 3. An SPDX tag counts as a notice with score 1. Ties go
    to the notice that begins first, then to the first licence by name.
    """
    spark = files.sparkSession
    pairs = [(licence, text) for licence, text in (usual_notices() if notices is None else notices)]
    vocabulary = set(re.findall("[a-z0-9]+", " ".join(text for _, text in pairs).lower()))
    n = files.count()
    split = F.split(F.lower("text"), TERM)
    held = F.array_intersect(split, _listed(vocabulary))
    counts = save(files.select(F.explode(F.array_distinct(split)).alias("term")).groupBy("term").agg(F.count("*").alias("files")), "licence_terms")
    known = F.broadcast(spark.createDataFrame([(t,) for t in sorted(vocabulary)], "term string"))
    seen = {r["term"]: r["files"] for r in counts.join(known, "term").collect()}
    square = {t: (math.log((n + 1) / seen.get(t, 1)) + 1) ** 2 for t in vocabulary}
    notices = [_notice(*pair, square, least) for pair in pairs]

    def possible(terms: Column) -> Column:
        return F.array_compact(F.array(*[
            F.when((F.size(terms) >= k["fewest"]) & F.arrays_overlap(terms, _listed(k["heavy"]))
                   & (F.size(F.array_intersect(terms, _listed(k["terms"]))) >= k["fewest"]), i) for i, k in enumerate(notices)]))

    table = spark.createDataFrame(
        [(i, k["licence"], k["words"], k["terms"], k["squares"], k["total"], k["named"]) for i, k in enumerate(notices)],
        "notice int, licence string, size int, terms array<string>, squares array<double>, total double, named array<string>")
    maybe = save(files.select("item", F.filter(split, lambda t: t != "").alias("words"), F.flatten(F.transform(F.array(held), possible)).alias("notices"))
                 .where(F.size("notices") > 0), "licence_candidates")
    # A stretch begins in the first ``span`` words of a part and may end in as many more as the notice has. So long files are spread over tasks.
    size = F.col("size")
    span = F.greatest(size, F.lit(PART_WORDS))
    cut = F.transform(F.sequence(F.lit(0), F.size("words") - 1, span), lambda i: F.struct(i.alias("before"), F.slice("words", i + 1, span + size).alias("words")))
    parts = (maybe.select("item", "words", F.explode("notices").alias("notice")).join(F.broadcast(table.select("notice", "size")), "notice")
             .select("item", "notice", F.explode(cut).alias("part")).select("item", "notice", "part.*").repartition("item", "notice", "before"))
    placed = parts.join(F.broadcast(table), "notice").withColumn("ranks", F.transform("words", lambda w: F.array_position("terms", w).cast("int")))
    placed = placed.withColumn("at", F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.element_at("ranks", i) > 0))
    step = F.greatest(F.lit(1), F.floor(size / 20).cast("int"))

    def stretch(start: Column, k: Column) -> Column:
        last = F.array_max(F.filter(F.slice("at", k + 1, size), lambda a: a < start + size))
        held = [F.array_distinct(F.slice(c, start, last - start + 1)).alias(c) for c in ("words", "ranks")]
        return F.when((k % step == 0) & (start <= span), F.struct((F.col("before") + start).alias("start"), *held))

    inside = F.aggregate(F.array_sort("stretch.ranks"), F.lit(0.0), lambda total, rank: total + F.when(rank > 0, F.get("squares", rank - 1)).otherwise(0.0))
    close = (placed.select("item", "notice", "licence", "terms", "squares", "total", "named", F.explode(F.array_compact(F.transform("at", stretch))).alias("stretch"))
             .where(F.size(F.array_except("named", "stretch.words")) == 0)
             .select("item", "notice", "licence", "total", "stretch.start", inside.alias("inside"), F.array_except("stretch.words", "terms").alias("others")))
    # Any other term has a weight of 1 at least.
    close = save(close.where(F.col("inside") ** 2 >= least**2 * (1 - 1e-9) * F.col("total") * (F.col("inside") + F.size("others"))), "licence_stretches")

    other = close.select("item", "notice", "start", F.explode("others").alias("term"))
    wanted = save(other.select("term").distinct(), "licence_other_terms")
    few = wanted.count() <= BROADCAST_ROWS
    counts = counts.join(F.broadcast(wanted) if few else wanted, "term", "left_semi")
    weighed = other.join(F.broadcast(counts), "term") if few else join_back(other, counts, ["term"])
    outside = weighed.groupBy("item", "notice", "start").agg(F.sum((F.log((n + 1) / F.col("files")) + 1) ** 2).alias("outside"))
    length = F.sqrt((F.col("inside") + F.coalesce("outside", F.lit(0.0))) * F.col("total"))
    scored = close.join(outside, ["item", "notice", "start"], "left").select(
        "item", "licence", "start", F.round(F.col("inside") / length, 12).alias("score")).where(F.col("score") >= least)
    tags = files.select("item", F.regexp_extract("text", TAG, 1).alias("licence"), F.lit(0).alias("start"), F.lit(1.0).alias("score")).where("licence <> ''")
    best = scored.union(tags).groupBy("item").agg(F.min(F.struct((-F.col("score")).alias("minus"), "start", "licence")).alias("best"))
    return best.select("item", F.col("best.licence").alias("licence"), (-F.col("best.minus")).alias("score"))


def scan_licences(files: DataFrame, notices: Iterable[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence of each file of ``files`` (path, text): its own notice's, or that of the nearest folder above it.

    A folder has the licence of a licence file in it (LICENSE, COPYING and the like; of several, the best score, then
    the first by name). Returns the columns of ``files`` but for ``text``, with ``licence``, ``score`` of the notice, and ``inherited_from``, the
    folder, null for a notice of its own. Without either, all three are null. Columns with
    these names are replaced. Null texts hold no notice, and rows
    without a path inherit none.
    """
    row = F.struct(*[c for c in files.columns if c not in ("text", "licence", "score", "inherited_from")])
    stored = save(files.select(F.monotonically_increasing_id().alias("item"), row.alias("row"), "path", "text"), "licence_files")
    own = save(find_notices(stored.select("item", "text"), notices, least), "licence_notices")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    placed = stored.select("item", "row", "path", folder.alias("folder"), F.element_at(parts, -1).alias("name")).join(own, "item", "left")
    folders = (placed.where(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE)).groupBy("folder")
               .agg(F.min(F.struct((-F.col("score")).alias("minus"), "licence")).alias("best")))
    above = F.transform(F.sequence(F.lit(0), F.size(F.split("folder", "/"))),
                        lambda n: F.array_join(F.slice(F.split("folder", "/"), F.lit(1), n), "/"))
    nearest = (join_back(placed.where("licence is null and path is not null").select("item", F.explode(F.array_distinct(above)).alias("folder")),
                         folders, ["folder"])
               .groupBy("item").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "best")).alias("near")))
    return placed.join(nearest, "item", "left").select(
        "row.*", F.coalesce("licence", "near.best.licence").alias("licence"),
        F.coalesce("score", -F.col("near.best.minus")).alias("score"), F.col("near.folder").alias("inherited_from"))
