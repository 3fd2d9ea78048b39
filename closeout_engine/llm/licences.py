"""Licence notices in documents.

Every line is brought to a plain form and compared with licence templates by
the Dice coefficient of their word pairs: twice the shared pairs over the sum
of both sizes. A line whose size is too far from a template's can't reach the
wanted coefficient, so only templates within those bounds are compared. Notices
within longer lines or across lines, whole licence texts and file headers are
found by comparing stretches of a template's number of words. Only built-in
column functions are used.

Licences of one family differ by a word or a version number, and their notices are
otherwise alike. A match therefore only tells the family, and the words that set its
licences apart name the licence. Where they name none, nothing is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, stored, text_of

# Usual one-line notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# What whole licence texts and the usual headers of source files say.
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0}General Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public
License for more details."""
LONG_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": BSD_START + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    "BSD-3-Clause": BSD_START + """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0": GNU_HEADER.format("", 2),
    "GPL-3.0": GNU_HEADER.format("", 3),
    "LGPL-3.0": GNU_HEADER.format("Lesser ", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
}


# Words that set the licences of a family apart, in the form used below.
TELLING = {
    "noncommercial": "nc", "nc": "nc", "sharealike": "sa", "sa": "sa", "noderivatives": "nd", "noderivs": "nd", "nd": "nd",
    "affero": "affero", "lesser": "lesser", "library": "library", "1": "1", "2": "2", "3": "3", "4": "4", "5": "5",
}
# How the licences of each family begin.
FAMILIES = {"CC": ("CC-BY",), "GNU": ("GPL", "LGPL", "AGPL"), "Apache": ("Apache",), "MPL": ("MPL",)}


def licences_by_words() -> dict[str, str]:
    """The licence for each family and its telling words, in order."""
    members = [("CC", "-".join(["CC-BY", *terms, version]), [t.lower() for t in terms], version)
               for terms in ([], ["NC"], ["SA"], ["ND"], ["NC", "SA"], ["NC", "ND"])
               for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    members += [("GNU", f"{name}-{version}", words, version) for name, words, versions in (
        ("GPL", [], ("1.0", "2.0", "3.0")), ("LGPL", ["library"], ("2.0",)), ("LGPL", ["lesser"], ("2.1", "3.0")),
        ("AGPL", ["affero"], ("1.0", "3.0"))) for version in versions]
    members += [(name, f"{name}-{version}", [], version) for name, version in (("Apache", "2.0"), ("MPL", "2.0"))]
    return {" ".join([family, *sorted({*words, *version.split(".")} - {"0"})]): licence
            for family, licence, words, version in members}


def telling_words(pairs: Column) -> Column:
    """The telling words among word pairs, in order."""
    forms = F.create_map(*[F.lit(x) for item in TELLING.items() for x in item])
    words = F.flatten(F.transform(pairs, lambda p: F.split(p, " ")))
    return F.array_sort(F.array_distinct(F.filter(F.transform(words, lambda w: F.try_element_at(forms, w)),
                                                  lambda w: w.isNotNull())))


def exact_licence(licence: Column, telling: Column) -> Column:
    """The member of the matched licence's family that the telling words name, or null."""
    names = F.create_map(*[F.lit(x) for item in licences_by_words().items() for x in item])
    found = licence
    for family, starts in FAMILIES.items():
        is_member = licence.rlike("^(" + "|".join(starts) + ")-")
        found = F.when(is_member, F.try_element_at(names, F.concat_ws(" ", F.lit(family), telling))).otherwise(found)
    return found


def words_of(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def neighbours(words: Column) -> Column:
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(line: Column) -> Column:
    """Distinct neighbouring words of a line, in lower case without punctuation."""
    return F.array_distinct(neighbours(words_of(line)))


def notices_in_stretches(docs: DataFrame, notices: list[tuple[str, str]], by_line: DataFrame, least: float) -> DataFrame:
    """Notices that don't fill a line of their own, at the line where they start.

    Every stretch of as many words as a template has is compared if it starts with
    a pair of the template; others can't be the closest. Of overlapping stretches the
    closest counts. Lines in ``by_line`` are settled already.
    """
    templates = (docs.sparkSession.createDataFrame(notices, "licence string, notice string")
                 .select("licence", word_pairs(F.col("notice")).alias("wanted"),
                         F.size(neighbours(words_of(F.col("notice")))).alias("n")).where("n > 0").collect())
    known = F.array(*[F.lit(p) for p in sorted({p for t in templates for p in t.wanted})])
    choices = F.array(*[F.struct(F.lit(t.licence).alias("licence"), F.array(*map(F.lit, t.wanted)).alias("wanted"),
                                 F.lit(t.n).alias("n")) for t in templates])
    # So many of a template's pairs must be in the text at all.
    share = least / (2 - least)
    shared = docs.select(docs["doc_id"].alias("doc_id"), text_of(docs["text"]).alias("text"),
                         F.monotonically_increasing_id().alias("row")).withColumn(
        "shared", F.array_intersect(word_pairs(F.col("text")), known))
    possible = shared.select("row", "doc_id", "text", F.explode_outer(F.filter(choices, lambda t: F.size(
        F.array_intersect("shared", t["wanted"])) >= share * F.size(t["wanted"]))).alias("t")).where("t is not null")
    placed = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        words_of(line), lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))))
    texts = stored(possible.withColumn("placed", placed)
                   .select("row", "doc_id", "t.*", F.col("placed.line").alias("lines"),
                           neighbours(F.col("placed.word")).alias("pairs")), "licence-texts")

    def stretch(i: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", i, F.col("n")))
        dice = 2 * F.size(F.array_intersect(own, "wanted")) / (F.size(own) + F.size("wanted"))
        end = F.least(i + F.col("n"), F.size("lines"))
        return F.struct((-dice).alias("minus"), F.col("licence").alias("licence"), i.alias("start"), end.alias("end"),
                        F.element_at("lines", i).alias("line"), F.element_at("lines", end).alias("last"),
                        # One more word, since a version like 2.1 may go on after the stretch.
                        F.when(dice >= least, telling_words(F.slice("pairs", i, F.col("n") + 1))).alias("telling"))

    starts = F.filter(F.sequence(F.lit(1), F.size("pairs")),
                      lambda i: F.array_contains("wanted", F.element_at("pairs", i)))
    close = (texts.select("row", "doc_id", F.explode(F.transform(starts, stretch)).alias("s"))
             .where(F.col("s.minus") <= -least).groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("s")).alias("all")))
    taken = by_line.groupBy("doc_id").agg(F.collect_set("line").alias("taken"))
    free = F.filter("all", lambda s: ~F.exists(F.coalesce("taken", F.array().cast("array<int>")),
                                               lambda line: line.between(s["line"], s["last"])))
    kept = F.aggregate(free, F.slice("all", 1, 0), lambda done, s: F.when(
        F.exists(done, lambda d: (d["start"] <= s["end"]) & (s["start"] <= d["end"])), done)
        .otherwise(F.concat(done, F.array(s))))
    return (close.join(taken, "doc_id", "left").select("doc_id", F.explode(kept).alias("s"))
            .select("doc_id", "s.line", exact_licence(F.col("s.licence"), F.col("s.telling")).alias("licence"),
                    (-F.col("s.minus")).alias("dice")))


def find_licences(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Find licence notices, in lines of their own or anywhere in the text.

    Returns one row per notice: ``doc_id``, ``line`` (from 1) where it starts,
    ``licence`` and ``dice``, at least ``least``. Whole licence texts and file
    headers are looked for unless ``notices`` gives other templates. Of several matching templates the closest
    counts, then the first by name; its family's licence with the words of the notice is reported. Null and empty texts, and those of fewer than
    two words, have no notice. Repeated rows repeat their notices. Other columns
    are not read.
    """
    stretches = [*(notices or NOTICES).items(), *({} if notices else LONG_NOTICES).items()]
    notices = notices or NOTICES
    spark = docs.sparkSession
    templates = (spark.createDataFrame(sorted(notices.items()), "licence string, notice string")
                 .select("licence", word_pairs(F.col("notice")).alias("wanted")).collect())
    lines = (docs.select(docs["doc_id"].alias("doc_id"), F.posexplode(F.split(text_of(docs["text"]), "\n")))
             .select("doc_id", (F.col("pos") + 1).alias("line"), F.col("col").alias("text")))
    # The bounds on words leave room for repeated pairs, which count once.
    shortest = min(len(t.wanted) for t in templates) * least / (2 - least)
    pairs = (lines.where(F.length("text") >= int(2 * shortest)).select("doc_id", "line", word_pairs(F.col("text")).alias("pairs")))
    known = F.array(*[F.lit(p) for p in sorted({p for t in templates for p in t.wanted})])

    def dice(template) -> Column:
        wanted, size = F.array(*map(F.lit, template.wanted)), len(template.wanted)
        within = F.size("pairs").between(size * least / (2 - least), size * (2 - least) / least)
        return F.when(within, 2 * F.size(F.array_intersect("pairs", wanted)) / (F.size("pairs") + size)).otherwise(0.0)

    scores = F.array(*[F.struct((-dice(t)).alias("minus"), F.lit(t.licence).alias("licence")) for t in templates])
    by_line = stored(pairs.where(F.arrays_overlap("pairs", known)).withColumn("best", F.array_min(scores))
                     .where(F.col("best.minus") <= -least)
                     .select("doc_id", "line", exact_licence(F.col("best.licence"), telling_words(F.col("pairs"))).alias("licence"),
                             (-F.col("best.minus")).alias("dice")), "licence-lines")
    return by_line.union(notices_in_stretches(docs, stretches, by_line, least)).where(F.col("licence").isNotNull())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, folder, "documents"))
