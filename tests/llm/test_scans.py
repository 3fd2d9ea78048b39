import math
import re

import pytest
from pyspark.sql import functions as F
from rows import documents

from closeout_engine.llm import vector_search
from closeout_engine.llm.licences import LONG_NOTICES, NOTICES, find_licences
from closeout_engine.llm.secrets import KINDS, document_secrets, find_secrets, written
from closeout_engine.llm.vector_search import nearest

# Invented credentials; none of them is real.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
COPIED, OWN = "exampleKEY0123456789abcdefXYZ", "livekey9876543210QRSTUVWXYZabc"
TEXTS = [
    'é token = "abcdefgh1" secret: short token: secret: abcdefghij', "AKIA" + "Q" * 12 + " AKIA123", "0123456789abcdef" * 2,
    "PassWord=hunter22hunter api_key='0123456789abcdef0123456789abcdef'", f"see {COPIED} and {OWN}", f"{COPIED}",
    f"x {COPIED}", None, "", "token=" * 50, "a" * 100_000,
]


def test_base_spans_and_owners(spark):
    docs = documents(spark, TEXTS, sources=["a", "a", None, "b", "a", "b", "c", "a", "a", "a", "a"], extra=["owner", "n"])
    rows = {r.doc_id: r for r in find_secrets(docs).select(
        "doc_id", written(F.col("base")).alias("base"), written(F.col("spans")).alias("spans"), "examples").collect()}
    for i, text in enumerate(TEXTS):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert rows[i].base == ",".join(f"{list(KINDS)[k]}:{a}:{b}" for a, k, b in sorted(found)), text[:80]
    start = TEXTS[4].index(OWN)
    assert rows[4].spans == f"key:{start}:{start + len(OWN)}"
    assert (rows[4].examples, rows[5].examples, rows[5].spans) == (1, 1, "")
    assert find_secrets(documents(spark, [])).count() == 0


def test_copied_texts_and_examples_of_one_owner(spark):
    # Invented keys: one in a text that four owners copied, one in two owners' texts, one all over a single owner's.
    copied, two, example = (f"{name}0123456789abcdefghXYZ" for name in ("copied", "shared", "sample"))
    texts = [copied] * 4 + [f"{two} a", f"{two} b"] + [f"{example} {i}" for i in range(12)]
    docs = documents(spark, texts, sources=[*"abcd", *"ab", *"a" * 12])
    rows = {r.doc_id: (len(r.spans), r.examples) for r in find_secrets(docs).collect()}
    assert rows == {i: (1, 0) if i < 6 else (0, 1) for i in range(18)}


def test_counts_of_each_kind(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in document_secrets(spark, str(tmp_path)).collect()}
    found = {0: (1, 0, 0), 1: (0, 1, 0), 2: (0, 0, 1), 3: (2, 0, 1), 9: (1, 0, 0), 10: (0, 0, 1)}
    assert rows == {i: found.get(i, (0, 0, 0)) for i in range(len(TEXTS))}


def pairs(line):
    words = [w for w in re.split(r"[\W_]+", line.lower()) if w]
    return set(zip(words, words[1:]))


def test_licence_lines(spark):
    lines = [*NOTICES.values(), "licensed under the apache license version 2.0", "Released under a licence", "MIT", "",
             "This work is licensed under the GNU General Public License, version 3, or later."]
    docs = documents(spark, ["\n".join(["some words before it", *lines]), None, "", "word " * 50_000], extra=["line"])
    found = {r.line: (r.licence, round(r.dice, 9)) for r in find_licences(docs).collect()}
    expected = {}
    for number, line in enumerate(lines, 2):
        own = pairs(line)
        scores = sorted((-2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name) for name, t in NOTICES.items())
        if scores[0][0] <= -0.8:
            expected[number] = (scores[0][1], round(-scores[0][0], 9))
    assert found == expected and len(found) > len(NOTICES)
    assert find_licences(documents(spark, [])).count() == 0


def test_notices_within_and_across_lines(spark):
    texts = ["It was late. Licensed under the Apache License, Version 2.0. They went home then.",
             "first\nThis work is licensed under the GNU General\nPublic License, version 3. And so on, for long.",
             "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
             "The MIT License (MIT)\n\nCopyright (c) someone\n\n" + LONG_NOTICES["MIT"],
             "/*\n * " + LONG_NOTICES["GPL-3.0"].replace("\n", "\n * ") + "\n */", "no licence is under the sun"]
    found = sorted((r.doc_id, r.line, r.licence) for r in find_licences(documents(spark, texts)).collect())
    assert found == [(0, 1, "Apache-2.0"), (1, 2, "GPL-3.0"), (2, 1, "BSD-3-Clause"), (3, 5, "MIT"), (4, 2, "GPL-3.0")]


CREATIVE = "This work is licensed under a Creative Commons Attribution{} {} International License."
GNU = "This work is licensed under the GNU {}General Public License, version {}."


@pytest.mark.parametrize("before", ["", "It was late. "])
def test_similar_licences_are_told_apart(spark, before):
    """Every notice is reported as what it is, or not at all."""
    notices = [(CREATIVE.format(terms, version), f"CC-BY{short}-{version}") for version in ("4.0", "3.0")
               for terms, short in (("", ""), ("-NonCommercial", "-NC"), ("-ShareAlike", "-SA"), ("-NoDerivatives", "-ND"),
                                    ("-NonCommercial-ShareAlike", "-NC-SA"), ("-NonCommercial-NoDerivatives", "-NC-ND"))]
    notices += [(GNU.format(kind, version), name) for kind, version, name in (
        ("", "1", "GPL-1.0"), ("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Affero ", "3", "AGPL-3.0"),
        ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0"), ("Library ", "2", "LGPL-2.0"), ("", "9", None))]
    notices += [("Licensed under the Apache License, Version 1.1.", None), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
                ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
                ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", None)]
    found = {r.doc_id: r.licence for r in find_licences(documents(spark, [before + text for text, _ in notices])).collect()}
    for i, (text, name) in enumerate(notices):
        assert found.get(i) in (name, None), text
    must = {"CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0", "AGPL-3.0", "LGPL-2.1", "GPL-1.0", "GPL-2.0"}
    assert must <= set(found.values())


@pytest.mark.parametrize("candidates, queries", [(8_192, 4_096), (60, 4)])
def test_nearest_vectors(spark, monkeypatch, candidates, queries):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", candidates)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", queries)
    rows = [(i, [math.sin(i * j % 97) / (1 + j % 5) for j in range(1, 41)]) for i in range(500)]
    rows += [(500, None), (501, [1.0, None] * 20), (502, [float("nan")] * 40), (503, [float("inf")] * 40), (504, rows[7][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    kept = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in vectors.collect() if r.vec_id < 500 or r.vec_id == 504}
    assert set(found) == {i for i in kept if i % 50 == 0}
    for query, best in found.items():
        scores = sorted((-sum(a * b for a, b in zip(kept[query], v)), i) for i, v in kept.items() if i != query)[:20]
        assert sorted(best) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0
