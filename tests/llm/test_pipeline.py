"""The whole preparation of a corpus, on documents whose fate is known."""

from collections import Counter

import numpy as np

import corpus_pipeline
from rows import SCHEMA

WORDS_PER_TEXT = 60
GOOD, POOR = ([f"{kind}{i}" for i in range(150)] for kind in ("clear", "junk"))


def invented_corpus():
    """Made-up documents and labels, and how often the corpus should take every text.

    Both sources keep 40 texts of equal size. They share 1.5 times all words by 5 to 2, so the
    first reaches its limit of two passes, and one pass is left for the second.
    """
    rng = np.random.default_rng(3)

    def text(words):
        return " ".join(rng.choice(words, WORDS_PER_TEXT))

    rows, expected = [], Counter()
    for source, passes in (("a", 2), ("b", 1)):
        for _ in range(40):
            rows.append((len(rows), text(GOOD), source))
            expected[rows[-1]] = passes
    first_of_b = next(r for r in rows if r[2] == "b")
    labels = [(r[0], 1, 0) for r in rows if r[0] % 3]
    # Copies have higher ids than their first text, and one document has no id.
    for original in (rows[0], first_of_b):
        words = original[1].split(" ")
        rows += [(len(rows), original[1], "a"), (len(rows) + 1, "\t\n".join(words), "b"),
                 (len(rows) + 2, " ".join([*words[:-1], "other"]), "a")]
    without_id = rows[79]
    rows[79] = (None, *without_id[1:])
    expected[rows[79]] = expected.pop(without_id)
    for _ in range(60):
        rows.append((len(rows), text(POOR), "a"))
        if len(rows) % 3:
            labels.append((rows[-1][0], 0, 0))
    return rows, labels, expected


def test_each_document_is_taken_as_often_as_it_should_be(spark, tmp_path):
    rows, labels, expected = invented_corpus()
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(result.columns) == {*docs.columns, "token_ids"}
    found = result.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in found) == expected
    assert all(len(r.token_ids) >= WORDS_PER_TEXT for r in found)
