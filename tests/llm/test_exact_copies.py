import hashlib
import re

from pyspark.sql import functions as F
from rows import documents

from closeout_engine.llm.exact_copies import exact_copies, without_copies

TEXTS = ["a b", "a\t\n b", None, "", " ", "a b ", "A b", "x" * 200_000, "x" * 200_000, " ", "a  b", "ab"]


def expected(texts):
    """Every row's first equal text and the number of equal texts, by hand."""
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in same.items() for i in ids}


def found(df):
    return {r.id: (r.keep_id, r.group_size, r.kept, r.digest) for r in df.collect()}


def test_equal_texts_keep_the_smallest_id(spark):
    docs = documents(spark, TEXTS, extra=["digest", "salt", "copies", "content"])
    assert found(exact_copies(docs)) == expected(TEXTS)


def test_large_group_of_copies(spark):
    texts = ["same  text"] * 900 + [f"own {i % 300}" for i in range(600)]
    assert found(exact_copies(documents(spark, texts).repartition(7))) == expected(texts)


def test_texts_that_share_a_digest_stay_apart(spark):
    texts = ["ab", "ba", "ab", "cd", "cd", "xyz"]
    weak = exact_copies(documents(spark, texts), digest=F.length)
    assert {i: row[:3] for i, row in found(weak).items()} == {i: row[:3] for i, row in expected(texts).items()}


def test_no_rows_and_repeated_rows(spark):
    assert exact_copies(documents(spark, [])).count() == 0
    docs = documents(spark, ["a", "b"])
    assert {(r.id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs.union(docs)).collect()} == {
        (0, 0, 2, True), (1, 1, 2, True)}


def test_first_copies_keep_all_columns(spark):
    docs = documents(spark, TEXTS, extra=["keep_id"])
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in expected(TEXTS).items() if row[2]}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "own"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (3, "c")]
    kept = without_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=lambda r: r.text) == [(1, "a"), (None, "b"), (3, "c"), (1, "own")]
