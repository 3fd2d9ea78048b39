import re

import pytest
from rows import documents

from closeout_engine.llm.mixture import mix_sources, mixed


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Reshare what exceeds a source's limit until no target does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        free = {s: weight[s] for s in names if s not in fixed}
        level = left / sum(free.values()) if free else 0
        over = {s: most * sizes[s] for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= over


def make(spark, extra=None):
    texts, sources = [], []
    for source, n in (("b", 400), ("a", 31), (None, 60), ("é", 90), ("", 5), ("z", 1)):
        for i in range(n):
            texts.append(" ".join(["w"] * (i % 17)) + ("\n" if i % 3 else ""))
            sources.append(source)
    return documents(spark, [*texts, None, "  x"], [*sources, "b", "empty"], extra)


def test_targets_and_taken_words(spark):
    docs = make(spark, extra=["size", "target", "key"])
    rows = mix_sources(docs).collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == words
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    wanted = targets_by_hand(sizes)
    for source, group in by_source.items():
        assert {r.source_size for r in group} == {sizes[source]}
        assert all(r.target == pytest.approx(wanted[source]) for r in group)
        assert abs(sum(r.taken for r in group) - wanted[source]) <= 0.5
        assert all(0 <= r.taken <= 2 * r["size"] for r in group)


def test_same_mix_again_and_other_seed(spark):
    docs = make(spark)
    first = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    assert first == {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert first != {r.doc_id: r.taken for r in mix_sources(docs, seed=3).collect()}


def test_no_rows_and_no_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [(r.target, r.taken) for r in mix_sources(documents(spark, [None, " "])).collect()] == [(0.0, 0)] * 2


def test_mixed_corpus_repeats_whole_documents(spark):
    docs = make(spark, extra=["times"])
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    rows = mixed(docs).collect()
    assert mixed(docs).columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert abs(sum(len((r.text or "").split()) for r in rows) - sum(taken.values())) < 17 * 7


def test_rows_without_an_id_stay_in_the_mixed_corpus(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (None, "d e f", "s"), (1, "g h i", "s"), (None, None, "s")],
                                 "doc_id long, text string, source string")
    rows = mixed(docs).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(None, "a b c"), (None, "d e f"), (1, "g h i")}
    assert len(rows) in (4, 5)
