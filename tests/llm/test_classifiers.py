import random
import re

import numpy as np
import pytest
from rows import documents

from closeout_engine.llm.quality import accepted, quality
from closeout_engine.llm.toxicity import DICTIONARY_WORDS, compressor, toxicity, word_codes


def invented(seed, n):
    """Made-up texts: poor ones repeat words or shout, rude ones hold insults."""
    rng = random.Random(seed)
    texts, grades, rude = [], [], []
    for i in range(n):
        words = ["".join(rng.choices(["ta", "ri", "no", "sel", "mu"], k=3)) for _ in range(rng.randint(20, 80))]
        grade = i % 3
        if grade == 0:
            words = [w.upper() + "!!" for w in words]
        elif grade == 1:
            words = [w + " |" for w in words]
        rude.append(int(i % 4 == 0))
        for _ in range(4 * rude[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(["fool", "rotten", "liar"]))
        texts.append(" ".join(words))
        grades.append(grade)
    return texts, grades, rude


@pytest.fixture(scope="module")
def corpus(spark):
    texts, grades, rude = invented(1, 600)
    odd = [None, "", " ", "x" * 300_000]
    return documents(spark, texts + odd, extra=["windows", "label"]), grades, rude


def labels(spark, values, first=400):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values[:first])] + [(9999, None)],
                                 "doc_id long, label int")


def test_grades_of_held_out_documents(spark, corpus):
    docs, grades, _ = corpus
    rows = {r.doc_id: r for r in quality(docs, labels(spark, grades), 3, wanted=2).collect()}
    assert len(rows) == 604 and all(0 <= r.tail_chance <= 1 for r in rows.values())
    right = sum(round(rows[i].expected_grade) == grades[i] for i in range(400, 600))
    assert right >= 190
    assert sum((rows[i].tail_chance > 0.5) == (grades[i] == 2) for i in range(400, 600)) >= 190


def test_toxicity_of_held_out_documents(spark, corpus):
    docs, _, rude = corpus
    rows = {r.doc_id: r for r in toxicity(docs, labels(spark, rude)).collect()}
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows.values())
    assert sum((rows[i].score >= 0.3) == (rude[i] == 1) for i in range(400, 600)) >= 190
    assert rows[600].score == min(r.score for r in rows.values())


def test_many_insults_and_a_copied_toxic_text(spark):
    # Made-up texts: 50 invented insults, and copies of one toxic text with 60 words of its own.
    texts, _, _ = invented(3, 1000)
    rng, insults = random.Random(5), [f"in{a}{b}sult" for a in "abcdefghij" for b in "vwxyz"]
    texts = [re.sub("fool|rotten|liar", "mumu", t) for t in texts]
    rude = [int(i % 3 == 0) for i in range(len(texts))]
    own = " ".join(f"own{a}{b}" for a in "abcdefghij" for b in "klmnop")
    for i, toxic in enumerate(rude):
        if toxic:
            texts[i] += " " + " ".join(rng.sample(insults, 3))
        if toxic and i < 800 and i % 2:
            texts[i] = f"{own} number {'x' * (i % 7)}"
    rows = {r.doc_id: r.score for r in toxicity(documents(spark, texts), labels(spark, rude, 800)).collect()}
    assert sum((rows[i] >= 0.5) == (rude[i] == 1) for i in range(800, 1000)) >= 190


def test_no_rows_and_no_labels(spark, corpus):
    docs, grades, _ = corpus
    none, few = labels(spark, [], 0), docs.limit(3)
    assert quality(docs.limit(0), none, 3).count() == toxicity(docs.limit(0), none).count() == 0
    assert len({r.tail_chance for r in quality(few, none, 3).collect()}) == 1
    assert len({r.score for r in toxicity(few, none).collect()}) == 1


def test_selection_keeps_all_columns(spark, corpus):
    docs, grades, rude = corpus
    known = spark.createDataFrame([(i, int(g > 0), r) for i, (g, r) in enumerate(zip(grades, rude))],
                                  "doc_id long, quality int, toxic int")
    wide = docs.withColumn("tail_chance", docs["doc_id"])
    kept = accepted(wide, known)
    assert kept.columns == wide.columns
    found = {r.doc_id for r in kept.collect()}
    assert sum((i in found) == (grades[i] > 0) for i in range(600)) >= 590


@pytest.mark.parametrize("n_words", [30, DICTIONARY_WORDS, 50_000])
def test_full_dictionaries_know_all_their_words(n_words):
    rng = np.random.default_rng(7)
    words, others = (rng.integers(-2**63, 2**63, n) for n in (n_words, 8))
    full, empty = compressor(words.tolist()), compressor([])
    # The weakest words come last. Each stands between made-up words that no dictionary has.
    for word in words[-400:]:
        window = word_codes(np.array([*others[:4], word, *others[4:]]).view(np.uint64)).tobytes()
        assert len(full.compress(window)) < len(empty.compress(window))
