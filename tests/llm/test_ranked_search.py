import math
import random
import re
from collections import Counter

from rows import documents

from closeout_engine.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, queries, k):
    counts = [Counter(terms_of(t)) for t in texts]
    sizes = [c.total() for c in counts]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    with_term = Counter(t for c in counts for t in c)
    found = {}
    for query, asked in queries.items():
        scores = []
        for i, c in enumerate(counts):
            m = 10 + 90 * sizes[i] * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(asked) if c[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def found_by(spark, docs, queries, k=10):
    rows = search.ranked_search(docs, spark.createDataFrame(queries, "item_id long, text string, tf int"), k=k).collect()
    return {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in rows}


# Made-up texts with few words, so that equal scores and equal lengths are common.
WORDS = ["alpha", "Beta", "gamma", "délta", "x1", "1", "中文", "the", "the", "the"]


def made_up(n, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(rng.choice([1, 5, 5, 40])))
             for _ in range(n)]
    return [*texts, None, "", "?!", " ".join(WORDS * 500), texts[0], texts[0]]


def test_equals_scoring_every_document(spark):
    texts = made_up(600, 1)
    queries = [(0, "the alpha ALPHA beta"), (1, "délta x1, 中文"), (2, None), (3, "unknown words"), (4, "?"),
               (7, "gamma"), (7, "gamma 1"), (None, "beta")]
    rows = [(i, t, 5) for i, t in queries]
    asked = {}
    for i, text in queries:
        asked.setdefault(i, []).extend(terms_of(text))
    docs = documents(spark, texts, extra=["m", "tf"]).repartition(5)
    assert found_by(spark, docs, rows) == expected(texts, asked, 10)


def test_blocks_of_queries_and_known_scores_change_nothing(spark, monkeypatch):
    texts = made_up(400, 2)
    rows = [(i, text, 0) for i, text in enumerate(made_up(12, 3))]
    monkeypatch.setattr(search, "QUERY_TERMS", 20)
    monkeypatch.setattr(search, "FIRST_SEARCHED", 60)
    assert found_by(spark, documents(spark, texts), rows, k=3) == expected(texts, {i: terms_of(t) for i, t, _ in rows}, 3)


def test_no_documents_or_no_queries(spark):
    assert found_by(spark, documents(spark, []), [(1, "alpha", 0)]) == {}
    assert found_by(spark, documents(spark, ["alpha"]), []) == {}
