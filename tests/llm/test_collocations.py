import random
import re
from collections import Counter

import pytest

from closeout_engine.llm.collocations import collocations

SCHEMA = "lang string, text string, n int, a int"


def expected(rows, at_least, top):
    """The same result from counting every phrase."""
    times, totals = Counter(), Counter()
    for lang, text, *_ in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            times.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in times.items() if len(p) > 2 and a >= at_least}
    found = {}
    for (lang, *words), a in candidates.items():
        def cut(k):
            l, r = times[lang, *words[:k]], times[lang, *words[k:]]
            return 1_000_000 * a * a // (l * r), k, l, r
        score, _, l, r = min(map(cut, range(1, len(words))))
        inside = any(100 * b >= 50 * a for (other, *longer), b in candidates.items()
                     if other == lang and len(longer) > len(words)
                     and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if not inside:
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of words with very different frequencies."""
    rng = random.Random(9)
    words = ["the", "Of", "new", "york", "são", "paulo", "中文", "a", "b c", "x'"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text():
        return "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\r\n"])
                       for w in rng.choices(words, weights, k=rng.randint(0, 60)))
    made = [(rng.choice(["en", "en", "de", "und", None]), text(), 1, 2) for _ in range(300)]
    return [*made, ("en", None, 1, 2), ("en", "", 1, 2), ("de", "...", 1, 2), ("fr", "a a a a a a a a a a a a", 1, 2),
            ("en", "new york city " * 400, 1, 2), *[("de", "guten tag zusammen", 1, 2)] * 12]


@pytest.mark.parametrize("sample_documents", [10_000, 60, 1])
def test_equals_counting_every_phrase(spark, rows, sample_documents):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = collocations(docs, top=50, sample_documents=sample_documents)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 50)


def test_no_rows_and_no_frequent_phrase(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two three", 1, 2)], SCHEMA)).count() == 0
