import random

import pytest
from rows import documents

from closeout_engine.llm.repeated_passages import without_repeats

LENGTH = 50


def by_hand(texts):
    """Mark every string of 50 bytes that an earlier text has, and drop what is marked."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[a:a + LENGTH] for a in range(len(data) - LENGTH + 1)]
        gone = bytearray(len(data))
        for a, string in enumerate(strings):
            if string in seen:
                gone[a:a + LENGTH] = b"\1" * LENGTH
        seen.update(strings)
        spans = sum(1 for a, g in enumerate(gone) if g and (a == 0 or not gone[a - 1]))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


@pytest.mark.parametrize("partitions", [1, 6])
def test_same_as_comparing_all_strings(spark, partitions):
    # Invented texts that share passages of different lengths, some just too short.
    rng = random.Random(partitions)

    def passage(n):
        return "".join(rng.choices("abcdeé \n\x00", k=n))

    shared = [passage(n) for n in (49, 50, 51, 60, 120, 700)]
    texts = []
    for _ in range(250):
        pieces = [passage(rng.randint(0, 90)) for _ in range(3)]
        texts.append(pieces[0] + rng.choice(shared) + pieces[1] + rng.choice(shared)[rng.randint(0, 20):] + pieces[2])
    texts += [None, "", "x" * 49, "x" * 5_000, "x" * 60, texts[3], texts[3] + "end", "ab" * 40, "ba" * 40]
    docs = documents(spark, texts, extra=["kept", "found"]).repartition(partitions)
    assert found(without_repeats(docs)) == by_hand(texts)


def test_no_rows_and_repeated_rows(spark):
    assert without_repeats(documents(spark, [])).count() == 0
    docs = documents(spark, ["y" * 80, "short"])
    assert [r.n_removed for r in without_repeats(docs.union(docs)).collect()] == [0] * 4
