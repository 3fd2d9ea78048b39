import random
import re

from rows import documents

from closeout_engine.llm.similar_texts import linkable, similar_texts, without_similar


def by_hand(texts):
    """Compare all pairs of shingle sets and follow the links."""
    sets = []
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_same_groups_as_comparing_all_pairs(spark):
    # Invented texts: copies of a few originals with some words changed, and own texts that share a passage.
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    common, originals, texts = words(40), [words(n) for n in (12, 60, 300)], []
    for _ in range(160):
        copy = list(rng.choice(originals))
        for _ in range(rng.randrange(0, 5)):
            copy[rng.randrange(len(copy))] = "other"
        texts.append(" ".join(copy))
        texts.append(" ".join(words(30) + common + words(rng.randrange(60))))
    texts += [None, "", " \n", "a b", "A  b", "a", "a b c d", texts[0].upper(), "long " * 30_000]
    docs = documents(spark, texts, extra=["query", "mark"]).repartition(5)
    assert found(similar_texts(docs)) == by_hand(texts)
    kept = without_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in by_hand(texts).items() if row[1] == i}


def test_links_within_a_large_family_of_one_template(spark):
    # Invented texts: one template with four words changed in each, mostly just too different to link.
    rng, texts = random.Random(8), []
    for i in range(400):
        words = [f"w{j}" for j in range(200)]
        for place in rng.sample(range(5, 195, 5), 4):
            words[place] = f"own{i}at{place}"
        texts.append(" ".join(words))
    expected = by_hand(texts)
    assert 100 < len({group for _, group in expected.values()}) < 400
    assert found(similar_texts(documents(spark, texts))) == expected


def test_only_documents_that_cannot_link_are_left_out_of_comparisons(spark):
    # Invented sets: pairs that share exactly 75 or 74 % of their union, and sets that share half of their members.
    def pair(common, own, start):
        a = list(range(start, start + common))
        return [a + [start + 1000 + i for i in range(own)], a + [start + 2000 + i for i in range(own)]]

    sets = pair(150, 25, 0) + pair(148, 26, 10_000)
    sets += [list(range(50_000, 50_060)) + [60_000 + 100 * i + j for j in range(60)] for i in range(20)]
    df = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "doc_id long, label long, shingles array<long>")
    found = {r.doc_id for r in linkable(df, 75).collect()}
    assert {0, 1} <= found <= {0, 1, 2, 3}
    one_label = df.withColumn("label", df["label"] * 0)
    assert linkable(one_label, 75).count() == 0


def test_no_rows(spark):
    assert similar_texts(documents(spark, [])).count() == 0
