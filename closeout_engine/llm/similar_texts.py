"""Documents linked by near-equal texts, by the Jaccard similarity of word shingles.

Documents that share a key made of a few minimum hashes of their shingles are
likely similar. They are dealt into groups around a few of them, the group's
queries. For each group a matrix holds which shingle belongs to which member. Its
union bounds what a query can have in common with any member, and only a group
whose bound reaches the wanted similarity is opened, with exact counts for every
member. Where a key's documents are still in several components after that, those
whose rarest shingles allow a link between two components are compared, block by
block. Equal shingle sets are taken as one document from the start.

With BANDS keys of ROWS hashes, two texts of similarity 0.75 share no key once in
300 million such pairs, and of 0.8 once in 10**12.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, slices, stored, text_of
from closeout_engine.llm.hashed_words import scrambled, word_hashes
from closeout_engine.operators.components import component_labels
from closeout_engine.operators.skew import joined_spread

WORDS = 5
BANDS, ROWS = 36, 3
# Each key's documents are first compared with the first of them in so many random orders.
ORDERS = 3
SLICE_BYTES = 1 << 20
SKETCH = "doc_id long, n_shingles long, mark binary, keys array<long>"
MEMBERS_PER_TASK = 1_000
# A query with more members is compared with them in several parts.
MEMBERS_PER_PART = 100
# Two blocks of documents are compared through a table of their shingles, a stretch at a time.
BLOCK, STRETCH = 250, 4096
FACTORS, SHIFTS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**63, (2, BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    A text of fewer than WORDS words has its whole sequence as one shingle.
    """
    hashes, texts = word_hashes(column)
    joined = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        joined = scrambled(joined + hashes[i:i + len(joined)])
    for a, b in zip(texts.tolist(), texts[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(joined[a:b - WORDS + 1])
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = scrambled(np.array([short + h]))[0]
            yield np.array([short])
        else:
            yield np.empty(0, np.uint64)


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and keys of every text's shingle set."""
    with np.errstate(over="ignore"):
        for part in slices(batches, "text", SLICE_BYTES):
            sizes, marks, keys = [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                marks.append(scrambled(shingles).sum(dtype=np.uint64).tobytes()
                             + scrambled(shingles + np.uint64(9)).sum(dtype=np.uint64).tobytes())
                if not len(shingles):
                    keys.append(np.empty(0, np.int64))
                    continue
                least = np.full(BANDS * ROWS, ~np.uint64(0))
                for start in range(0, len(shingles), 4096):
                    least = np.minimum(least, (shingles[start:start + 4096] * FACTORS ^ SHIFTS).min(axis=1))
                band = np.arange(BANDS, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T:
                    band = scrambled(band + row)
                keys.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "mark", "keys"])


def opened_groups(percent: int):
    """Compare each group's query with its members, if their union allows a link."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("query", "ascending"), ("part", "ascending"), ("member", "ascending")])
        query, part, member = (table.column(c).to_numpy() for c in ("query", "part", "member"))
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(query) != 0) | (np.diff(part) != 0), [True]]))
        links = []
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            asked, *sets = shingle_sets(table.column("text").slice(a, b - a).combine_chunks())
            sizes = np.array([len(s) for s in sets])
            matrix, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            at = np.minimum(np.searchsorted(asked, matrix), len(asked) - 1)
            shared = asked[at] == matrix
            # A link needs this share of the larger set in common.
            if 100 * len(np.unique(at[shared])) < percent * max(len(asked), sizes.min()):
                continue
            common = np.bincount(owner[shared], minlength=len(sets))
            linked = 100 * common >= percent * (len(asked) + sizes - common)
            links += [(int(query[a]), int(m)) for m in member[a + 1:b][linked]]
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["query", "doc_id"])
    return run


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``doc_id``, ``query``) whose shingle sets are similar enough."""
    pairs = stored(pairs, "text-pairs")
    n = max(8, math.ceil(pairs.count() / MEMBERS_PER_TASK))
    parts = pairs.groupBy("query").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_PART).alias("parts"))
    parted = (joined_spread(pairs, parts, ["query"], "doc_id")
              .select("query", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")))
    members = parted.join(texts, "doc_id").select("query", "part", F.col("doc_id").alias("member"), "text")
    # The query itself comes first in its group.
    queries = (parted.select("query", "part").distinct().join(texts.withColumnRenamed("doc_id", "query"), "query")
               .select("query", "part", F.lit(-2**63).cast("long").alias("member"), "text"))
    return stored(members.union(queries).withColumn("task", F.pmod(F.xxhash64("query", "part"), F.lit(n)))
                  .groupBy("task").applyInArrow(opened_groups(percent), "query long, doc_id long"), "text-links")


def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace every text by its shingle set."""
    with np.errstate(over="ignore"):
        for part in slices(batches, "text", SLICE_BYTES):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), sets],
                                             ["doc_id", "label", "shingles"])


def linkable(sets: DataFrame, percent: int) -> DataFrame:
    """The ``doc_id`` of every document that may link to one with another label.

    A set that links has ``percent`` of its shingles in common with the other. With
    all shingles in one order, the first common one is then among the first of both
    sets, the rest of ``percent`` and one more. Rare shingles come first in the order,
    so a passage that many texts quote makes none of them linkable.
    """
    size = F.size("shingles")
    first = size - F.ceil(size * percent / 100) + 1
    rows = sets.select("doc_id", "label", size.alias("size"), first.alias("first"), F.explode("shingles").alias("shingle"))
    repeated = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Shingles of one document alone come before all others.
    begins = (joined_spread(rows, repeated, ["shingle"], "doc_id").groupBy("doc_id", "label", "size", "first")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
              .withColumn("left", F.col("first") - F.col("size") + F.size("common")).where("left > 0")
              .select("doc_id", "label", F.explode(F.slice("common", F.lit(1), F.col("left").cast("int"))["shingle"])
                      .alias("shingle")))
    begins = stored(begins, "text-first-shingles")
    crossing = (begins.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                .where("low < high").select("shingle"))
    return joined_spread(begins, crossing, ["shingle"], "doc_id").select("doc_id").distinct()


def linked_labels(percent: int):
    """Compare all askers of each meeting with its other documents; link the labels of those alike."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([(c, "ascending") for c in ("first", "ask_part", "part")])
        place = np.stack([table.column(c).to_numpy() for c in ("first", "ask_part", "part")])
        label, asks = table.column("label").to_numpy(), table.column("asks").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0).any(axis=0), [True]]))
        links = set()
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            column = table.column("shingles").slice(a, b - a).combine_chunks()
            sets = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])
            sizes, asking, labels = np.array([len(s) for s in sets]), asks[a:b], label[a:b]
            _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owner, several = np.repeat(np.arange(len(sets)), sizes), times > 1
            owner, at = owner[several[at]], (np.cumsum(several) - 1)[at[several[at]]]
            order = np.argsort(at, kind="stable")
            owner, at = owner[order], at[order]
            common = np.zeros((asking.sum(), (~asking).sum()), np.float32)
            for start in range(0, int(several.sum()), STRETCH):
                low, high = np.searchsorted(at, [start, start + STRETCH])
                has = np.zeros((len(sets), STRETCH), np.float32)
                has[owner[low:high], at[low:high] - start] = 1
                common += has[asking] @ has[~asking].T
            alike = 100 * common >= percent * (sizes[asking][:, None] + sizes[~asking] - common)
            i, j = np.nonzero(alike & (labels[asking][:, None] != labels[~asking]))
            links.update(zip(labels[asking][i].tolist(), labels[~asking][j].tolist()))
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["query", "doc_id"])
    return run


def links_between(postings: DataFrame, joined: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between components (``query``, ``doc_id``) whose documents share a key.

    Only documents whose shingles allow such a link take part. Keys of one family of
    texts hold nearly the same documents, so all keys with one first document, at most
    BANDS, are compared together. There, the documents outside the most frequent
    component ask all others.
    """
    labelled = stored(postings.join(joined, "doc_id", "left")
                      .select("key", "doc_id", F.coalesce("component", "doc_id").alias("label")), "text-labels")
    # Of two documents, one has been compared with the other already.
    mixed = (labelled.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"),
                                         F.max("label").alias("high"))
             .where("n > 2 and low < high").select("key"))
    members = stored(joined_spread(labelled, mixed, ["key"], "doc_id"), "text-mixed")
    sets = stored(members.select("doc_id", "label").distinct().join(texts, "doc_id")
                  .mapInArrow(with_shingles, "doc_id long, label long, shingles array<long>"), "text-shingles")
    members = stored(members.join(linkable(sets, percent), "doc_id"), "text-linkable")
    firsts = members.groupBy("key").agg(F.min("doc_id").alias("first"))
    members = stored(joined_spread(members, firsts, ["key"], "doc_id").select("first", "doc_id", "label").distinct(),
                     "text-families")
    parts = (members.groupBy("first", "label").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("first").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"))
             .where("n > main.n")
             .select("first", F.col("main.label").alias("main"), F.ceil(F.col("n") / BLOCK).alias("parts"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("ask_parts")))
    dealt = joined_spread(members, parts, ["first"], "doc_id")

    def sent(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        place = {own: F.pmod(F.xxhash64("doc_id"), f"{own}s"),
                 other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))}
        return rows.select("first", "doc_id", "label", F.lit(asks).alias("asks"),
                           *[place[c].alias(c) for c in ("ask_part", "part")])

    meetings = stored(sent(dealt.where("label != main"), True, "ask_part", "part")
                      .union(sent(dealt, False, "part", "ask_part")), "text-meetings")
    n = max(8, math.ceil(meetings.count() / MEMBERS_PER_TASK))
    return stored(meetings.join(sets.select("doc_id", "shingles"), "doc_id")
                  .withColumn("task", F.pmod(F.xxhash64("first", "ask_part", "part"), F.lit(n)))
                  .groupBy("task").applyInArrow(linked_labels(percent), "query long, doc_id long"), "text-more-links")


def component_of(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of all documents that have a link."""
    both = links.select("doc_id", "query").union(links.select(F.col("query").alias("doc_id"), "query"))
    return component_labels(both, "doc_id", "query")


def similar_texts(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose texts are linked, directly or through others.

    Two documents link when ``percent`` of their joint distinct shingles of five
    words are common to both. Words are separated by white space, and A-Z count
    as a-z. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to. Texts that are null or have no words have no shingles
    and stay alone. Rows that repeat an id repeat its result; ids must not be
    null. Other columns are not read.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"),
                                                          text_of(docs["text"]).alias("text"))
    sets = stored(texts.mapInArrow(sketched, SKETCH), "text-sketches")
    filled = sets.where("n_shingles > 0")
    same = ["n_shingles", "mark"]
    firsts = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")),
                    "text-firsts")
    postings = firsts.select(F.col("first_id").alias("doc_id"), F.explode("keys").alias("key"))
    orders = [F.min(F.struct(F.xxhash64(F.lit(o), "doc_id") if o else F.col("doc_id"), F.col("doc_id").alias("id")))
              ["id"].alias(f"q{o}") for o in range(ORDERS)]
    # Most keys have one document. They go before anything else is gathered.
    repeated = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    postings = stored(joined_spread(postings, repeated, ["key"], "doc_id"), "text-postings")
    asked = postings.groupBy("key").agg(*orders)
    pairs = stored(joined_spread(postings, asked, ["key"], "doc_id")
                   .select("doc_id", F.explode(F.array(*[f"q{o}" for o in range(ORDERS)])).alias("query"))
                   .where("doc_id != query").distinct(), "text-candidates")
    involved = pairs.select("doc_id").union(pairs.select("query")).distinct()
    texts = stored(texts.join(involved.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                   "text-involved")

    # One comparison each joins most groups; only pairs that are still apart need another.
    links = verified(pairs.groupBy("doc_id").agg(F.min("query").alias("query")), texts, percent)
    joined = component_of(links)
    label = F.coalesce("component", "doc_id")
    apart = (pairs.join(joined, "doc_id", "left").select("doc_id", "query", label.alias("own"))
             .join(joined.select(F.col("doc_id").alias("query"), F.col("component").alias("other")), "query", "left")
             .where(F.col("own") != F.coalesce("other", "query")).select("doc_id", "query"))
    links = links.union(verified(apart, texts, percent).select("query", "doc_id"))
    joined = component_of(links)
    more = links_between(postings, joined, texts, percent)
    if not more.isEmpty():
        joined = component_of(links.union(more))
    found = (firsts.join(joined, F.col("first_id") == F.col("doc_id"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    return (joined_spread(filled.select("doc_id", *same), found, same, "doc_id")
            .select("doc_id", "n_shingles", "component_id")
            .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id"))))


def without_similar(docs: DataFrame) -> DataFrame:
    """Keep the first document of every group of similar texts, with all its columns."""
    later = similar_texts(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to."""
    return similar_texts(read_table(spark, folder, "documents"))
