"""Ranked full-text search of a set of queries over a length-stratified index.

A document's score for a query adds up, over the query's terms, the term's weight
(higher for rarer terms) times its impact, which grows with how often the document
has the term and falls with the document's length. Length enters only through a
whole number, the normaliser.

The index groups documents with equal normalisers into strata. Within a stratum,
a term's documents are listed by how often they have it, so an impact is worked
out once per list and not once per document. A stratum can't give a query more
than the best impacts of its terms there. Every query visits the strata with the
highest such bounds first, and then only those that can still change its result.
Hot strata are split over tasks; each task keeps its own best documents, and the
best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, slices, stored, text_of
from closeout_engine.llm.hashed_words import word_hashes

# A term is a run of ASCII letters and digits and of characters outside ASCII.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SLICE_BYTES = 4 << 20
# Pairs of query and term that are searched for at once.
QUERY_TERMS = 200_000
# Documents that are searched first, so that all tasks begin with useful bounds.
FIRST_SEARCHED = 20_000
FOUND = "query_id long, doc_id long, score long"


class Queries(NamedTuple):
    """Distinct terms, and for each query the numbers and weights of its own."""

    ids: list[int | None]
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def term_table(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct terms of every text, as hashes: ``id`` and ``term``."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, starts = word_hashes(part.column("text"), IN_TERM)
            owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), pa.array(hashes.view(np.int64))],
                                             ["id", "term"])

    return (texts.select(texts[id_col].cast("long").alias("id"), text_of(texts[text_col]).alias("text"))
            .mapInArrow(terms, "id long, term long").distinct())


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms ``n`` and how often (``tf``) it has which
    terms of the sorted ``vocabulary`` (``terms``, as positions there)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, starts = word_hashes(part.column("text"), IN_TERM)
            owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
            known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            cells, tf = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
            row, term = np.divmod(cells, max(1, len(vocabulary)))
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(starts)),
                 *[pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (term, tf)]],
                ["doc_id", "n", "terms", "tf"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs["text"]).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


class Strata:
    """Postings of a batch of documents, in lists of equal term, stratum and frequency."""

    def __init__(self, part: pa.RecordBatch, n_terms: int):
        self.doc_ids = part.column("doc_id").to_numpy()
        normaliser, stratum_of = np.unique(part.column("m").to_numpy(), return_inverse=True)
        terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
        doc = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
        order = np.lexsort((counts, stratum_of[doc], terms))
        terms, counts, self.docs = terms[order], counts[order], doc[order]
        strata = stratum_of[self.docs]
        changes = (np.diff(terms) != 0) | (np.diff(strata) != 0)
        self.starts = np.concatenate([[0], 1 + np.flatnonzero(changes | (np.diff(counts) != 0))])
        self.sizes = np.diff(np.append(self.starts, len(terms)))
        self.stratum = strata[self.starts]
        tf = counts[self.starts]
        self.impact = (1_000_000_000 * tf) // (1_000 * tf + 8 * normaliser[self.stratum])
        # The last list of a term in a stratum has its highest frequency, so its best impact.
        last = np.append((np.diff(terms[self.starts]) != 0) | (np.diff(self.stratum) != 0), True)
        self.is_best = last
        self.lists_of = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))
        self.members = np.bincount(stratum_of, minlength=len(normaliser))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Improve a query's best documents by those of these strata."""
        first, n = self.lists_of[terms], self.lists_of[terms + 1] - self.lists_of[terms]
        lists = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        gain = np.repeat(weights, n) * self.impact[lists]
        stratum, best = self.stratum[lists], self.is_best[lists]
        # Sums of whole numbers below 2**53 are exact in doubles.
        bound = np.bincount(stratum[best], gain[best], len(self.members)).astype(np.int64)
        order = np.argsort(-bound, kind="stable")
        soon = order[:1 + np.searchsorted(np.cumsum(self.members[order]), k)]
        waiting = bound > 0
        for visited in (soon, order):
            chosen = np.zeros(len(bound), bool)
            chosen[visited] = True
            chosen &= waiting & (bound >= (scores[k - 1] if len(scores) >= k else 1))
            waiting &= ~chosen
            use = chosen[stratum]
            if use.any():
                found, score = self.scored(lists[use], gain[use])
                ids, scores = best_of(np.concatenate([ids, found]), np.concatenate([scores, score]), k)
        return ids, scores

    def scored(self, lists: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[lists]
        at = np.repeat(self.starts[lists] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.bincount(self.docs[at], np.repeat(gain, sizes), len(self.doc_ids)).astype(np.int64)
        hit = np.flatnonzero(total)
        return self.doc_ids[hit], total[hit]


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def best_documents(index: DataFrame, queries: Queries, n_terms: int, k: int, least: dict[int, int]) -> DataFrame:
    """The ``k`` best documents of the index for every query, as ``FOUND``.

    ``least`` gives scores that ``k`` documents are known to reach, by the query's number.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        # Known scores stand for documents that the index has; they are left out at the end.
        best = [(np.full(k, np.iinfo(np.int64).max), np.full(k, least[q])) if q in least else nothing
                for q in range(len(queries.ids))]
        for part in batches:
            if not part.num_rows:
                continue
            strata = Strata(part, n_terms)
            best = [strata.search(terms, weights, k, *found)
                    for terms, weights, found in zip(queries.terms, queries.weights, best)]
        asked = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([nothing[0], *column]) for column in zip(*best)) if best else nothing
        real = ids < np.iinfo(np.int64).max
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids, pa.int64()).take(pa.array(asked[real])), pa.array(ids[real]), pa.array(scores[real])],
            ["query_id", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return (index.mapInArrow(search, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search for one block of queries, given as distinct pairs of ``id`` and ``term``."""
    pairs = asked.toArrow()
    hashes = pairs.column("term").to_numpy().view(np.uint64)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    size = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    # No more rows than the block has terms.
    weight = F.floor(1000 * F.log((2 * F.lit(size.docs) + 2) / (2 * F.count(F.lit(1)) + 1))).cast("long")
    weights = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(weight.alias("weight")).collect():
        weights[row.term] = row.weight

    query_ids = pairs.column("id").to_pylist()
    own: dict[int | None, list[int]] = {}
    for query_id, number in zip(query_ids, term.tolist()):
        own.setdefault(query_id, []).append(number)
    terms = [np.sort(np.array(numbers)) for numbers in own.values()]
    queries = Queries(list(own), terms, [weights[numbers] for numbers in terms])

    normaliser = F.lit(10) + F.expr(f"(90L * n * {size.docs}L) div {max(1, size.words)}L")
    index = (vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
             .select("doc_id", normaliser.cast("long").alias("m"), "terms", "tf"))
    share = FIRST_SEARCHED / max(1, size.docs)
    least = {}
    if share < 0.5:
        sample = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        number = {query_id: q for q, query_id in enumerate(queries.ids)}
        first = best_documents(sample, queries, len(vocabulary), k, {}).where(F.col("rank") == k)
        least = {number[r.query_id]: r.score for r in first.collect()}
    # A stratum's documents lie together, and those of a very large one in several tasks.
    dealt = index.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    return best_documents(dealt, queries, len(vocabulary), k, least)


def ranked_search(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", query_text: str = "text",
                  k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query, among all rows of ``docs``.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores
    above 0 count, and equal ones go to the smaller ``doc_id``. Terms ignore the
    case of A to Z; null and empty texts have none. A term counts once per query;
    rows of ``queries`` with the same id, or without one, make one query. Rows of
    ``docs`` that repeat an id are documents of their own; those without an id
    count for the statistics but are never found. Other columns are not read.

    Terms are compared by 64-bit hashes. Queries are searched in blocks, so what
    is sent to every task has a fixed size; each block reads the documents once.
    """
    asked = stored(term_table(queries, query_id, query_text), "query-terms")
    blocks = max(1, math.ceil(asked.count() / QUERY_TERMS))
    found = [search_block(docs, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), k)
             for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are most like every benchmark item, to find leaked test passages."""
    found = ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
