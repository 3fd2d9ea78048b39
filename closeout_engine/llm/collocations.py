"""Phrases of two or three words that belong together, per language.

Frequent phrases are found by sampling and checking (Toivonen's method). A sample
proposes phrases. One pass over all texts then counts the proposed phrases and
their border, exactly: every phrase that isn't proposed itself but whose parts all
are. Where a phrase of the border turns out to be frequent, longer ones may be too,
so it joins the proposed ones and another pass counts the border that this adds.
When no border phrase is frequent any more, no frequent phrase can be missing.

What is proposed is sent to the tasks as a bit table of fixed size, by hashes. Two
phrases with the same bit only cause a needless count, never a wrong or missing
one, since counts are grouped by the phrases themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, slices, stored, text_of
from closeout_engine.llm.hashed_words import scrambled, word_hashes
from closeout_engine.operators.skew import joined_spread

LONGEST = 3
# Where phrases end, besides the end of a text.
ENDS = r"[.,;:!?\n-\r]"
SLICE_BYTES = 1 << 20
# Rows sent back at once.
ROWS_AT_ONCE = 1 << 15
SAMPLE_DOCUMENTS = 10_000
# Bits in the table of proposed phrases: 8 MB.
TABLE_BITS = 1 << 26
EVERYTHING = np.full(1, -1, np.int64)
NOTHING = np.zeros(1, np.int64)
PHRASES = "lang string, words int, phrase string, times long"


def language_hashes(languages: pa.Array) -> np.ndarray:
    """A 64-bit number for every language of the column."""
    coded = languages.dictionary_encode()
    numbers = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
               for name in coded.dictionary.to_pylist()]
    return np.array(numbers, np.uint64)[coded.indices.to_numpy()]


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scrambled(first * np.uint64(0x9E3779B97F4A7C15) + second)


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of these hashes are set in a table of 64-bit words."""
    bit = hashes & np.uint64(64 * len(table) - 1)
    return (table.view(np.uint64)[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def slice_phrases(texts: pa.Array, languages: pa.Array, proposed: np.ndarray, earlier: np.ndarray,
                  with_words: bool) -> Iterator[pa.RecordBatch]:
    """Count the phrases of some texts whose parts are all ``proposed``, but were not all ``earlier``.

    ``with_words`` also counts every single word, and all words together as the phrase ''.
    """
    lines = pc.replace_substring_regex(pc.ascii_lower(texts), ENDS, " \n ")
    lines = pc.binary_join_element_wise(pc.replace_substring(lines, "\t", " "), "\n", " ")
    lists = pc.split_pattern(lines, " ")
    coded = pc.list_flatten(lists).dictionary_encode()
    spelled, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    text = pc.list_parent_indices(lists).to_numpy()
    there = np.flatnonzero(word != pc.index(spelled, "").as_py())
    word, text = word[there], text[there]
    hashes, starts = word_hashes(spelled)
    is_word = np.diff(starts) == 1
    hash_of = np.zeros(len(spelled), np.uint64)
    hash_of[is_word] = hashes

    names = languages.dictionary_encode()
    language = names.indices.to_numpy().astype(np.int64)[text]
    # Equal words of different languages get different numbers from here on.
    distinct, word = np.unique(language * len(spelled) + word, return_inverse=True)
    language, spelling = np.divmod(distinct, len(spelled))
    word_hash = scrambled(hash_of[spelling] ^ language_hashes(names.dictionary)[language])
    inside = is_word[spelling]
    now, before = (inside & listed(table, word_hash) for table in (proposed, earlier))

    def batch(numbers: list[np.ndarray], times: np.ndarray) -> pa.RecordBatch:
        parts = [spelled.take(pa.array(spelling[n])) for n in numbers]
        phrases = pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0]
        return pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(language[numbers[0]])), pa.array(np.full(len(times), len(parts), np.int32)),
             phrases, pa.array(times.astype(np.int64))], ["lang", "words", "phrase", "times"])

    if with_words:
        times = np.bincount(word, minlength=len(distinct))
        yield batch([np.flatnonzero(inside)], times[inside])
        total = np.bincount(language[inside], times[inside], len(names.dictionary)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary, pa.array(np.zeros(len(total), np.int32)), pa.array([""] * len(total), pa.string()),
             pa.array(total)], ["lang", "words", "phrase", "times"])

    at = np.flatnonzero(now[word[:-1]] & now[word[1:]])
    pairs, pair, times = np.unique(word[at] * len(distinct) + word[at + 1], return_inverse=True, return_counts=True)
    first, second = np.divmod(pairs, len(distinct))
    counted = before[first] & before[second]
    yield batch([first[~counted], second[~counted]], times[~counted])

    pair_hash = pair_hashes(word_hash[first], word_hash[second])
    pair_now, pair_before = listed(proposed, pair_hash), counted & listed(earlier, pair_hash)
    follows = np.flatnonzero((np.diff(at) == 1) & pair_now[pair[:-1]] & pair_now[pair[1:]]
                             & ~(pair_before[pair[:-1]] & pair_before[pair[1:]]))
    triples, times = np.unique(pair[follows] * len(distinct) + word[at[follows] + 2], return_counts=True)
    pair, third = np.divmod(triples, len(distinct))
    yield batch([first[pair], second[pair], third], times)


def count_phrases(docs: DataFrame, proposed: np.ndarray, earlier: np.ndarray, with_words: bool,
                  at_least: int) -> DataFrame:
    """One pass over ``lang`` and ``text``: phrases found ``at_least`` so often, and the totals."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            for found in slice_phrases(part.column("text"), part.column("lang"), proposed, earlier, with_words):
                for start in range(0, found.num_rows, ROWS_AT_ONCE):
                    yield found.slice(start, ROWS_AT_ONCE)

    counted = (docs.mapInArrow(count, PHRASES).groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
               .where((F.col("times") >= at_least) | (F.col("words") == 0)))
    return stored(counted, "phrase-counts")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """The table of all words and pairs among ``phrases``; never larger than TABLE_BITS."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            hashes, starts = word_hashes(part.column("phrase"))
            hashes = scrambled(hashes ^ np.repeat(language_hashes(part.column("lang")), np.diff(starts)))
            two = np.diff(starts) == 2
            found = hashes[starts[:-1]]
            found[two] = pair_hashes(found[two], hashes[starts[:-1][two] + 1])
            yield pa.RecordBatch.from_arrays([pa.array((found & np.uint64(TABLE_BITS - 1)).view(np.int64))], ["bit"])

    words = (phrases.where(F.col("words").between(1, LONGEST - 1)).select("lang", "phrase").mapInArrow(bits, "bit long")
             .groupBy(F.expr("bit div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))"))
                                                            .alias("value")).toArrow())
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("value").to_numpy()
    return table


def frequent_phrases(docs: DataFrame, at_least: int = 10, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """All phrases of one to three words that a language has ``at_least`` so often.

    ``docs`` has ``lang`` and ``text``, without nulls. Returns ``lang``, ``words``,
    ``phrase`` and ``times``; a row with no words holds the number of all words of
    its language. Only the running time depends on the sample.
    """
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = docs if share == 1 else docs.sample(share, seed=3)
    likely = max(2, int(share * at_least / 2))
    proposed, earlier = bit_table(count_phrases(sample, EVERYTHING, NOTHING, True, likely)), NOTHING
    frequent = count_phrases(docs, proposed, earlier, True, at_least)
    while True:
        earlier, proposed = proposed, proposed | bit_table(frequent)
        if np.array_equal(earlier, proposed):
            return frequent
        frequent = frequent.unionByName(count_phrases(docs, proposed, earlier, False, at_least))


def whole(column: str) -> Column:
    """A count that can be multiplied without overflow, up to 10**14."""
    return F.col(column).cast("decimal(14,0)")


def collocations(docs: DataFrame, at_least: int = 10, inside_share: int = 50, top: int = 2_000,
                 sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The ``top`` phrases per language whose words occur together most regularly.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line breaks; words are
    parted by spaces and tabs. A phrase of two or three words counts if it occurs
    ``at_least`` so often (``a``). It is cut in two where its parts, found ``l`` and
    ``r`` times, explain it best: ``score`` is the lowest ``1000000 * a * a / (l * r)``,
    rounded down. Phrases that are mostly (``inside_share`` percent) part of one
    longer phrase are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. Null languages count as ``und``, null and empty
    texts have no phrases, and repeated rows count each time. Other columns are not
    read, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                        text_of(docs["text"]).alias("text"))
    frequent = frequent_phrases(texts, at_least, sample_documents)
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    parts = frequent.where("words between 1 and 2")
    for part, times in (("first", "l"), ("rest", "r")):
        facts = parts.select("lang", F.col("phrase").alias(part), F.col("times").alias(times))
        cuts = joined_spread(cuts, facts, ["lang", part], "phrase")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    scored = (cuts.withColumn("top", million * whole("a") * whole("a")).withColumn("below", whole("l") * whole("r"))
              .select("lang", "phrase", "a", F.struct(F.expr("top div below").alias("score"), "k", "l", "r").alias("cut"),
                      F.lit(None).cast("long").alias("longer")))
    inner = F.array(F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))
    within = phrases.where("words = 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    kept = (scored.unionByName(within, allowMissingColumns=True).groupBy("lang", "phrase")
            .agg(F.max("a").alias("a"), F.min("cut").alias("cut"), F.max("longer").alias("longer"))
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_share * F.col("a")))
            .select("lang", "phrase", "a", "cut.*"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task ranks a whole language.
    some = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    totals = frequent.where("words = 0").select("lang", F.col("times").alias("n"))
    return (kept.withColumn("some", some).where(F.col("some") <= top).withColumn("rank", rank)
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents whose words belong together."""
    return collocations(read_table(spark, folder, "documents"))
