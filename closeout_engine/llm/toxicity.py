"""Toxicity of documents by compression distance.

Two zstandard dictionaries stand for what toxic and what ordinary documents
say. A text is compressed window by window with either; a window that gets
clearly shorter with the toxic dictionary counts against its document. How
many such windows mean how likely a toxic document is measured on labelled
documents.

Words are compressed as fixed 16-byte codes, not as letters. A word that a
dictionary knows is then one long match, and words that only share letters
don't match at all. Each dictionary is made of all the words that surely set its
class apart, with the strongest last, where matches cost least. Copies of a text,
also slightly changed ones, say no more about a word than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, slices, stored, text_of
from closeout_engine.llm.hashed_words import LETTERS, scrambled, word_hashes
from closeout_engine.llm.labelled import labelled_sample
from closeout_engine.llm.similar_texts import SKETCH, sketched

WINDOW_WORDS = 8
# Bytes by which the toxic dictionary must win for a window to count.
CLEAR_GAIN = 6
# Window counts from here on are taken as one level.
TOP_LEVEL = 16
# The usual size of a zstandard dictionary, 110 KB, in words.
DICTIONARY_WORDS = 7_040
# A word belongs to a dictionary only if its class has it this many times as often,
# also if it was found in so many standard deviations fewer texts.
TIMES_MORE = 3
DEVIATIONS = 2
# Texts that share one of their least hashes in so many keys at once are copies.
KEYS_JOINED = 3
SLICE_BYTES = 1 << 20


def word_codes(hashes: np.ndarray) -> np.ndarray:
    return np.stack([hashes, scrambled(hashes + np.uint64(1))], axis=1)


def compressor(words: list[int]) -> zstandard.ZstdCompressor:
    content = word_codes(np.array(words[::-1], np.int64).view(np.uint64)).tobytes()
    # The index needs room for every byte of the dictionary, or it forgets words.
    settings = zstandard.ZstdCompressionParameters.from_level(
        1, hash_log=max(12, len(content).bit_length()), write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=known)


def telling_windows(df: DataFrame, text_col: str, name: str, ordinary: list[int], toxic: list[int]) -> DataFrame:
    """Replace the text by how many windows the toxic dictionary compresses clearly better."""
    kept = [c for c in df.columns if c not in (name, text_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, rude = compressor(ordinary), compressor(toxic)
        for part in slices(batches, text_col, SLICE_BYTES):
            hashes, texts = word_hashes(part.column(text_col), LETTERS)
            codes = memoryview(word_codes(hashes).tobytes())
            found = [sum(len(plain.compress(window)) - len(rude.compress(window)) >= CLEAR_GAIN
                         for start in range(a * 16, b * 16, WINDOW_WORDS * 16)
                         for window in [codes[start:min(start + WINDOW_WORDS * 16, b * 16)]])
                     for a, b in zip(texts.tolist(), texts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(found, pa.int64())],
                                             [*kept, name])

    schema = df.select(*kept).withColumn(name, F.lit(0).cast("long")).schema
    return df.select(*kept, text_of(df[text_col]).alias(text_col)).mapInArrow(count, schema)


def copy_groups(sample: DataFrame) -> dict[int, int]:
    """The group of near copies that each text belongs to, by the hashes of the texts."""
    texts = sample.select(F.xxhash64("text").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    rows = texts.mapInArrow(sketched, SKETCH).select("doc_id", "keys").toArrow()
    parent: dict[int, int] = {}

    def root(item: int) -> int:
        while parent.setdefault(item, item) != item:
            parent[item] = item = parent[parent[item]]
        return item

    first_of: dict[tuple, int] = {}
    for text, keys in zip(rows.column("doc_id").to_pylist(), rows.column("keys").to_pylist()):
        for at in range(0, len(keys), KEYS_JOINED):
            parent[root(text)] = root(first_of.setdefault((at, *keys[at:at + KEYS_JOINED]), text))
    return {text: root(text) for text in list(parent)}


def class_words(sample: DataFrame, n_words: int) -> tuple[list[int], list[int]]:
    """The words that set ordinary and toxic documents apart, strongest first.

    A word's strength in a class is the share of the class's texts that have it,
    times the logarithm of how much larger that share is than in the other class.
    Near copies count as one text.
    """
    group_of = copy_groups(sample)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, texts = word_hashes(part.column("text"), LETTERS)
            own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(texts, texts[1:])]
            counts = [len(w) for w in own]
            groups = [group_of.get(t, t) for t in part.column("text_hash").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("label").to_numpy(), counts), pa.int32()),
                 pa.array(np.repeat(np.array(groups, np.int64), counts), pa.int64()),
                 pa.array(np.concatenate(own), pa.int64())], ["label", "copies", "word"])

    hashed = sample.withColumn("text_hash", F.xxhash64("text"))
    groups = {label: {group_of.get(r.text_hash, r.text_hash) for r in rows} for label, rows in
              ((n, hashed.where(F.col("label") == n).select("text_hash").distinct().collect()) for n in (0, 1))}
    n_ordinary, n_toxic = (max(1, len(groups[n])) for n in (0, 1))
    with_word = (hashed.mapInArrow(words, "label int, copies long, word long").distinct().groupBy("word")
                 .agg(F.count(F.when(F.col("label") == 0, 1)).alias("ordinary"),
                      F.count(F.when(F.col("label") == 1, 1)).alias("toxic")).cache())

    def strongest(own: str, n_own: int, other: str, n_other: int) -> list[int]:
        share, elsewhere = F.col(own) / n_own, F.col(other) / n_other
        surely = (F.col(own) - DEVIATIONS * F.sqrt(own)) / n_own
        strength = share * F.log((share + 0.001) / (elsewhere + 0.001))
        rows = (with_word.where(surely >= TIMES_MORE * (F.col(other) + 1) / n_other)
                .orderBy(strength.desc(), "word").limit(n_words).collect())
        return [r.word for r in rows]

    found = (strongest("ordinary", n_ordinary, "toxic", n_toxic), strongest("toxic", n_toxic, "ordinary", n_ordinary))
    with_word.unpersist()
    return found


def level_scores(sample: DataFrame, ordinary: list[int], toxic: list[int]) -> list[float]:
    """The share of toxic documents for each number of telling windows, always rising."""
    level = F.least(F.lit(TOP_LEVEL), "windows").alias("level")
    rows = telling_windows(sample, "text", "windows", ordinary, toxic).groupBy(level, "label").count().collect()
    counts = np.zeros((TOP_LEVEL + 1, 2))
    for r in rows:
        counts[r.level, int(r.label == 1)] += r["count"]
    base = (counts[:, 1].sum() + 0.5) / (counts.sum() + 1)
    shares = (counts[:, 1] + base) / (counts.sum(axis=1) + 1)
    for level in range(1, TOP_LEVEL + 1):
        # Where examples show no rise, a further window still counts for a little.
        shares[level] = max(shares[level], shares[level - 1] + (1 - shares[level - 1]) / 100)
    return shares.tolist()


def toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000,
             n_words: int = DICTIONARY_WORDS) -> DataFrame:
    """Score every document for toxicity, from its whole text alone.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not) of the documents to
    learn from; at most ``max_rows`` of them are used. Returns ``doc_id``,
    ``windows`` (how many told against the document) and ``score`` from 0 to 1.
    Null and empty texts have no windows and get the lowest score. Without
    labels every score is the same. Repeated rows are scored alike; other
    columns of ``docs`` are not read.
    """
    sample = stored(labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")), max_rows), "labelled")
    ordinary, toxic = class_words(sample, n_words)
    scores = level_scores(sample, ordinary, toxic)
    counted = telling_windows(docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")),
                              "text", "windows", ordinary, toxic)
    return counted.select("doc_id", "windows",
                          F.element_at(F.array(*map(F.lit, scores)),
                                       F.least(F.lit(TOP_LEVEL), "windows").cast("int") + 1).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return (toxicity(read_table(spark, folder, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score",
                    F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "windows"))
