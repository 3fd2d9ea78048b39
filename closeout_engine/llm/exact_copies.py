"""Exact duplicates of documents, safe against very large groups of copies.

Texts are merged up a tree and the result is handed down the same tree:

1. every task merges the equal texts it reads (the partial aggregation);
2. the survivors of a digest are merged within each of its salted groups, so
   the copies of one text are spread over many tasks;
3. the salt groups' winners are merged into one winner per text.

Both merges group by the text itself, not only by its digest, so the full
content is compared each time. Documents then find their winner through
(digest, salt), which again spreads a large group over many tasks. Only
built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import SPACES, free_name, read_table, text_of

# Salt groups per digest. They are kept as the bits of one long, so 64 at most.
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text_of(text), SPACES, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Find, for every document, the copy of it that stays.

    Returns one row per row of ``docs``: ``id``, ``digest`` (of the normalised
    text), ``keep_id`` (smallest id with an equal text), ``group_size`` and
    ``kept``. Texts are equal when they are identical after white-space runs
    become one space; null counts as the empty text. Other columns of ``docs``
    are not read. Rows that repeat an id count as members of their group, and
    all of them are marked kept if the id is. An empty table gives no rows.

    ``digest`` only routes rows. Two texts that share a digest are still told
    apart, because the merges compare texts and the way back also uses the
    length and a second hash.
    """
    keyed = (docs.select(docs[id_col].alias("id"), normalised(docs[text_col]).alias("content"))
             .select("id", "content", digest(F.col("content")).alias("digest"),
                     F.length("content").alias("size"), F.xxhash64("content").alias("mark"),
                     F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt")))
    by_salt = (keyed.groupBy("digest", "size", "mark", "salt", "content")
               .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    winners = (by_salt.groupBy("digest", "size", "mark", "content")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"),
                    F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")))
    handed_down = (winners.where("group_size > 1")
                   .select("digest", "size", "mark", "keep_id", "group_size",
                           F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                              lambda s: F.getbit("salts", s) == 1)).alias("salt")))
    keys = ["digest", "size", "mark", "salt"]
    return (keyed.select("id", *keys).join(handed_down, keys, "left")
            .select("id", "digest",
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id"))))


def without_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of every group of exact copies, with all its columns.

    It is a row of the smallest id. Rows without an id stay if no row with an id
    has their text, one for each text.
    """
    id_hash, digest = free_name(docs, "id_hash"), free_name(docs, "text_digest")
    # The hash of a missing id is a number too, so those rows find their match.
    kept = exact_copies(docs).where("kept").select(F.xxhash64("id").alias(id_hash), F.col("digest").alias(digest))
    return (docs.withColumn(id_hash, F.xxhash64("doc_id")).withColumn(digest, F.sha2(normalised(docs["text"]), 256))
            .join(kept.distinct(), [id_hash, digest], "left_semi")
            .dropDuplicates([id_hash, digest]).select(*docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return (exact_copies(read_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                    F.col("digest").alias("text_sha256")))
