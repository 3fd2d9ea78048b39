"""Mixing a corpus from its sources to target weights.

Every document gets a random but repeatable key. Keys are cut into ranges, so
each source's documents are sorted range by range in parallel, and the sum of
all sizes before a document is the sum of the earlier ranges plus the running
sum within its own range. A source's budget is cut at exactly that position.
Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout_engine.llm.common import WORD, free_name, read_table, stored, text_of

# Ranges of the random key per source, as a power of two. One source's documents
# are sorted in this many independent pieces.
RANGE_BITS = 10


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Spread ``share`` times all words over the sources by weight.

    ``sources`` has one row per source: ``source_key`` and ``source_size``. In
    the order of ``source_key`` the sources take ``weights`` in turn. No target
    exceeds ``max_epochs`` times its source's size; what is cut off there goes
    to the other sources by weight. That is the same as raising one common
    level until the budget is spent, so the level is found with running sums:
    sources fill up in the order of their room per unit of weight.

    The windows run over one row per source, not over documents.
    """
    everything = Window.orderBy("source_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy("room", "source_key")
    all_rows = Window.partitionBy(F.lit(0))
    return (sources
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("room", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(all_rows) * F.lit(float(share))
                        - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                                     F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.col("left") / F.col("open_weight")).over(all_rows))
            .select("source_key", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes from every document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (both of its source) and ``taken``,
    which counts repeats. A source first gives as many whole passes as its
    target holds; the rest comes from its documents in key order, and the
    document at the cut gives only the words that still fit. The same rows and
    seed always give the same mix.

    Null texts and texts without words have size 0 and give nothing. A null
    source is a source of its own, last in order. Documents with equal keys are
    ordered by id and size. Other columns of ``docs`` are not read.
    """
    sizes = stored(docs.select(
        docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
        F.when(docs["source"].isNull(), "1").otherwise(F.concat(F.lit("0"), docs["source"])).alias("source_key"),
        F.regexp_count(text_of(docs["text"]), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), docs["doc_id"]).alias("key"),
    ).withColumn("key_range", F.shiftrightunsigned("key", 64 - RANGE_BITS)), "mixture-sizes")

    ranges = sizes.groupBy("source_key", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_epochs)
    earlier = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets, "source_key")
              .withColumn("budget", F.round("target").cast("long"))
              .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
              .withColumn("rest", F.expr("budget - passes * source_size"))
              .select("source_key", "key_range", "range_start", "source_size", "target", "passes", "rest"))

    within = (Window.partitionBy("source_key", "key_range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("range_start") + F.coalesce("range_before", F.lit(0))
    return (sizes.withColumn("range_before", F.sum("size").over(within))
            .join(starts, ["source_key", "key_range"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", F.col("rest") - before))).cast("long").alias("taken")))


def mixed(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it.

    Texts stay whole, so the document at a source's cut is included once more
    if at least half of it still fits. A row without an id is known by its text,
    and rows that share an id or such a text are taken equally often.
    """
    times, row_id = free_name(docs, "times"), free_name(docs, "row_id")
    known_by = F.coalesce(docs["doc_id"].cast("string"), F.concat(F.lit("text "), F.sha2(text_of(docs["text"]), 256)))
    known = docs.withColumn(row_id, known_by)
    copies = (mix_sources(known.select(F.col(row_id).alias("doc_id"), "source", "text")).where("taken > 0")
              .select(F.col("doc_id").alias(row_id), F.round(F.col("taken") / F.col("size")).cast("int").alias(times))
              .where(F.col(times) > 0).dropDuplicates([row_id]))
    return (known.join(copies, row_id).withColumn(times, F.explode(F.sequence(F.lit(1), times)))
            .select(*docs.columns))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in the mix of all sources."""
    return mix_sources(read_table(spark, folder, "documents"))
