"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.llm.common import text_of


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents, as ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``; null labels don't count. Rows are
    taken in the order of a hash of their id, so every run takes the same ones.
    The list of ids is never longer than ``max_rows`` and is sent to all tasks.
    """
    chosen = (labels.where(F.col("label").isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), "label")
              .orderBy(F.xxhash64(F.lit(5), "labelled_id"), "labelled_id").limit(max_rows))
    texts = docs.select(docs["doc_id"].alias("labelled_id"), text_of(docs["text"]).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")
