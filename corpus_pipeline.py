"""The whole preparation of a text corpus, from raw documents to tokens.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the source tables. ``run`` writes every
step's result to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closeout_engine.llm import exact_copies, mixture, pair_merging, quality, similar_texts
from closeout_engine.llm.common import read_table, stored


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poorly written than not."""
    return quality.accepted(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return similar_texts.without_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their wanted shares."""
    return mixture.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``, and replace the text by what the tokens decode to."""
    return pair_merging.encode_and_decode(docs, decoded_col="text")


STAGES = [
    ("quality", select_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
