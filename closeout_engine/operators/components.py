"""Connected components of items linked through shared keys.

Items and keys form a bipartite graph; every item starts labelled with its
own id. Each round spreads labels item -> key -> item as minima and then lets
every item take over the label that its own label has reached, which halves
long chains. Each step is an aggregation or a join on ids; no pair of items
sharing a key is ever materialised, so a key shared by very many items costs
one partial minimum per task, and joins on keys and labels spread frequent ones
over several tasks. Labels are checkpointed to the shared checkpoint folder every
round, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.operators.skew import joined_spread
from closeout_engine.session import checkpoint_root


def component_labels(links: DataFrame, item: str, key: str) -> DataFrame:
    """Label each item with the smallest item id in its component.

    ``links`` has one row per (item, key) membership; ``key`` may be any
    comparable column, such as a struct. Rounds go on until no label moves.
    Returns ``item`` and ``component``.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = links.select(F.col(item).alias("item"), F.col(key).alias("key")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("item").distinct().select("item", F.col("item").alias("label")).checkpoint()
    moved = True
    while moved:
        key_label = edges.join(labels, "item").groupBy("key").agg(F.min("label").alias("key_label"))
        reached = joined_spread(edges, key_label, ["key"], "item").groupBy("item").agg(F.min("key_label").alias("reached"))
        spread = (labels.join(reached, "item")
                  .select("item", F.col("label").alias("before"), F.least("label", "reached").alias("label"))
                  .checkpoint())
        further = spread.select(F.col("item").alias("label"), F.col("label").alias("further"))
        updated = (joined_spread(spread, further, ["label"], "item")
                   .select("item", F.least("label", "further").alias("label"),
                           (F.least("label", "further") < F.col("before")).alias("moved"))
                   .checkpoint())
        moved = not updated.where("moved").isEmpty()
        labels = updated.select("item", "label")
    return labels.select(F.col("item").alias(item), F.col("label").alias("component"))


def connected_components(links: DataFrame, item: str, key: str) -> DataFrame:
    """``component_labels`` with the number of items in each component (``component_size``)."""
    labels = component_labels(links, item, key)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return joined_spread(labels, sizes, ["component"], item).select(item, "component", "component_size")


def spec_alias_groups(clean_spec: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group specification lines linked through shared alias keys.

    ``group_id`` is the smallest line number in the group; a line sharing no
    key with another is a group of one.
    """
    links = aliases.select("spec_row", F.struct("alias_exchange", "alias_code").alias("alias_key"))
    groups = connected_components(links, "spec_row", "alias_key")
    return (clean_spec.select("spec_row").join(groups, "spec_row", "left")
            .select("spec_row",
                    F.coalesce("component", "spec_row").cast("long").alias("group_id"),
                    F.coalesce("component_size", F.lit(1)).cast("long").alias("group_size")))
