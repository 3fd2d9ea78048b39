"""A keyed table of feed lines that always holds each file's latest delivery.

The table is Parquet partitioned by ``business_date`` and keyed by
``(feed_file, line_no)``. A merge compares each file's newest delivery in
the batch with the one already stored:

* newer: the file's stored lines are replaced by the batch's lines, so lines
  the new delivery lacks disappear, whatever business dates they had;
* equal: the batch's lines are added (a delivery may arrive in pieces), and
  lines already stored stay as they are;
* older: nothing changes.

Merging the same rows again changes nothing. Beside its lines, the table records
which deliveries were merged and their business dates. A merge reads and rewrites
only the dates that its files have or had lines on, and becomes visible in one
step (see ``versioned_folders``). Lines the consolidation drops are kept with a
``reason``, so the quarantine is read from the same table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout_engine.operators import feed as feed_ops
from closeout_engine.plans import consolidate
from closeout_engine.sinks.versioned_folders import VersionedFolders

PARTITION = "business_date"

STORED_COLUMNS = (
    ["feed_file", "line_no", "received_at", "reason", "raw_qty"]
    + list(consolidate.RESULT_COLUMNS)
)

# The side table of merged deliveries. Every so many versions it is written whole,
# in between only with what a merge adds.
DELIVERIES = "deliveries"
DELIVERIES_SCHEMA = "feed_file string, received_at timestamp, business_date date"
WHOLE_EVERY = 20


def process_lines(lines: DataFrame, lookup: DataFrame,
                  options: consolidate.ConsolidateOptions | None = None) -> DataFrame:
    """Clean and enrich raw feed lines, keeping dropped lines with the reason
    they were dropped (one pass: the reason is a column, not a join). Lines that
    have a ``reason`` column already are not judged again."""
    options = options or consolidate.ConsolidateOptions()
    tagged = lines if "reason" in lines.columns else lines.withColumn("reason", feed_ops.drop_reason())
    kept = consolidate.finish_records(
        feed_ops.feed_records(tagged.where(F.col("reason").isNull())), lookup, options).select(
        "feed_file", "line_no", "received_at", "business_date",
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("raw_qty"),
        *consolidate.RESULT_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "received_at", "business_date", "reason",
        F.col("closeout_qty").alias("raw_qty"), feed_ops.source_file_of("feed_file").alias("source_file"))
    return kept.unionByName(quarantined, allowMissingColumns=True).select(*STORED_COLUMNS, PARTITION)


def dates_of(rows: DataFrame) -> list:
    """The business dates of some rows. There are no more of them than days, and as
    plain values they let Spark skip all other dates' folders."""
    return [r[0] for r in rows.select(PARTITION).distinct().collect()]


class DeliveryTable:
    """Feed lines of each file's latest merged delivery, with cleaned values."""

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame,
                 options: consolidate.ConsolidateOptions | None = None):
        self.spark = spark
        self.folders = VersionedFolders(spark, path, PARTITION)
        self.lookup = lookup
        self.options = options or consolidate.ConsolidateOptions()

    def read(self, dates: list | None = None) -> DataFrame | None:
        """All stored lines, or those of some business dates; None if there are none."""
        return self.folders.read(self.schema, dates)

    def current(self) -> DataFrame:
        """Kept lines in result layout (the consolidated feed)."""
        df = self.read()
        cols = ["feed_file", "line_no", "received_at"] + list(consolidate.RESULT_COLUMNS)
        if df is None:
            return self.spark.createDataFrame([], self.schema).select(*cols)
        return df.where(F.col("reason").isNull()).select(*cols)

    def quarantine(self) -> DataFrame:
        df = self.read()
        if df is None:
            return self.spark.createDataFrame([], self.schema).select("feed_file", "line_no", "reason", "raw_qty")
        return df.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason", "raw_qty")

    @cached_property
    def schema(self) -> T.StructType:
        return process_lines(self.spark.createDataFrame([], self._raw_schema()), self.lookup, self.options).schema

    @staticmethod
    def _raw_schema() -> str:
        return ("feed_file string, line_no bigint, business_date date, received_at timestamp, "
                "client_no string, com_type string, exch_cd string, com_cd string, contract_date string, "
                "counter_party string, traded_strike_price string, call_put string, closeout_qty string")

    def deliveries(self) -> DataFrame:
        """Every merged delivery with each business date it has or had lines on."""
        newest = self.folders.newest()
        paths = [self.folders.side_path(DELIVERIES, v)
                 for v in range(max(1, newest - newest % WHOLE_EVERY), newest + 1)]
        reader = self.spark.read.schema(DELIVERIES_SCHEMA)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], DELIVERIES_SCHEMA)

    def merge(self, batch: DataFrame) -> list:
        """Merge raw feed rows (any deliveries, any order) into the table.

        Returns the business dates that the batch's files have or ever had lines on.
        Only those can have changed.
        """
        # One row per delivery and date. All decisions are made on these and on keys;
        # only lines that change the table are moved as a whole.
        arrived = batch.select("feed_file", "received_at", PARTITION).distinct().persist()
        newest = arrived.groupBy("feed_file").agg(F.max("received_at").alias("received_at"))
        merged = self.deliveries().join(F.broadcast(newest.select("feed_file")), "feed_file", "left_semi")
        dates = dates_of(arrived.join(F.broadcast(newest), ["feed_file", "received_at"], "left_semi").select(PARTITION)
                         .unionByName(merged.select(PARTITION)))
        stored_latest = merged.groupBy("feed_file").agg(F.max("received_at").alias("stored_received"))
        mode = (F.when(F.col("stored_received").isNull() | (F.col("received_at") > F.col("stored_received")),
                       F.lit("replace"))
                .when(F.col("received_at") == F.col("stored_received"), F.lit("extend")))
        decision = (newest.join(stored_latest, "feed_file", "left")
                    .select("feed_file", "received_at", mode.alias("mode")).where(F.col("mode").isNotNull()))
        in_dates = self.read(dates)
        if in_dates is not None:
            decision = self._without_replays(batch, decision, in_dates)
        decision = decision.persist()
        incoming = feed_ops.distinct_lines(batch.join(F.broadcast(decision), ["feed_file", "received_at"]))
        if in_dates is not None and not decision.where("mode = 'extend'").isEmpty():
            # Lines of the stored delivery are there already.
            incoming = incoming.join(in_dates.select(*feed_ops.LINE_KEY), feed_ops.LINE_KEY, "left_anti")
        # Kept and dropped lines are read apart, so each line is judged before it is stored.
        incoming = incoming.withColumn("reason", feed_ops.drop_reason()).persist(StorageLevel.MEMORY_AND_DISK)
        if not incoming.isEmpty():
            content = process_lines(incoming.drop("mode"), self.lookup, self.options)
            if in_dates is not None:
                replaced = decision.where(F.col("mode") == "replace").select("feed_file")
                kept = in_dates.join(F.broadcast(replaced), "feed_file", "left_anti").select(*STORED_COLUMNS, PARTITION)
                content = kept.unionByName(content)
            added = incoming.select("feed_file", "received_at", PARTITION)
            if (self.folders.newest() + 1) % WHOLE_EVERY == 0:
                added = added.unionByName(self.deliveries())
            self.folders.replace(content, dates, {DELIVERIES: added.distinct()})
        for frame in (incoming, decision, arrived):
            frame.unpersist()
        return dates

    @staticmethod
    def _without_replays(batch: DataFrame, decision: DataFrame, stored: DataFrame) -> DataFrame:
        """Leave out deliveries that bring no line beyond those stored, comparing keys only."""
        again = F.broadcast(decision.where("mode = 'extend'").select("feed_file", "received_at"))
        known = stored.select(*feed_ops.LINE_KEY).join(again, ["feed_file", "received_at"], "left_semi")
        lacking = (batch.select(*feed_ops.LINE_KEY).join(again, ["feed_file", "received_at"], "left_semi")
                   .join(known, feed_ops.LINE_KEY, "left_anti").select("feed_file").distinct()
                   .withColumn("lacking", F.lit(True)))
        return (decision.join(lacking, "feed_file", "left").where("mode = 'replace' or lacking").drop("lacking"))
