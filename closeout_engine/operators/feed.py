"""Standard-layout close-out feeds: current deliveries, records and quarantine.

A feed file may be delivered several times; the latest delivery supersedes
all earlier ones, and replayed copies of a line count once. The latest
delivery per file is found with an aggregation (combined map-side, so one
very large file costs one small partial result per task), not with a
window over the file. It has one row per file, so it is sent to all tasks
and the lines stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.functions.text import num
from closeout_engine.operators.layouts import STANDARD_FIELDS

LINE_KEY = ["feed_file", "line_no", "received_at"]


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Each feed file's latest ``received_at``."""
    return feed.groupBy("feed_file").agg(F.max("received_at").alias("received_at"))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with replayed copies counted once.

    The feed guarantees that rows equal in (feed_file, line_no, received_at)
    are equal in every column, so a plain ``distinct`` (a hash aggregation
    on the row, combined map-side) de-duplicates by that key.
    """
    return feed.distinct()


def current_feed_lines(feed: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, replayed copies counted once."""
    current = feed.join(F.broadcast(latest_deliveries(feed)), ["feed_file", "received_at"], "left_semi")
    return distinct_lines(current)


def source_file_of(path: str) -> F.Column:
    return F.substring_index(F.col(path), "/", -1)


def feed_records(current: DataFrame) -> DataFrame:
    """Feed lines as standard records with lineage: the file is the source
    path, table 0, and the line number the row."""
    return current.select(
        F.col("feed_file").alias("source_path"),
        F.lit(0).alias("table_idx"),
        F.col("line_no").alias("row_idx"),
        F.lit("feed").alias("layout"),
        *[F.col(c) for c in STANDARD_FIELDS],
        F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("string").alias("month_value_date"),
        "feed_file", "line_no", "business_date", "received_at",
        source_file_of("feed_file").alias("source_file"),
    )


def drop_reason() -> F.Column:
    """Why the consolidation drops a feed line: ``blank`` when product and
    quantity are both null, else ``bad_quantity`` when the quantity is not a
    plain finite number; null for lines it keeps."""
    blank = F.col("com_cd").isNull() & F.col("closeout_qty").isNull()
    return F.when(blank, F.lit("blank")).when(num("closeout_qty").isNull(), F.lit("bad_quantity"))


def quarantine_feed_rows(current: DataFrame) -> DataFrame:
    """Current lines the consolidation drops, with the reason."""
    reason = drop_reason()
    return (current.select("feed_file", "line_no", reason.alias("reason"),
                           F.col("closeout_qty").alias("raw_qty"), "business_date")
            .where(F.col("reason").isNotNull()))
