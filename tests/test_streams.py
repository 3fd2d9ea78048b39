"""Incremental, upsert and streaming jobs agree with one batch consolidation,
and survive restarts and replays."""

from pyspark.sql import functions as F

from closeout_engine.plans import jobs
from closeout_engine.plans.inputs import Inputs
from closeout_engine.operators import products
from closeout_engine.sinks.delivery_table import DeliveryTable
from compare import rows_of


def _same(a, b):
    cols = a.columns
    return rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_statement_stream_matches_batch(spark, sf001, tmp_path):
    streamed = jobs.stream_statement_files(spark, sf001, str(tmp_path / "stream"))
    assert _same(jobs.consolidate_statements(spark, sf001), streamed)


def test_delivery_merge_any_order_and_replay(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    feed = inp.closeout_feed
    table = DeliveryTable(spark, str(tmp_path / "upsert"), products.product_lookup(inp.contract_spec))
    # Newest deliveries first, then the older ones (which must change nothing), then a replay.
    latest = feed.join(feed.groupBy("feed_file").agg(F.max("received_at").alias("received_at")),
                       ["feed_file", "received_at"], "left_semi")
    table.merge(latest)
    table.merge(feed.join(latest.select("feed_file", "received_at").distinct(),
                          ["feed_file", "received_at"], "left_anti"))
    first = table.current().toPandas()
    table.merge(feed)
    again = table.current()
    expected = jobs.consolidate_standard_feed(spark, sf001)
    assert _same(expected, again.drop("received_at"))
    assert rows_of(first, first.columns) == rows_of(again.toPandas(), first.columns)


def test_feed_streams_restart_from_checkpoint(spark, sf001, tmp_path):
    root = str(tmp_path / "dedupe")
    once = jobs.stream_feed_dedupe(spark, sf001, root).count()
    twice = jobs.stream_feed_dedupe(spark, sf001, root).count()
    distinct = Inputs(spark, sf001).closeout_feed.dropDuplicates(["feed_file", "line_no", "received_at"]).count()
    assert once == twice == distinct
