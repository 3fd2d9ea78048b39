"""Feed files that are delivered again, also with other business dates.

All feed lines here are made up for the test.
"""

import datetime as dt

import pytest

from closeout_engine.operators.feed import current_feed_lines
from closeout_engine.plans.consolidate import consolidate_standard_feed
from closeout_engine.sinks import delivery_table
from closeout_engine.sinks.delivery_table import DeliveryTable

FIRST, SECOND = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def line(file, number, date, day, quantity):
    return (file, number, date, dt.datetime(2026, 1, day, 9), "C1", "F", "CME", "ES", "M2026", "B", None, None, quantity)


# The later delivery of f1 lacks line 2 and has another business date.
EARLIER = [line("f1", 1, FIRST, 2, "5"), line("f1", 2, FIRST, 2, "7"), line("f2", 1, FIRST, 2, "1")]
LATER = [line("f1", 1, SECOND, 3, "6")]
LATEST = [line("f1", 1, FIRST, 4, "x"), line("f1", 3, FIRST, 4, "2")]


@pytest.fixture(scope="module")
def lookup(spark):
    from closeout_engine.operators import products
    columns = ", ".join(f"{c} string" for c in products.SPEC_COLUMNS)
    return products.product_lookup(spark.createDataFrame([], f"spec_row long, {columns}"))


def frame(spark, rows):
    return spark.createDataFrame(rows, DeliveryTable._raw_schema())


def lines(table):
    return sorted((r.feed_file, r.line_no, r.received_at.day, r.closeout_qty) for r in table.current().collect())


@pytest.mark.parametrize("order", [[EARLIER, LATER, LATEST], [LATER, LATEST, EARLIER]])
def test_any_merge_order_leaves_the_latest_delivery(spark, lookup, tmp_path, monkeypatch, order):
    monkeypatch.setattr(delivery_table, "WHOLE_EVERY", 2)
    table = DeliveryTable(spark, str(tmp_path / "table"), lookup)
    for batch in order:
        assert set(table.merge(frame(spark, batch))) >= {r[2] for r in batch}
    expected = [("f1", 3, 4, 2.0), ("f2", 1, 2, 1.0)]
    assert lines(table) == expected
    assert [(r.line_no, r.raw_qty) for r in table.quarantine().collect()] == [(1, "x")]
    version = table.folders.newest()
    table.merge(frame(spark, [*EARLIER, *LATER, *LATEST]))
    assert lines(table) == expected and table.folders.newest() == version


def test_delivery_in_pieces(spark, lookup, tmp_path):
    table = DeliveryTable(spark, str(tmp_path / "table"), lookup)
    for row in EARLIER:
        table.merge(frame(spark, [row]))
    assert lines(table) == [("f1", 1, 2, 5.0), ("f1", 2, 2, 7.0), ("f2", 1, 2, 1.0)]


def test_replay_moves_no_whole_lines(spark, lookup, tmp_path, monkeypatch):
    table = DeliveryTable(spark, str(tmp_path / "table"), lookup)
    moved = []

    def distinct_lines(rows):
        moved.append(rows.count())
        return rows.distinct()

    monkeypatch.setattr(delivery_table.feed_ops, "distinct_lines", distinct_lines)
    for batch in (EARLIER[1:], EARLIER + LATER, EARLIER + LATER, EARLIER):
        table.merge(frame(spark, batch))
    assert moved == [2, 1, 0, 0]
    assert lines(table) == [("f1", 1, 3, 6.0), ("f2", 1, 2, 1.0)]


def test_latest_deliveries_are_found_without_moving_lines(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = current_feed_lines(frame(spark, EARLIER + LATER))
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and current.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
