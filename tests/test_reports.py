"""Reports and table operators on a few rows whose results are worked out by hand.

All accounts, files and quantities are made up for the test.
"""

import datetime as dt

import pytest

from closeout_engine.operators import clean, tables
from closeout_engine.plans import reports

RESULT = ("source_path string, source_file string, product_name string, after_map_com_cd string, client_no string, "
          "com_type string, exch_cd string, com_cd string, contract_date string, counter_party string, "
          "traded_strike_price string, call_put string, closeout_qty double")
ONE, TWO, BAD = (f"/landing/east/20260105/{name}.csv" for name in ("one", "two", "bad"))


def record(path, client, exchange, code, product, month, quantity):
    return (path, path.rsplit("/", 1)[1], None, product, client, "F", exchange, code, month, "B", None, None, quantity)


@pytest.fixture(scope="module")
def result(spark):
    return spark.createDataFrame([
        record(ONE, "A", "CME", "ES", "ES1", "M2026", 2.0),
        record(ONE, "A", "CME", "ES", "ES1", "M2026", 3.0),
        record(ONE, None, "CME", "NQ", "NQ1", None, 1.0),
        record(ONE, "A", "ICE", "ZZ", None, "M2026", 4.0),
        record(TWO, "B", "ICE", "ZZ", None, "M2026", 4.0),
        record(TWO, "A", "CME", "ES", "ES1", "M2026", 2.0),
    ], RESULT).cache()


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_totals_per_client_and_contract(result):
    assert found(reports.client_contract_closeouts(result), "client_no", "after_map_com_cd", "contract_date",
                 "total_qty", "records") == [("A", "ES1", "M2026", 7.0, 3), (None, "NQ1", None, 1.0, 1)]


def test_products_without_specification(result):
    assert found(reports.unmatched_products(result), "exch_cd", "com_cd", "records", "total_qty", "files") == [
        ("ICE", "ZZ", 2, 8.0, 2)]


def test_subtotals_are_told_apart_from_missing_values(result):
    assert found(reports.closeout_rollup(result), "level", "exch_cd", "after_map_com_cd", "contract_date",
                 "total_qty", "records") == sorted([
        (0, None, None, None, 16.0, 6), (1, "CME", None, None, 8.0, 4), (1, "ICE", None, None, 8.0, 2),
        (2, "CME", "ES1", None, 7.0, 3), (2, "CME", "NQ1", None, 1.0, 1), (2, "ICE", None, None, 8.0, 2),
        (3, "CME", "ES1", "M2026", 7.0, 3), (3, "CME", "NQ1", None, 1.0, 1), (3, "ICE", None, "M2026", 8.0, 2)],
        key=repr)


def test_repeated_records(result):
    assert found(reports.duplicate_closeout_records(result), "client_no", "com_cd", "closeout_qty", "occurrences",
                 "files") == [("A", "ES", 2.0, 2, 2)]


def test_daily_figures_per_desk(spark, result):
    listing, failed = (spark.createDataFrame([(p,) for p in paths], "source_path string")
                       for paths in ((ONE, TWO, BAD), (BAD,)))
    assert found(reports.daily_closeouts_by_desk(listing, failed, result), "desk", "batch_date", "files", "failed",
                 "records", "total_qty") == [("east", dt.date(2026, 1, 5), 3, 1, 6, 16.0)]


def test_headers_of_unrecognised_tables(spark):
    rows = [(1, 0, ["a", None], ONE, None), (1, 0, ["a", None], ONE, None), (1, 1, ["a", None], ONE, None),
            (2, 0, ["a", None], TWO, None), (3, 0, ["b"], BAD, "L5")]
    body = spark.createDataFrame(
        rows, "file_id long, table_idx int, header array<string>, source_path string, winner string")
    assert found(reports.header_inventory(body), "header", "width", "tables", "files", "first_path") == [
        (["a", None], 2, 3, 2, ONE)]


def test_use_of_each_specified_product(spark, result):
    codes = spark.createDataFrame([("ES1",), ("ES1",), ("CL1",)], "cq_code string")
    assert found(reports.spec_coverage(codes, result), "cq_code", "records", "total_qty", "used") == [
        ("CL1", 0, 0.0, False), ("ES1", 3, 7.0, True)]


def test_second_account_column_is_appended(spark):
    both = spark.createDataFrame([("A", "1", 1), (None, "2", 2), ("B", None, 3), (None, None, 4)],
                                 "a string, b string, n int").toDF("client_no", "Client_no", "n")
    merged = clean.merge_client_columns(both)
    assert merged.columns == ["client_no", "n"]
    assert found(merged, "n", "client_no") == [(1, "A1"), (2, "2"), (3, "B"), (4, "")]


@pytest.mark.parametrize("chunk_rows", [2, 1 << 20])
def test_cells_take_the_value_above(spark, chunk_rows):
    rows = [(1, 0, 1, [None, "x"]), (1, 0, 2, ["a", None]), (1, 0, 3, [None, None]), (1, 0, 4, [None, None]),
            (1, 0, 5, ["b", None]), (1, 1, 1, [None, "y"])]
    body = spark.createDataFrame(rows, "file_id long, table_idx int, body_idx long, cells array<string>")
    assert found(tables.forward_fill(body, chunk_rows=chunk_rows), "table_idx", "body_idx", "cells") == [
        (0, 1, [None, "x"]), (0, 2, ["a", "x"]), (0, 3, ["a", "x"]), (0, 4, ["a", "x"]), (0, 5, ["b", "x"]),
        (1, 1, [None, "y"])]
