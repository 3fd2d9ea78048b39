"""Small cases that once gave wrong results."""

import datetime as dt
from xml.etree import ElementTree

import pytest

from closeout_engine.operators.components import connected_components
from closeout_engine.operators.products import unreachable_spec_keys
from closeout_engine.operators.tables import resolve_column_aliases
from closeout_engine.plans import reports
from closeout_engine.sinks import merged_csv
from closeout_engine.sinks.delivery_table import DeliveryTable
from closeout_engine.sources.decoders import _text_of
from closeout_engine.sources.statements import BATCH_PATH_PATTERN


def test_long_chain_is_one_group(spark):
    links = [(i, k) for i in range(300) for k in (i, i + 1)]
    rows = connected_components(spark.createDataFrame(links, "item long, key long"), "item", "key").collect()
    assert {(r.component, r.component_size) for r in rows} == {(0, 300)} and len(rows) == 300


def test_misspelt_quantity_beside_a_blank_header_cell(spark):
    rows = [(1, 0, ["com_cd", None, "closedout_qty"]), (2, 0, [None, "closedout_qty", "closeout_qty"]), (3, 0, [None])]
    body = spark.createDataFrame(rows, "file_id long, table_idx int, header array<string>")
    found = {r.file_id: (r.header, r.renamed) for r in resolve_column_aliases(body).collect()}
    assert found == {1: (["com_cd", None, "closeout_qty"], True), 2: (rows[1][2], False), 3: ([None], False)}


def test_only_lower_case_keys_are_unreachable(spark):
    keys = spark.createDataFrame([("SIMEX", "CL", "a", "b", 1), ("cme", "CL", "a", "b", 2)],
                                 "alias_exchange string, alias_code string, cq_code string, product_name string, "
                                 "winning_spec_row long")
    assert [r.alias_exchange for r in unreachable_spec_keys(keys).collect()] == ["cme"]


def test_strikes_and_account_spellings(spark):
    rows = [("f", 0, i, "O", "X", "A.1", "2026", s, "C", c, 1.0) for i, (s, c) in enumerate(
        [("nan", "A1"), ("5d", "A 1"), ("Infinity", "a　1"), ("5.5", "B")])]
    result = spark.createDataFrame(rows, "source_path string, table_idx int, row_idx long, com_type string, "
                                   "exch_cd string, com_cd string, contract_date string, traded_strike_price string, "
                                   "call_put string, client_no string, closeout_qty double")
    assert {r.row_idx for r in reports.option_strike_checks(result).collect()} == {0, 1, 2}
    assert [(r.client_key, r.variants) for r in reports.client_spelling_variants(result).collect()] == [("A1", 3)]


def test_dated_subfolder_is_no_batch(spark):
    paths = ["/landing/d/20260101/x.csv", "/landing/d/20260101/20260102/x.csv", "/landing/d/20260101/archive/x.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert [r.path for r in df.where(df["path"].rlike(BATCH_PATH_PATTERN)).collect()] == paths[:1]


def test_reading_aids_are_no_text():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    cell = ElementTree.fromstring(f'<si xmlns="{main}"><t>市場</t><rPh sb="0" eb="2"><t>シジョウ</t></rPh></si>')
    assert _text_of(cell) == "市場"


def test_best_alias_is_suggested_for_an_unmatched_code(spark):
    result = spark.createDataFrame([("CME", "CLX", None, "a"), ("CME", "CLX", None, "b"), ("CME", "GC", "GC1", "a"),
                                    ("ICE", "ZZ", None, "a")],
                                   "exch_cd string, com_cd string, after_map_com_cd string, client_no string")
    lookup = spark.createDataFrame([("CME", "CL", "CL1", "Crude"), ("CME", "GC", "GC1", "Gold"), ("LME", "ZZ", "Z", "Z")],
                                   "alias_exchange string, alias_code string, cq_code string, product_name string")
    found = reports.suggest_spec_matches(result, lookup).collect()
    assert [(r.exch_cd, r.com_cd, r.records, r.suggested_cq_code, r.via_alias_code) for r in found] == [
        ("CME", "CLX", 2, "CL1", "CL")]


def test_shared_clients_of_many_codes_are_counted_once(spark):
    codes = [f"QQ{i}" for i in range(60)]
    rows = [("CME", code, None, client) for code in codes for client in ("a", "a", "b", None)]
    rows += [("CME", "GC", "GC1", "a")] * 3 + [("CME", "GCZ", "GC1", "a"), ("ICE", "GC", "GC1", "b")]
    result = spark.createDataFrame(rows, "exch_cd string, com_cd string, after_map_com_cd string, client_no string")
    lookup = spark.createDataFrame([("CME", "GC", "GC1", "Gold")],
                                   "alias_exchange string, alias_code string, cq_code string, product_name string")
    found = reports.suggest_spec_matches(result, lookup).collect()
    assert sorted((r.com_cd, r.records, r.client_overlap) for r in found) == sorted((code, 4, 0.5) for code in codes)


LINE = DeliveryTable._raw_schema()


def feed_line(quantity, hour, line=1):
    return ("/feed/a.csv", line, dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, hour), "C1", "F", "CME", "CLM26",
            "M2026", "B", None, None, quantity)


def test_merged_file_keeps_the_order_of_many_partitions(spark, tmp_path):
    rows = spark.range(5000, numPartitions=7).selectExpr("4999 - id AS id")
    path = merged_csv.write_merged_csv(rows, str(tmp_path), ["id"], sort_by=["id"])
    with open(path, encoding="utf-8-sig") as lines:
        assert [line.strip() for line in lines] == ["id", *map(str, range(5000))]
