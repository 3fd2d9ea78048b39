"""Structural cases of table shaping and layout choice, on files built here.

Every statement in this module is made up for the test.
"""

from __future__ import annotations

import itertools

import pytest

from closeout_engine.plans import consolidate
from closeout_engine.sources.spec import read_contract_spec_csv
from closeout_engine.sources.statements import read_landing_folder
from golden import STATEMENTS, write_landing, write_spec
from workbooks import make_xlsx

_counter = itertools.count()

CHECK_HEAD = "Report,,,,,,\n序号,市场,商品,年,月,备注,平仓量\n"


@pytest.fixture(scope="module")
def spec(spark, tmp_path_factory):
    return read_contract_spec_csv(spark, str(write_spec(tmp_path_factory.mktemp("spec"))))


@pytest.fixture()
def consolidate_files(spark, spec, tmp_path):
    def run(statements, batch="desk01/20260417"):
        root = tmp_path / f"case{next(_counter)}"
        landing = write_landing(root, statements, batch)
        return consolidate.StatementRun(read_landing_folder(spark, str(landing)), None, spec)
    return run


def _outcome(run):
    return {r.source_path.rsplit("/", 1)[1]: (r.layout, r.records, r.rows_cut)
            for r in run.table_outcomes.collect()}


def _rejected(run):
    rows = consolidate.layouts.rejected_rows(run.evaluated, run.options.layout).collect()
    return sorted((r.source_path.rsplit("/", 1)[1], r.row_idx) for r in rows)


def test_row_cap_after_marker(consolidate_files):
    rows = "".join(f"{i},CME,ES,2026,06,,1\n" for i in range(1, 102))
    bad_first = "".join(f"{i},CME,ES,2026,06,,{'x' if i == 1 else 1}\n" for i in range(1, 102))
    run = consolidate_files({"full.csv": CHECK_HEAD + rows, "bad_first.csv": CHECK_HEAD + bad_first})
    out = _outcome(run)
    assert out["full.csv"] == ("L1", 100, 1)
    assert out["bad_first.csv"] == ("L1", 99, 1)


def test_uncapped_rows(spark, spec, tmp_path):
    rows = "".join(f"{i},CME,ES,2026,06,,1\n" for i in range(1, 102))
    landing = write_landing(tmp_path, {"full.csv": CHECK_HEAD + rows})
    options = consolidate.ConsolidateOptions(
        layout=consolidate.layouts.LayoutOptions(max_rows=None))
    run = consolidate.StatementRun(read_landing_folder(spark, str(landing)), None, spec, options)
    assert run.result.count() == 101


def test_marker_in_first_row_and_narrow_tables(consolidate_files):
    first = "序号,市场,商品,年,月,备注,平仓量\n1,CME,ES,2026,06,,1\n"
    narrow = "Report,,,,,\n序号,市场,商品,年,月,平仓量\n1,CME,ES,2026,06,1\n"
    run = consolidate_files({"first.csv": first, "narrow.csv": narrow})
    out = _outcome(run)
    assert out["first.csv"][0] == "unrecognised"
    assert out["narrow.csv"][0] == "unrecognised"


def test_layout_fall_through(consolidate_files):
    both = ("PRODUCT,QTY,Market,Product Name,Closeout Quantity\nCL,2,NYMEX,CL,3\n")
    blank_qty = ("PRODUCT,QTY,Market,Product Name,Closeout Quantity\nCL,,NYMEX,CL,3\n")
    run = consolidate_files({"both.csv": both, "blank_qty.csv": blank_qty})
    out = _outcome(run)
    assert out["both.csv"][0] == "L3"
    assert out["blank_qty.csv"][0] == "L4"


def test_no_fill_across_tables(consolidate_files):
    first = "Market,Product Name,Closeout Quantity\nNYMEX,CL,1\n"
    second = "Market,Product Name,Closeout Quantity\n,CL,2\nNYMEX,CL,3\n"
    run = consolidate_files({"one.csv": first, "two.csv": second})
    rows = {(r.source_file, r.closeout_qty) for r in run.result.collect()}
    assert rows == {("one.csv", 1.0), ("two.csv", 3.0)}


def test_standard_row_without_product_and_duplicates(consolidate_files):
    head = ("client_no,com_type,exch_cd,com_cd,contract_date,counter_party,traded_strike_price,"
            "call_put,closeout_qty\n")
    body = "C1,O,CME,,M2026,X,,,4\n"
    run = consolidate_files({"x.csv": head + body, "y.csv": head + body})
    rows = run.result.collect()
    assert len(rows) == 2
    assert all(r.com_type == "F" and r.com_cd is None for r in rows)


def test_encodings_and_tabs(consolidate_files):
    check = STATEMENTS["c_check.csv"]
    exchange = STATEMENTS["d_exchange.csv"]
    product = STATEMENTS["a_product.csv"]
    plain = consolidate_files({"c.csv": check, "d.csv": exchange, "a.csv": product})
    encoded = consolidate_files({
        "c.csv": check.encode("gbk"),
        "d.csv": exchange.encode("big5"),
        "a.csv": b"\xef\xbb\xbf" + product.replace(",", "\t").encode("utf-8"),
    })
    cols = ["source_file", "exch_cd", "com_cd", "contract_date", "closeout_qty", "client_no"]

    def rows(run):
        return sorted(tuple(str(r[c]) for c in cols) for r in run.result.collect())

    assert rows(plain) == rows(encoded)


def test_workbook_numbers_and_second_sheet(consolidate_files):
    sheet = [["Report"], ["序号", "市场", "商品", "年", "月", "备注", "平仓量"],
             [1, "CME", "ES", 2026, 6, None, 5], [2, "CME", "ES", 2026, 7, None, 0],
             [3, "CME", "ES", 2026, 8, None, "0"]]
    other = [["PRODUCT", "QTY"], ["CL", 9]]
    run = consolidate_files({"check.xlsx": make_xlsx(sheet, other)})
    rows = sorted((r.contract_date, r.closeout_qty) for r in run.result.collect())
    assert rows == [("M2026", 5.0), ("Q2026", 0.0)]


def test_corrupt_and_empty_files_are_reported(consolidate_files):
    run = consolidate_files({
        "good.csv": STATEMENTS["a_product.csv"],
        "broken.xlsx": b"PK\x03\x04 not really a workbook",
        "empty.csv": b"",
    })
    failed = {r.source_file: r.reason for r in run.failed_files.collect()}
    assert failed == {"broken.xlsx": "unreadable", "empty.csv": "unreadable"}
    assert run.result.count() == 1


def test_no_specification_match_gives_null_lookup(spark, tmp_path):
    landing = write_landing(tmp_path, {"a.csv": STATEMENTS["a_product.csv"]})
    empty_spec = spark.createDataFrame([], "spec_row bigint, " + ", ".join(
        f"{c} string" for c in consolidate.products.SPEC_COLUMNS))
    run = consolidate.StatementRun(read_landing_folder(spark, str(landing)), None, empty_spec)
    rows = run.result.collect()
    assert len(rows) == 1 and rows[0].product_name is None and rows[0].after_map_com_cd is None


def test_empty_landing_area(spark, spec):
    files = spark.createDataFrame([], "file_id bigint, path string, modified_at timestamp, length bigint, content binary")
    run = consolidate.StatementRun(files, None, spec)
    assert run.result.count() == 0
    assert run.result.columns[:3] == ["source_path", "table_idx", "row_idx"]
    assert run.run_summary.first().asDict() == {
        "files_found": 0, "tables_parsed": 0, "files_failed": 0, "result_rows": 0}


def test_out_of_scope_files_are_skipped(consolidate_files, spark, tmp_path):
    root = tmp_path / "scope"
    landing = write_landing(root, {"a.csv": STATEMENTS["a_product.csv"], "a.CSV": STATEMENTS["a_product.csv"],
                                   "a.txt": "x"})
    write_landing(root, {"b.csv": STATEMENTS["a_product.csv"]}, batch="desk01/20260417/archive")
    files = read_landing_folder(spark, str(landing))
    from closeout_engine.sources.statements import scan_statement_files
    names = sorted(r.source_file for r in scan_statement_files(files).collect())
    assert names == ["a.csv"]


def test_new_formats_by_options_alone(spark, spec, tmp_path):
    sheet = consolidate.layouts.MarkerSheet(
        "desk_note", ("Venue", "Lots"), (("exch_cd", 0), ("com_cd", 1), ("contract_date", 2), ("closeout_qty", 3)))
    standard = "client_no,com_type,exch_cd,com_cd,contract_date,counter_party,traded_strike_price,call_put,"
    landing = write_landing(tmp_path, {
        "note.csv": "Desk note,,,\nVenue,Contract,Month,Lots\nCME,ES,2026-06,4\nCME,,2026-06,5\nCME,ES,2026-06,x\n",
        "respelt.csv": standard + "lots_closed,\nA1,F,CME,ES,2026-06,B,,,6,\n",
        "both.csv": standard + "lots_closed,closeout_qty\nA1,F,CME,ES,2026-06,B,,,7,8\n",
        "account.csv": "Account Number,Market,Product Name,Closeout Quantity\nA1,CME,ES,1\n,CME,ES,2\n,,ES,3\n",
    })
    options = consolidate.ConsolidateOptions(layout=consolidate.layouts.LayoutOptions(
        marker_sheets=(sheet,), fill_columns=("Account Number",),
        header_spellings=(("closedout_qty", "closeout_qty"), ("lots_closed", "closeout_qty"))))
    run = consolidate.StatementRun(read_landing_folder(spark, str(landing)), None, spec, options)
    assert _outcome(run) == {"note.csv": ("desk_note", 1, 0), "respelt.csv": ("L5", 1, 0), "both.csv": ("L5", 1, 0),
                             "account.csv": ("L4", 2, 0)}
    assert sorted((r.source_file, r.client_no, r.closeout_qty) for r in run.result.collect()) == [
        ("account.csv", "A1", 1.0), ("account.csv", "A1", 2.0), ("both.csv", "A1", 8.0), ("note.csv", None, 4.0),
        ("respelt.csv", "A1", 6.0)]
    assert {r.marker_row for r in run.markers.where("layout = 'desk_note'").collect()} == {1, None}
    assert _rejected(run) == [("account.csv", 3), ("note.csv", 3), ("note.csv", 4)]
