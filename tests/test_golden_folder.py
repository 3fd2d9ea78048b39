"""The whole statement consolidation over a landing folder of real files."""

import pytest

from closeout_engine.plans import consolidate
from closeout_engine.sinks import merged_csv
from closeout_engine.sources.spec import read_contract_spec_csv
from closeout_engine.sources.statements import read_landing_folder
from golden import EXPECTED, EXPECTED_RECORDS, RESULT_COLUMNS, write_landing, write_spec


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    landing = write_landing(root)
    spec = read_contract_spec_csv(spark, str(write_spec(root)))
    files = read_landing_folder(spark, str(landing))
    return consolidate.StatementRun(files, None, spec), root


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=_key)


def test_result_rows(golden):
    run, _ = golden
    got = _rows(run.result, RESULT_COLUMNS)
    assert got == sorted(EXPECTED, key=_key)


def test_table_outcomes(golden):
    run, _ = golden
    outcomes = {r.source_path.rsplit("/", 1)[1]: (r.layout, r.records) for r in run.table_outcomes.collect()}
    assert outcomes["f_unknown.csv"] == ("unrecognised", 0)
    assert {k: v[1] for k, v in outcomes.items() if k != "f_unknown.csv"} == EXPECTED_RECORDS
    assert {k: v[0] for k, v in outcomes.items()} == {
        "a_product.csv": "L3", "b_account.csv": "L4", "c_check.csv": "L1", "d_exchange.csv": "L2",
        "e_standard.csv": "L5", "f_unknown.csv": "unrecognised"}


def test_failed_files_and_summary(golden):
    run, _ = golden
    failed = [(r.source_file, r.reason) for r in run.failed_files.collect()]
    assert failed == [("f_unknown.csv", "unrecognised")]
    summary = run.run_summary.first().asDict()
    assert summary == {"files_found": 6, "tables_parsed": 5, "files_failed": 1, "result_rows": 10}


def test_merged_csv_file(golden, spark):
    run, root = golden
    out = root / "out"
    path = merged_csv.write_merged_csv(run.result, str(out), RESULT_COLUMNS)
    raw = (out / "merged_result.csv").read_bytes()
    assert raw.startswith(b"\xef\xbb\xbf" + ",".join(RESULT_COLUMNS).encode() + b"\n")
    lines = raw.decode("utf-8-sig").splitlines()
    assert len(lines) == 1 + len(EXPECTED)
    assert [p.name for p in out.iterdir()] == ["merged_result.csv"]
    back = merged_csv.read_merged_csv(spark, path, RESULT_COLUMNS).collect()
    qty = sorted(float(r.closeout_qty) for r in back)
    assert qty == sorted(r[-1] for r in EXPECTED)
    # Writing again replaces the file.
    merged_csv.write_merged_csv(run.result, str(out), RESULT_COLUMNS)
    assert [p.name for p in out.iterdir()] == ["merged_result.csv"]


def test_legacy_options(golden, spark):
    run, _ = golden
    legacy = consolidate.StatementRun(run.files, None, run.spec, consolidate.legacy_options())
    rows = legacy.result.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r)
    # No fill-down: the blank-market rows of the account sheet are dropped.
    assert len(by_file["b_account.csv"]) == 1
    # No exchange alias: SIMEX stays SIMEX and finds no SIMEX key.
    check = [r for r in by_file["c_check.csv"] if r.exch_cd == "SIMEX"]
    assert check and check[0].after_map_com_cd is None
    # Option dates normalised too.
    option = [r for r in by_file["e_standard.csv"] if r.com_type == "O"][0]
    assert option.contract_date == "M2026"
    assert "traded_strike_price" not in legacy.result.columns
