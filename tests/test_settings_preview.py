"""What other reading settings would change. All statements are made up for the test."""

import pytest

from closeout_engine.plans import controls
from closeout_engine.plans.consolidate import ConsolidateOptions, StatementRun
from closeout_engine.plans.jobs import PROPOSED_SETTINGS
from closeout_engine.sources.spec import read_contract_spec_csv
from closeout_engine.sources.statements import read_landing_folder
from golden import STATEMENTS, write_landing, write_spec

CASES = STATEMENTS | {
    # Headers in lower case are read only with the proposed spellings.
    "lower.csv": "ACCOUNT,product,month,qty\nA1,ES,JUN 26,3\n",
    # A table with both spellings keeps its own columns.
    "both.csv": "PRODUCT,product,QTY\nES,CL,3\n",
    # The exchange is garbled when Big5 is read as GBK.
    "big5.csv": "Market,Product Name,Closeout Quantity\n東京,CN,2\n".encode("big5"),
    "header.csv": "序号,市场,商品,年,月,备注,平仓量\n" + "1,CME,ES,2026,06,,1\n" * 101,
    # The product isn't filled any more.
    "merged.csv": "Account Number,Market,Product Name,Month/Value Date,Closeout Quantity\nB1,CME,ES,Jul-26,4\n,,,,6\n",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("preview")
    return (read_landing_folder(spark, str(write_landing(root, CASES))), None,
            read_contract_spec_csv(spark, str(write_spec(root))))


def test_every_kind_of_change(inputs):
    changes = controls.changed_records(StatementRun(*inputs).result, StatementRun(*inputs, PROPOSED_SETTINGS).result)
    found = sorted((r.source_path.rsplit("/", 1)[1], r.row_idx, r.change, r.old_qty, r.new_qty)
                   for r in changes.collect())
    assert found == [("b_account.csv", 3, "removed", 10.0, None), ("big5.csv", 1, "changed", 2.0, 2.0),
                     *[("header.csv", i, "added", None, 1.0) for i in range(1, 101)],
                     ("lower.csv", 1, "added", None, 3.0), ("merged.csv", 2, "removed", 6.0, None)]


def test_rows_past_the_cap_of_a_header_sheet_are_reported(inputs):
    outcomes = {r.source_path.rsplit("/", 1)[1]: (r.layout, r.records, r.rows_cut)
                for r in StatementRun(*inputs, PROPOSED_SETTINGS).table_outcomes.collect()}
    assert outcomes["header.csv"] == ("check_header", 100, 1)
    assert outcomes["c_check.csv"] == ("L1", 2, 0)


def test_equal_settings_change_nothing(inputs):
    results = [StatementRun(*inputs, options).result for options in (None, ConsolidateOptions())]
    assert controls.changed_records(*results).count() == 0
