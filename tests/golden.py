"""A small landing folder with all five layouts, and the expected result.

All statement rows, accounts and products here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

SPEC_CSV = """CQ Exchange,CQ Code,Product Name,ES Exchange,ES Code,EX Exchange,EX Code,SP Exchange,SP Code,SP Code 1,SP Code 2,SP Code 3
CME,EP,Equity Index,CME,ES,,,CME,-,,,
NYMEX,CLX,Crude Old,NYMEX,CL,,,,,,,
NYMEX,CLE,Crude Oil,,,NYMEX,CL,NYM,CL,WTI,-,
SGX,ZCN,China Index,,,,,SGX,CN,,,
,GCE,Skipped,COMEX,GC,,,,,,,
"""

STATEMENTS = {
    "a_product.csv": "ACCOUNT,PRODUCT,MONTH,QTY\nA1,ESM6,JUN 26,3\nA2,CL,JUL 26,\nA3,CL,JUL 26,abc\n",
    "b_account.csv": ("Account Number,Market,Product Name,Month/Value Date,Closeout Quantity\n"
                      "B1,NYMEX,CLN26,Jul-26,4\n,,CLQ26,Aug-26,6\nTotal,,,,10\n"),
    "c_check.csv": ("Report,,,,,,\n序号,市场,商品,年,月,备注,平仓量\n1,SIMEX,CN,2026,06,,7\n"
                    "2,CME,ES,26,09,,0\n3,CME,ES,2026,,,2\n4,CME,ES,2026,12,,-\n"),
    "d_exchange.csv": ("Report,,,,,,\n交易所,名稱,產品,月份,買,賣,數量\nCOMEX,x,GC,2608,,,5\n"
                       "CME,x,ES,-,,,1\nCME,x,ES,2609,,,0\n"),
    "e_standard.csv": ("client_no,com_type,exch_cd,com_cd,contract_date,counter_party,traded_strike_price,"
                       "call_put,closedout_qty\nE1,F,CME,ES.C5000,JUN 26,X,5000.5,C,2\n"
                       "E2,O,cme,es,Z2026,X,,,-1\nE3,F,CME,ES,Z2026,X,,,bad\n"),
    "f_unknown.csv": "a,b\n1,2\n",
}

RESULT_COLUMNS = ["source_file", "product_name", "after_map_com_cd", "client_no", "com_type", "exch_cd",
                  "com_cd", "contract_date", "counter_party", "traded_strike_price", "call_put",
                  "closeout_qty"]

EXPECTED = [
    ("a_product.csv", None, None, "A1", "F", None, "ES", "M2026", "PSC0000", None, None, 3.0),
    ("b_account.csv", "Crude Oil", "CLE", "B1", "F", "NYMEX", "CL", "N2026", "PSC0000", None, None, 4.0),
    ("b_account.csv", "Crude Oil", "CLE", "B1", "F", "NYMEX", "CL", "Q2026", "PSC0000", None, None, 6.0),
    ("b_account.csv", "Crude Oil", "CLE", "Total", "F", "NYMEX", "CL", "Q2026", "PSC0000", None, None, 10.0),
    ("c_check.csv", "China Index", "ZCN", None, "F", "SGX", "CN", "M2026", "PSC0000", None, None, 7.0),
    ("c_check.csv", "Equity Index", "EP", None, "F", "CME", "ES", "U2026", "PSC0000", None, None, 0.0),
    ("d_exchange.csv", None, None, None, "F", "COMEX", "GC", "Q2026", "PSC0000", None, None, 5.0),
    ("d_exchange.csv", "Equity Index", "EP", None, "F", "CME", "ES", None, "PSC0000", None, None, 1.0),
    ("e_standard.csv", None, None, "E1", "O", "CME", "ES.C5000", "JUN 26", "PSC0000", "5000.5", "C", 2.0),
    ("e_standard.csv", "Equity Index", "EP", "E2", "F", "cme", "es", "Z2026", "PSC0000", None, None, -1.0),
]

EXPECTED_RECORDS = {"a_product.csv": 1, "b_account.csv": 3, "c_check.csv": 2, "d_exchange.csv": 2,
                    "e_standard.csv": 3}


def write_landing(root: Path, statements: dict[str, str | bytes] | None = None,
                  batch: str = "desk01/20260417") -> Path:
    """Write statements into ``root/landing/<batch>`` and return the landing root."""
    folder = root / "landing" / batch
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in (statements if statements is not None else STATEMENTS).items():
        data = content.encode("utf-8") if isinstance(content, str) else content
        (folder / name).write_bytes(data)
    return root / "landing"


def write_spec(root: Path, text: str = SPEC_CSV) -> Path:
    folder = root / "spec"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / "spec.csv"
    path.write_text(text, encoding="utf-8")
    return path
