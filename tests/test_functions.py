"""Scalar rules: product roots, contract months, year-months and quantities."""

import re

import pytest
from pyspark.sql import functions as F

from closeout_engine.functions.codes import (compose_year_month, contract_month_code, product_root,
                                             with_contract_month_code)
from closeout_engine.functions.text import blank_to_null_cell, num, strip

PRODUCT_ROOTS = {
    "ESM6": "ES", "CLM26": "CL", "SK26": "S", "6BM26": "6B", "CK6": "CK6", "TOPIXM": "TOPIXM",
    "ES.C5000": "ES.C5000", "ES M26": "ES M26", "NK225": "NK", "ESM2026": "ESM2", None: None,
    " CLM26 ": "CL", "": "", "ABC": "ABC",
}

MONTH_CODES = {
    "M2026": "M2026", "A2026": "A2026", "46129": "J2026", "46188.5": "M2026", "106751": "J2192",
    "106752": "1067", "2026.04": "N1905", "20266": "M1955", "2604.0": "G1907", "2604": "J2026",
    "2613": "2026", "2600": "2026", "202604": "J2026", "JUN 26": "M2026", "dec2026": "Z2026",
    "5 Apr 2026": "J2026", "17-Apr-2026": "J2017", "20260417": "J2026", "2026.04.17": "J2026",
    "2026-04-17 00:00:00": "J2026", "2026-06": "M2026", "04/05/2026": "J2026",
    "17/04/2026": "J2026", "-": None, None: None, " 2606 ": "M2026", "6/2026": "M2026",
    "2026/6": "M2026", "2026-02-30": None, "junk": None,
}

QUANTITIES = {
    "-3": -3.0, "0": 0.0, "1e3": 1000.0, "1,000": None, "(5)": None, "5d": None, "nan": None,
    " 7 ": 7.0, "inf": None, "1e999": None, "N/A": None, "-": None, "": None, None: None,
    "　 4 ": 4.0, "１": None, ".5": 0.5, "5.": 5.0, "+2": 2.0,
}


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return {r.x: r.y for r in df.select("x", fn(F.col("x")).alias("y")).collect()}


def test_product_root(spark):
    assert _apply(spark, PRODUCT_ROOTS, product_root) == PRODUCT_ROOTS


def test_contract_month_code(spark):
    assert _apply(spark, MONTH_CODES, contract_month_code) == MONTH_CODES


def test_quantity_parsing(spark):
    assert _apply(spark, QUANTITIES, num) == QUANTITIES


@pytest.mark.parametrize("year,month,expected", [
    ("2026", "06", "202606"), ("26", "09", "2609"), ("2026", "6", "20266"), ("09", "03", "903"),
    ("2026", "JUN", None), ("2026", None, None), ("0000", "00", "0"),
])
def test_compose_year_month(spark, year, month, expected):
    df = spark.createDataFrame([(year, month)], "y string, m string")
    assert df.select(compose_year_month("y", "m")).first()[0] == expected


def test_strip_and_blank_cells(spark):
    values = {"  x\t": "x", "　": "", None: None, " a b ": "a b"}
    assert _apply(spark, values, strip) == values
    blanks = {" ": None, "\t　": None, " x ": " x ", "": None, None: None}
    assert _apply(spark, blanks, blank_to_null_cell) == blanks


def test_contract_date_parse_failures_counts_unparsed_futures_spellings(spark):
    from closeout_engine.plans.reports import contract_date_parse_failures

    rows = []
    for i, spelling in enumerate(MONTH_CODES):
        # Every spelling appears once as a future and once as an option, and
        # the odd-numbered ones appear a second time as a future.
        rows += [("F", spelling), ("O", spelling)] + ([("F", spelling)] if i % 2 else [])
    records = spark.createDataFrame(rows, "com_type string, raw_date string")
    expected = {}
    for kind, spelling in rows:
        if kind == "F" and spelling is not None and MONTH_CODES[spelling] is None:
            expected[spelling] = expected.get(spelling, 0) + 1
    got = {r.raw_date: r.records for r in contract_date_parse_failures(records).collect()}
    assert got == expected and expected


def test_contract_month_rules_leave_methods_the_jvm_compiles(spark, capsys):
    spellings = spark.range(1).select(F.col("id").cast("string").alias("date"))
    with_contract_month_code(spellings, "date", "code").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles methods above 8000 bytes, it interprets them for every row.
    assert sizes and max(sizes) <= 8000
