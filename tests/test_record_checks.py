"""Account-spelling and option-field checks on hand-built rows and against
brute force over the consolidated sample folder."""

import re

import math

from pyspark.sql import functions as F

from closeout_engine.plans import jobs, reports

RESULT_COLUMNS = ("client_no string, com_type string, exch_cd string, com_cd string, "
                  "contract_date string, traded_strike_price string, call_put string, "
                  "closeout_qty double, source_path string, table_idx int, row_idx long")


def _rows(spark, rows):
    return spark.createDataFrame(rows, RESULT_COLUMNS)


def test_spelling_variants_on_built_rows(spark):
    rows = [
        ("C001", "F", "X", "A", "202403", None, None, 1.0, "f1", 0, 1),
        ("c001", "F", "X", "A", "202403", None, None, 2.0, "f1", 0, 2),
        ("C0\n01", "F", "X", "A", "202403", None, None, 4.0, "f2", 0, 1),
        (" C001 ", "F", "X", "A", "202403", None, None, None, "f2", 0, 2),
        ("C001", "F", "X", "A", "202403", None, None, 8.0, "f2", 0, 3),
        ("C002", "F", "X", "A", "202403", None, None, 1.0, "f3", 0, 1),
        ("C002", "F", "X", "A", "202403", None, None, 1.0, "f3", 0, 2),
        (None, "F", "X", "A", "202403", None, None, 1.0, "f3", 0, 3),
        ("C0001", "F", "X", "A", "202403", None, None, 1.0, "f3", 0, 4),
    ]
    got = reports.client_spelling_variants(_rows(spark, rows)).collect()
    assert len(got) == 1
    row = got[0]
    assert row.client_key == "C001"
    assert row.variants == 4
    assert row.records == 5
    assert row.total_qty == 15.0
    assert [(s.client_no, s.records) for s in row.spellings] == \
        [(" C001 ", 1), ("C0\n01", 1), ("C001", 2), ("c001", 1)]


def test_spelling_variants_match_brute_force(spark, sf001):
    result = jobs.project_result(spark, sf001)
    got = {r.client_key: sorted(s.client_no for s in r.spellings)
           for r in reports.client_spelling_variants(result).collect()}
    groups = {}
    for (client,) in result.where(F.col("client_no").isNotNull()).select("client_no").distinct().collect():
        groups.setdefault(re.sub(r"\s+", "", client).upper(), set()).add(client)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    assert got == want


def test_option_checks_on_built_rows(spark):
    rows = [
        ("C1", "O", "X", "A.1", "202403", "100", "C", 1.0, "f1", 0, 1),
        ("C1", "O", "X", "A.1", "202403", "100.5", "P", 1.0, "f1", 0, 2),
        ("C1", "O", "X", "A.1", "202403", None, "C", 1.0, "f1", 0, 3),
        ("C1", "O", "X", "A.1", "202403", "1O0", "Call", 1.0, "f1", 0, 4),
        ("C1", "O", "X", "A.1", "202403", "", None, 1.0, "f1", 0, 5),
        ("C1", "F", "X", "A", "202403", "abc", "Z", 1.0, "f1", 0, 6),
    ]
    got = {r.row_idx: r.problems for r in reports.option_strike_checks(_rows(spark, rows)).collect()}
    assert got == {
        3: ["strike_missing"],
        4: ["strike_not_numeric", "call_put_not_c_or_p"],
        5: ["strike_not_numeric", "call_put_missing"],
    }


def test_option_checks_match_brute_force(spark, sf001):
    result = jobs.project_result(spark, sf001)
    got = {(r.source_path, r.table_idx, r.row_idx) for r in reports.option_strike_checks(result).collect()}

    def is_number(text):
        try:
            return math.isfinite(float(text))
        except (TypeError, ValueError):
            return False

    want = set()
    for r in result.where(F.col("com_type") == "O").select(
            "source_path", "table_idx", "row_idx", "traded_strike_price", "call_put").collect():
        if not is_number(r.traded_strike_price) or r.call_put not in ("C", "P"):
            want.add((r.source_path, r.table_idx, r.row_idx))
    assert got == want


def test_layout_drift_on_built_outcomes(spark):
    outcomes = spark.createDataFrame([
        ("/landing/deskA/20260105/a.csv", "L1"),
        ("/landing/deskA/20260120/b.xlsx", "L1"),
        ("/landing/deskA/20260120/b.xlsx", "unrecognised"),
        ("/landing/deskA/20260120/b.xlsx", "L3"),
        ("/landing/deskA/20260203/c.csv", "L3"),
        ("/landing/deskB/20260105/d.csv", "L1"),
        ("/landing/deskB/20260105/nested/e.csv", "L1"),
    ], "source_path string, layout string")
    got = {(r.desk, str(r.month), r.layout): (r.tables, r.share)
           for r in reports.layout_drift_by_desk(outcomes).collect()}
    assert got == {
        ("deskA", "2026-01-01", "L1"): (2, 0.5),
        ("deskA", "2026-01-01", "L3"): (1, 0.25),
        ("deskA", "2026-01-01", "unrecognised"): (1, 0.25),
        ("deskA", "2026-02-01", "L3"): (1, 1.0),
        ("deskB", "2026-01-01", "L1"): (1, 1.0),
    }


FEED_COLUMNS = ("feed_file string, line_no long, business_date date, received_at timestamp, "
                "client_no string, com_type string, exch_cd string, com_cd string, contract_date string, "
                "counter_party string, traded_strike_price string, call_put string, closeout_qty string")


def test_feed_line_history_on_built_deliveries(spark):
    import datetime as dt
    day = dt.date(2026, 1, 5)
    t1, t2, t3 = (dt.datetime(2026, 1, 5, h) for h in (18, 20, 22))
    base = ("C1", "F", "X", "A", "202603", "BRK", None, None)
    rows = [
        ("feed1", 1, day, t1, *base, "5"),
        ("feed1", 1, day, t1, *base, "5"),
        ("feed1", 1, day, t2, *base, "5"),
        ("feed1", 1, day, t3, "C1", "F", "X", "A", "202606", "BRK", None, None, "7"),
        ("feed1", 2, day, t2, *base, None),
        ("feed1", 2, day, t3, *base, None),
    ]
    got = {(r.line_no, r.version): (r.received_at, r.previous_received_at, r.change, r.changed_fields)
           for r in reports.feed_line_history(spark.createDataFrame(rows, FEED_COLUMNS)).collect()}
    assert got == {
        (1, 1): (t1, None, "new", []),
        (1, 2): (t2, t1, "unchanged", []),
        (1, 3): (t3, t2, "changed", ["contract_date", "closeout_qty"]),
        (2, 1): (t2, None, "new", []),
        (2, 2): (t3, t2, "unchanged", []),
    }


def test_misread_months_on_built_rows(spark):
    rows = [("17-Apr-2026", "F", "2026-04-20"), ("17-Apr-2026", "F", "2026-04-20"), ("30-Apr-2026", "F", "2026-04-20"),
            ("2613", "F", "2026-04-20"), ("2604", "F", "2026-04-20"), ("2603", "F", "2026-04-20"),
            ("2601", "F", None), ("A2026", "F", "2026-04-20"), ("no date", "F", "2026-04-20"),
            (None, "F", "2026-04-20"), ("2501", "O", "2026-04-20")]
    records = spark.createDataFrame(rows, "raw_date string, com_type string, statement_date string").withColumn(
        "statement_date", F.to_date("statement_date"))
    assert sorted(map(tuple, reports.misread_contract_months(records).collect())) == [
        ("99-AAA-9999", 3, 0, 2, "17-Apr-2026", "J2017"), ("9999", 4, 1, 1, "2603", "H2026"),
        ("A9999", 1, 1, 0, "A2026", "A2026")]


def test_misread_months_count_every_dated_future(spark, sf001):
    found = jobs.misread_contract_months(spark, sf001).agg(F.sum("records")).first()[0]
    result = jobs.project_result(spark, sf001)
    assert found == result.where("com_type = 'F' and contract_date is not null").count()
