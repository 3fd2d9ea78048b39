"""Controls over deliveries, against hand-written cases and plain recounts.

All files, accounts and quantities here are made up for the test.
"""

import datetime as dt
import random

import pandas as pd
import pytest

from closeout_engine.plans import controls
from closeout_engine.plans.consolidate import StatementRun
from closeout_engine.sources.spec import read_contract_spec_csv
from closeout_engine.sources.statements import read_landing_folder
from golden import write_landing, write_spec


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def test_feed_totals_equal_recounting_every_moment(spark):
    rng = random.Random(3)
    rows = {}
    for file in "abcdef":
        for received in sorted(rng.sample(range(30), rng.randint(1, 4))):
            for number in range(1, rng.randint(2, 6)):
                code, quantity = rng.choice(["ES", None]), rng.choice(["1", "2.5", "-3", "x", None])
                rows[file, number, received] = (day(rng.randint(0, 2)), code, quantity)
    at = {n: dt.datetime(2026, 2, 1) + dt.timedelta(hours=n) for n in range(30)}
    feed = spark.createDataFrame([(f, n, at[r], *rest) for (f, n, r), rest in rows.items() for _ in range(2)],
                                 "feed_file string, line_no long, received_at timestamp, business_date date, "
                                 "com_cd string, closeout_qty string")
    expected = []
    deliveries = {(f, r) for f, _, r in rows}
    for date in map(day, range(3)):
        concerning = {(f, r) for f, r in deliveries
                      if any(g == f and s <= r and row[0] == date for (g, _, s), row in rows.items())}
        for moment in {r for _, r in concerning}:
            latest = {f: max(r for g, r in deliveries if g == f and r <= moment)
                      for f, r in deliveries if r <= moment}
            kept = [float(q) for (f, _, r), (d, _, q) in rows.items()
                    if latest.get(f) == r and d == date and q not in ("x", None)]
            now = [f for f, r in concerning if r == moment]
            new = sum(min(r for g, r in deliveries if g == f) == moment for f in now)
            expected.append((date, at[moment], len(kept), sum(kept), new, len(now) - new))
    assert found(controls.feed_totals_as_of(feed)) == sorted(expected, key=repr)


def test_statements_against_feeds(spark):
    path = "/landing/east/{}/a.csv"
    statements = spark.createDataFrame([
        (path.format("20260101"), "ES", "F", "M2026", 2.0), (path.format("20260101"), "ES", "F", "M2026", 3.0),
        (path.format("20260101"), "CL", "F", None, 1.0), (path.format("20260101"), "GC", "F", "M2026", 1.0),
        (path.format("20261301"), "ES", "F", "M2026", 9.0), (path.format("20260101"), None, "F", "M2026", 9.0),
        (path.format("20260101"), "OP", "O", "JUN 26", 4.0)],
        "source_path string, after_map_com_cd string, com_type string, contract_date string, closeout_qty double")
    feed = spark.createDataFrame([
        (day(0), "ES", "F", "M2026", 5.0), (day(0), "CL", "F", None, 2.0), (day(1), "GC", "F", "M2026", 0.0),
        (day(0), "OP", "O", "2606", 1.5), (day(0), "OP", "O", "M2026", 2.5)],
        "business_date date, after_map_com_cd string, com_type string, contract_date string, closeout_qty double")
    assert found(controls.reconcile_statements_with_feeds(statements, feed)) == sorted([
        (day(0), "ES", "F", "M2026", 2, 1, 5.0, 5.0, "matched"), (day(0), "CL", "F", None, 1, 1, 1.0, 2.0, "differs"),
        (day(0), "GC", "F", "M2026", 1, 0, 1.0, 0.0, "statement_only"),
        (day(1), "GC", "F", "M2026", 0, 1, 0.0, 0.0, "feed_only"),
        (day(0), "OP", "O", "M2026", 1, 2, 4.0, 4.0, "matched")], key=repr)


@pytest.mark.parametrize("same_fingerprints", [False, True])
def test_tables_sent_again(spark, monkeypatch, same_fingerprints):
    if same_fingerprints:
        # Tables of equal length then all look alike until their records are compared.
        monkeypatch.setattr(controls.F, "xxhash64", lambda *_: controls.F.lit(1).cast("long"))
    a, b, c = ("A", "ES", 1.0), ("B", "ES", 2.0), ("B", None, 2.0)
    tables = {("/l/z.csv", 0): [a, a, b], ("/l/y.xlsx", 1): [b, a, a], ("/l/x.csv", 0): [a, b, b],
              ("/l/w.csv", 0): [("B", "ES", 7.0), a, a], ("/l/v.csv", 0): [c], ("/l/u.csv", 0): [b],
              ("/l/v.csv", 1): [c]}
    records = spark.createDataFrame(
        [(path, index, client, "F", "CME", code, None, None, None, quantity)
         for (path, index), rows in tables.items() for client, code, quantity in rows],
        "source_path string, table_idx int, client_no string, com_type string, exch_cd string, com_cd string, "
        "contract_date string, traded_strike_price string, call_put string, closeout_qty double")
    files = spark.createDataFrame([(f"/l/{n}", dt.datetime(2026, 1, 1 + (n == "w.csv")))
                                   for n in ("z.csv", "y.xlsx", "x.csv", "w.csv", "v.csv", "u.csv")],
                                  "path string, modified_at timestamp")
    assert found(controls.resent_statement_tables(records, files)) == [
        ("/l/v.csv", 1, "/l/v.csv", 0, 1, 2.0, True), ("/l/w.csv", 0, "/l/y.xlsx", 1, 3, 9.0, False),
        ("/l/z.csv", 0, "/l/y.xlsx", 1, 3, 4.0, True)]


def test_gaps_equal_walking_through_the_calendar(spark):
    rng = random.Random(8)
    files = {(desk, n, i): rng.random() < 0.5 for desk in "abcd" for n in rng.sample(range(25), 12) for i in range(2)}
    files |= {("late", 24, 0): True, ("never", 3, 0): True}
    paths = {key: f"/landing/{key[0]}/{day(key[1]):%Y%m%d}/{key[2]}.csv" for key in files}
    listing = spark.createDataFrame([(p,) for p in [*paths.values(), "/landing/a/20269999/x.csv"]], "source_path string")
    failed = spark.createDataFrame([(paths[key],) for key, bad in files.items() if bad], "source_path string")
    covered = {(desk, n) for (desk, n, _), bad in files.items() if not bad}
    business = sorted({n for _, n in covered})
    expected = []
    for desk in {key[0] for key in files}:
        run = []
        first = min(n for d, n, _ in files if d == desk)
        for n in [*(n for n in business if n >= first), None]:
            if n is not None and (desk, n) not in covered:
                run.append(n)
            elif run:
                inside = sum(d == desk and run[0] <= m <= run[-1] for d, m, _ in files)
                expected.append((desk, day(run[0]), day(run[-1]), len(run), inside))
                run = []
    assert found(controls.statement_gaps(listing, failed)) == sorted(expected, key=repr)


def test_longest_stretch_equals_trying_all():
    rng = random.Random(6)
    for _ in range(60):
        rows = [(("p", 0, i + 1, float(rng.choice([0, 1, 1, 2, 3, 5, -1])), rng.random() < 0.1, rng.random() < 0.4,
                  rng.random() < 0.1)) for i in range(25)]
        table = pd.DataFrame(rows, columns=["source_path", "table_idx", "row_idx", "qty", "no_quantity", "judged",
                                            "says_total"])
        trades, expected = [], []
        for *_, row_idx, qty, no_quantity, judged, says_total in rows:
            summed = 0
            if judged and not no_quantity:
                summed = max((n for n in range(1, len(trades) + 1) if abs(sum(trades[-n:]) - qty) < 1e-6), default=0)
            if no_quantity or judged and (says_total or summed >= 2):
                expected.append((row_idx, "no_quantity" if no_quantity else "total", summed))
            else:
                trades.append(qty)
        result = controls.judged_trades(table.sample(frac=1, random_state=1))
        assert list(result[["row_idx", "kind", "summed"]].itertuples(index=False, name=None)) == expected


def test_totals_in_account_sheets(spark, tmp_path):
    head = "Account Number,Market,Product Name,Month/Value Date,Closeout Quantity\n"
    no_date = "Account Number,Market,Product Name,Closeout Quantity\n"
    landing = write_landing(tmp_path, {
        "dated.csv": head + "B1,NYMEX,CL,Jul-26,4\n,,ES,Aug-26,6\n,,,,3\n,,,,13\nSum,,,,13\nTOTAL,,,,99\n,,GC,,\n",
        "undated.csv": no_date + "B1,NYMEX,CL,4\n,,ES,6\n,,,10\n合计,,,1\n"})
    spec = read_contract_spec_csv(spark, str(write_spec(tmp_path)))
    run = StatementRun(read_landing_folder(spark, str(landing)), None, spec)
    rows = [(path.rsplit("/", 1)[1], *rest) for path, _, *rest in found(controls.account_sheet_false_trades(run.evaluated))]
    assert rows == [("dated.csv", 4, "total", 13.0, 3), ("dated.csv", 5, "total", 13.0, 3),
                    ("dated.csv", 6, "total", 99.0, 0), ("dated.csv", 7, "no_quantity", 99.0, 0),
                    ("undated.csv", 3, "total", 10.0, 2), ("undated.csv", 4, "total", 1.0, 0)]
