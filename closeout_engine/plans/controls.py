"""Controls over what was delivered: missing, repeated and restated close-outs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout_engine.functions.codes import with_contract_month_code
from closeout_engine.functions.text import named, num
from closeout_engine.operators import layouts
from closeout_engine.operators.feed import distinct_lines, drop_reason
from closeout_engine.operators.tables import TABLE_KEY, has_headers
from closeout_engine.plans.consolidate import LINEAGE_COLUMNS, RESULT_COLUMNS, StatementRun

# What makes two close-out records the same apart from their quantity.
RECORD_CONTENT = ["client_no", "com_type", "exch_cd", "com_cd", "contract_date", "traded_strike_price", "call_put"]

# Sums of quantities that differ by no more than this are equal.
TOLERANCE = 0.000001


def folder_date(path: str) -> Column:
    """The date in the name of a statement's batch folder; null if it is none."""
    return F.try_to_date(F.regexp_extract(F.col(path), r"/([0-9]{8})/[^/]*$", 1), "yyyyMMdd")


def folder_desk(path: str) -> Column:
    return F.regexp_extract(F.col(path), r"/([^/]+)/[0-9]{8}/[^/]*$", 1)


def feed_totals_as_of(feed: DataFrame) -> DataFrame:
    """Every business date's feed total after each delivery that concerns it.

    A delivery concerns the dates of its own lines and of all earlier deliveries of
    its file. It changes a date's total by the difference between its lines of that
    date and those of the delivery before it, so the totals are running sums and no
    delivery is compared with more than one other. Returns ``business_date``,
    ``as_of``, ``lines``, ``total_qty`` and how many files came for the first time
    (``new_files``) or again (``resent_files``).
    """
    lines = distinct_lines(feed.select("feed_file", "line_no", "received_at", "business_date", "com_cd",
                                       "closeout_qty"))
    kept = drop_reason().isNull()
    per_date = (lines.groupBy("feed_file", "received_at", "business_date")
                .agg(F.count_if(kept).alias("lines"), F.sum(F.when(kept, num("closeout_qty"))).alias("qty")))
    of_file = Window.partitionBy("feed_file")
    deliveries = (per_date.select("feed_file", "received_at").distinct()
                  .withColumn("is_new", F.col("received_at") == F.min("received_at").over(of_file)))
    dates = per_date.groupBy("feed_file", "business_date").agg(F.min("received_at").alias("since"))
    concerned = (deliveries.join(dates, "feed_file").where(F.col("received_at") >= F.col("since"))
                 .join(per_date, ["feed_file", "received_at", "business_date"], "left"))

    before = Window.partitionBy("feed_file", "business_date").orderBy("received_at")

    def change(column: str, nothing: Column) -> Column:
        value = F.coalesce(F.col(column), nothing)
        return value - F.coalesce(F.lag(value).over(before), nothing)

    changes = (concerned.select("business_date", "received_at", "is_new", change("lines", F.lit(0)).alias("lines"),
                                change("qty", F.lit(0.0)).alias("qty"))
               .groupBy("business_date", F.col("received_at").alias("as_of"))
               .agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"),
                    F.count_if("is_new").alias("new_files"), F.count_if(~F.col("is_new")).alias("resent_files")))
    # One row per date and moment by now.
    so_far = Window.partitionBy("business_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.withColumns({"lines": F.sum("lines").over(so_far), "qty": F.sum("qty").over(so_far)})
    return totals.select("business_date", "as_of", "lines",
                         F.when(F.col("lines") > 0, F.col("qty")).otherwise(0.0).alias("total_qty"),
                         "new_files", "resent_files")


def reconcile_statements_with_feeds(statements: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare what statements and feeds report per date, product and contract.

    ``statements`` are consolidated records with ``source_path``, ``feed`` those of
    feeds with ``business_date``. Records without a specified product or a valid date
    are left out. Each side is added up before both are put together, in one grouping
    in which missing contracts meet, so nothing is joined. ``status`` is ``matched``,
    ``differs``, ``statement_only`` or ``feed_only``.
    """
    keys = ["statement_date", "after_map_com_cd", "com_type"]

    def side(records: DataFrame, date: Column, name: str) -> DataFrame:
        return (records.withColumn("statement_date", date)
                .where(F.col("after_map_com_cd").isNotNull() & F.col("statement_date").isNotNull())
                .groupBy(*keys, "contract_date")
                .agg(F.count(F.lit(1)).alias(f"{name}_records"), F.sum("closeout_qty").alias(f"{name}_qty")))

    both = (side(statements, folder_date("source_path"), "statement")
            .unionByName(side(feed, F.col("business_date"), "feed"), allowMissingColumns=True))
    # Futures have contract codes already, options still have their dates as delivered.
    coded = with_contract_month_code(both, "contract_date", "contract", only_when=F.col("com_type") == "O")
    sums = coded.groupBy(*keys, "contract").agg(*[
        F.coalesce(F.sum(f"{name}_{what}"), F.lit(nothing)).alias(f"{name}_{what}")
        for what, nothing in (("records", 0), ("qty", 0.0)) for name in ("statement", "feed")])
    status = (F.when(F.col("feed_records") == 0, "statement_only").when(F.col("statement_records") == 0, "feed_only")
              .when(F.abs(F.col("statement_qty") - F.col("feed_qty")) <= TOLERANCE, "matched").otherwise("differs"))
    return sums.withColumn("status", status)


def table_copies(records: DataFrame, files: DataFrame) -> DataFrame:
    """Tables that hold the same records equally often, apart from quantities.

    ``records`` are consolidated records and ``files`` the landing area with ``path``
    and ``modified_at``. Tables are first compared by fingerprints that ignore the
    order of rows but count repeats. Where fingerprints agree, all records are
    compared. Returns one row per table that has a copy, with its ``content`` (sorted
    records), ``rows`` (the same with quantities), ``sent`` (file time, path and table
    number, by which the first copy is found), ``records`` and ``qty``.
    """
    table = ["source_path", "table_idx"]
    content = F.struct(*RECORD_CONTENT)
    mark = F.xxhash64(F.to_json(content, {"ignoreNullFields": "false"}))
    marks = (records.groupBy(*table)
             .agg(F.count(F.lit(1)).alias("records"), F.sum(mark.bitwiseAND(0x7FFFFFFF)).alias("low"),
                  F.sum(F.shiftrightunsigned(mark, 33)).alias("high")))
    shared = marks.groupBy("records", "low", "high").count().where("count > 1").drop("count")
    alike = marks.join(shared, ["records", "low", "high"], "left_semi").select(*table)
    # A table comes from one file, so its rows fit in one task.
    tables = (records.join(alike, table, "left_semi").groupBy(*table)
              .agg(F.array_sort(F.collect_list(F.struct(*RECORD_CONTENT, "closeout_qty"))).alias("rows"),
                   F.count(F.lit(1)).alias("records"), F.sum("closeout_qty").alias("qty")))
    times = files.select(F.col("path").alias("source_path"), "modified_at")
    return tables.join(times, "source_path").select(
        *table, F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in RECORD_CONTENT])).alias("content"),
        "rows", F.struct("modified_at", *table).alias("sent"), "records", "qty")


def resent_statement_tables(records: DataFrame, files: DataFrame) -> DataFrame:
    """Statement tables that were sent before, whatever their file name, format or quantities.

    One row per copy except the first, with the first copy's place, the copy's
    ``records`` and quantity (``extra_qty``), and whether quantities agree (``same_qty``).
    """
    copies = table_copies(records, files)
    firsts = copies.groupBy("content").agg(F.min("sent").alias("first"), F.min_by("rows", "sent").alias("first_rows"))
    return (copies.join(firsts, "content").where(F.col("sent") != F.col("first"))
            .select("source_path", "table_idx", F.col("first.source_path").alias("first_path"),
                    F.col("first.table_idx").alias("first_table_idx"), "records", F.col("qty").alias("extra_qty"),
                    (F.col("rows") == F.col("first_rows")).alias("same_qty")))


def statement_gaps(listing: DataFrame, failed: DataFrame) -> DataFrame:
    """Stretches of business days on which a desk has no usable statement.

    Business days are the dates on which any desk has one. They are numbered, and a
    gap lies where a desk's numbers jump, so days without statements are never listed
    one by one. ``listing`` and ``failed`` hold ``source_path``. Returns ``desk``,
    ``gap_start``, ``gap_end``, ``missed_days`` and ``failed``, the number of the
    desk's files of that time.
    """
    bad = failed.select("source_path", F.lit(True).alias("bad"))
    days = (listing.join(bad, "source_path", "left")
            .groupBy(folder_desk("source_path").alias("desk"), folder_date("source_path").alias("date"))
            .agg(F.count(F.lit(1)).alias("files"), F.max(F.col("bad").isNull()).cast("int").alias("covered"))
            .where(F.col("date").isNotNull()))
    # The calendar has one row per date, so a single task can number it.
    everything = Window.partitionBy(F.lit(0))
    calendar = (days.groupBy("date").agg(F.max("covered").alias("is_open"))
                .withColumn("day", F.sum("is_open").over(everything.orderBy("date")))
                .withColumn("last", F.max("day").over(everything)))
    dated = days.join(calendar, "date")
    ends = dated.groupBy("desk").agg(F.min(F.col("day") - F.col("is_open")).alias("before"),
                                     (F.max("last") + 1).alias("after"))
    covered = (dated.where("covered = 1").select("desk", "day")
               .unionByName(ends.select("desk", F.explode(F.array("before", "after")).alias("day"))))
    previous = F.lag("day").over(Window.partitionBy("desk").orderBy("day"))
    gaps = (covered.withColumn("previous", previous).where(F.col("day") - F.col("previous") > 1)
            .select("desk", (F.col("previous") + 1).alias("first"), (F.col("day") - 1).alias("final")))
    for number, name in (("first", "gap_start"), ("final", "gap_end")):
        gaps = gaps.join(calendar.where("is_open = 1").select(F.col("day").alias(number), F.col("date").alias(name)), number)
    inside = days.select(F.col("desk").alias("of"), "date", "files")
    return (gaps.join(inside, (F.col("desk") == F.col("of")) & F.col("date").between(F.col("gap_start"), F.col("gap_end")),
                      "left")
            .groupBy("desk", "gap_start", "gap_end", (F.col("final") - F.col("first") + 1).alias("missed_days"))
            .agg(F.coalesce(F.sum("files"), F.lit(0)).alias("failed")))


def judged_trades(table: pd.DataFrame) -> pd.DataFrame:
    """The false trades of one account sheet; see ``account_sheet_false_trades``.

    Running sums of the trades so far are kept with the row they were first reached
    at. A stretch adds up to a quantity where an earlier sum is that much lower.
    """
    total, trades, found = 0.0, 0, []
    reached: dict[int, dict[float, int]] = {0: {0.0: 0}}
    for row in table.sort_values("row_idx").itertuples():
        kind, summed = None, 0
        if row.no_quantity:
            kind = "no_quantity"
        elif row.judged:
            wanted = total - row.qty
            near = round(wanted / TOLERANCE)
            starts = [start for bucket in range(near - 1, near + 2) for value, start in reached.get(bucket, {}).items()
                      if abs(value - wanted) <= TOLERANCE * 1.001 and start < trades]
            summed = trades - min(starts, default=trades)
            kind = "total" if row.says_total or summed >= 2 else None
        if kind:
            found.append((row.source_path, row.table_idx, row.row_idx, kind, row.qty, summed))
        else:
            total, trades = total + row.qty, trades + 1
            reached.setdefault(round(total / TOLERANCE), {}).setdefault(total, trades)
    return pd.DataFrame(found, columns=["source_path", "table_idx", "row_idx", "kind", "qty", "summed"])


def account_sheet_false_trades(evaluated: DataFrame) -> DataFrame:
    """Rows of account sheets that only the filling of merged cells turned into trades.

    ``evaluated`` are body rows with every layout's verdict. A row without a quantity
    of its own is ``no_quantity``. A row that lacks its date and its market or product
    is a ``total`` if it says so, or if its quantity is the sum of at least two trades
    right above it, where other false trades don't count; ``summed`` is the largest
    such number of trades. All others are trades with merged cells.
    """
    def own(name: str) -> Column:
        return named("names", "cells", name)

    no_place = own("Market").isNull(), own("Product Name").isNull()
    judged = F.when(has_headers(["Month/Value Date"], "names"), own("Month/Value Date").isNull() & (no_place[0] | no_place[1])
                    ).otherwise(no_place[0] & no_place[1])
    says_total = F.exists("cells", lambda c: F.coalesce(F.lower(c).rlike("total|合计|合計"), F.lit(False)))
    rows = evaluated.where((F.col("winner") == "L4") & F.col("is_record")).select(
        *TABLE_KEY, "source_path", "row_idx", num("acct_qty").alias("qty"),
        own("Closeout Quantity").isNull().alias("no_quantity"), judged.alias("judged"), says_total.alias("says_total"))
    # A table comes from one file, so its rows fit in one task.
    return rows.groupBy(*TABLE_KEY).applyInPandas(
        judged_trades, "source_path string, table_idx int, row_idx long, kind string, qty double, summed long")


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Consolidated records that differ between two results of the same files.

    One row per record that only one of them has (``added``, ``removed``) or whose
    result columns differ (``changed``), with its quantity in both. Equal results
    give no rows.
    """
    def side(result: DataFrame, name: str) -> DataFrame:
        return result.select(*LINEAGE_COLUMNS, F.struct(*RESULT_COLUMNS).alias(name))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (side(before, "old").join(side(after, "new"), list(LINEAGE_COLUMNS), "full")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select(*LINEAGE_COLUMNS, "change", F.col("old.closeout_qty").alias("old_qty"),
                    F.col("new.closeout_qty").alias("new_qty")))


def judged_records(records: DataFrame, files: DataFrame, false_trades: DataFrame) -> DataFrame:
    """Consolidated records with the ``reason`` why they must not count; null for those that do.

    Of copies of a table in one batch folder only the latest counts, and the others'
    records are ``resent``. False trades of account sheets have their kind as reason.
    """
    table = ["source_path", "table_idx"]
    copies = table_copies(records, files).withColumn("batch", F.regexp_extract("source_path", "^(.*)/", 1))
    latest = copies.groupBy("batch", "content").agg(F.max("sent").alias("latest"))
    resent = (copies.join(latest, ["batch", "content"]).where(F.col("sent") != F.col("latest"))
              .select(*table, F.lit("resent").alias("resent")))
    kinds = false_trades.select(*LINEAGE_COLUMNS, "kind")
    return (records.join(resent, table, "left").join(kinds, list(LINEAGE_COLUMNS), "left")
            .withColumn("reason", F.coalesce("resent", "kind")).drop("resent", "kind"))


def row_fates(run: StatementRun) -> DataFrame:
    """Every decoded statement row with what became of it.

    ``header``; ``skipped`` (an empty row or table); ``unrecognised``; ``result``;
    ``dropped`` while records were cleaned; ``rejected`` by the layout that read its
    table; ``over_cap``; or ``above`` the first row that the layout reads.
    """
    is_read, is_cut = F.col("winner").isin("L3", "L4"), F.lit(False)
    for name, (reads, cuts) in layouts.rows_read(run.options.layout).items():
        is_read = is_read | ((F.col("winner") == name) & reads)
        is_cut = is_cut | ((F.col("winner") == name) & cuts)
    fate = (F.when(F.col("winner").isNull(), "unrecognised").when(F.col("is_record"), "dropped")
            .when(is_read, "rejected").when(is_cut, "over_cap").otherwise("above"))
    key = [*TABLE_KEY, "row_idx"]
    body = run.evaluated.select(*key, fate.alias("body_fate"))
    kept = run.result.select(*LINEAGE_COLUMNS, F.lit("result").alias("kept"))
    whole = F.when(F.col("row_idx") == 0, "header").otherwise(F.coalesce("kept", "body_fate", F.lit("skipped")))
    return (run.ingested.where(F.col("status") == "ok").join(body, key, "left").join(kept, list(LINEAGE_COLUMNS), "left")
            .select("source_path", "table_idx", "row_idx", "cells", whole.alias("fate")))
