"""Named jobs: each takes a session and an input folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
folder's Parquet tables (``statement_files``, ``page_tables``,
``contract_spec``, ``closeout_feed``), runs one plan and returns its result
lazily, with the columns documented on the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.functions.codes import with_contract_month_code, with_product_root
from closeout_engine.operators import clean, column_roles, components, feed as feed_ops, layouts, products, tables
from closeout_engine.plans import consolidate, controls, reports
from closeout_engine.plans.inputs import CLOSEOUT_FEED, STATEMENT_FILES, Inputs, table_path
from closeout_engine.session import scratch_folder
from closeout_engine.sinks import merged_csv
from closeout_engine.sinks.delivery_table import DeliveryTable
from closeout_engine.sources import encodings, statements
from closeout_engine.streaming import feeds as stream_feeds, statements as stream_statements


def statement_run(spark: SparkSession, folder: str,
                  options: consolidate.ConsolidateOptions | None = None) -> consolidate.StatementRun:
    inp = Inputs(spark, folder)
    return consolidate.consolidate_statements(inp.statement_files, inp.page_tables, inp.contract_spec, options)


def feed_run(spark: SparkSession, folder: str) -> consolidate.FeedRun:
    inp = Inputs(spark, folder)
    return consolidate.consolidate_standard_feed(inp.closeout_feed, inp.contract_spec)


# Reading settings that are considered but not in use: Big5 before GBK, lower-case headers,
# less filling of merged cells, and check sheets without a marker row.
PROPOSED_SETTINGS = consolidate.ConsolidateOptions(
    encodings=("utf-8", "big5", "gbk", "gb2312", "latin1"),
    layout=layouts.LayoutOptions(
        header_spellings=(*tables.HEADER_SPELLINGS, ("qty", "QTY"), ("product", "PRODUCT"), ("month", "MONTH")),
        fill_columns=("Account Number", "Market"),
        header_sheets=(layouts.HeaderSheet("check_header", tables.MARKER_WORDS["L1"]),)))


# --------------------------------------------------------------------------- whole pipelines

def consolidate_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-scope statement file as one enriched close-out table.

    Columns: source_path, table_idx, row_idx, then the twelve result columns.
    """
    return statement_run(spark, folder).result


def consolidate_statements_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidation with the earlier behaviour switches; lineage last."""
    run = statement_run(spark, folder, consolidate.legacy_options())
    cols = list(consolidate.LEGACY_RESULT_COLUMNS) + list(consolidate.LINEAGE_COLUMNS)
    return run.enriched.select(*cols)


def consolidate_standard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-layout feeds from each file's latest delivery, cleaned and enriched."""
    return feed_run(spark, folder).result


def project_result(spark: SparkSession, folder: str) -> DataFrame:
    """Statements and feeds together in the uniform result layout."""
    return consolidate.project_result(statement_run(spark, folder), feed_run(spark, folder))


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current feed lines the consolidation drops, with the reason."""
    return feed_run(spark, folder).quarantine.drop("business_date")


# --------------------------------------------------------------------------- sources

def scan_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return statements.scan_statement_files(Inputs(spark, folder).statement_files)


def ingest_statements(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return (statements.ingest_statements(inp.statement_files, inp.page_tables)
            .select("file_id", "source_path", "format", "status", "table_idx", "row_idx", "cells", "is_num"))


def ingest_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return statements.ingest_delimited(Inputs(spark, folder).statement_files)


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return statements.ingest_workbooks(Inputs(spark, folder).statement_files)


def ingest_pdf_tables(spark: SparkSession, folder: str) -> DataFrame:
    return statements.ingest_pdf_tables(Inputs(spark, folder).statement_files)


def csv_decode_choices(spark: SparkSession, folder: str) -> DataFrame:
    return statements.csv_decode_choices(Inputs(spark, folder).statement_files)


def scan_contract_spec(spark: SparkSession, folder: str) -> DataFrame:
    return products.scan_contract_spec(Inputs(spark, folder).contract_spec)


# --------------------------------------------------------------------------- table shaping

def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).cells.select("file_id", "table_idx", "row_idx", "cells", "is_num")


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    return tables.promote_header(run.cells).select(
        "file_id", "table_idx", "row_idx", "header", "cells", "is_num")


def drop_empty_rows_and_tables(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).body.select(
        "file_id", "table_idx", "row_idx", "body_idx", "header", "cells", "is_num")


def resolve_column_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return tables.resolve_column_aliases(statement_run(spark, folder).body)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    body = statement_run(spark, folder).body
    account_sheets = body.where(tables.has_headers(tables.ACCOUNT_SHEET_HEADERS))
    return tables.forward_fill(account_sheets).select(
        "file_id", "table_idx", "row_idx", "body_idx", "cells")


def locate_marker_row(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).markers


def rows_after_marker(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.rows_after_marker(statement_run(spark, folder).evaluated).select(
        "file_id", "table_idx", "layout", "body_idx", "row_idx")


# --------------------------------------------------------------------------- layouts

def _layout(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run = statement_run(spark, folder)
    return layouts.layout_records(run.evaluated, name, run.options.layout)


def extract_check_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _layout(spark, folder, "L1").select(
        "file_id", "table_idx", "row_idx", "exch_cd", "com_cd", "contract_date", "closeout_qty")


def extract_exchange_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _layout(spark, folder, "L2").select(
        "file_id", "table_idx", "row_idx", "exch_cd", "com_cd", "contract_date", "com_type", "closeout_qty")


def extract_product_qty(spark: SparkSession, folder: str) -> DataFrame:
    return _layout(spark, folder, "L3").select(
        "file_id", "table_idx", "row_idx", "client_no", "com_cd", "month", "closeout_qty")


def extract_account_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _layout(spark, folder, "L4").select(
        "file_id", "table_idx", "row_idx", "client_no", "exch_cd", "com_cd", "month_value_date", "closeout_qty")


def extract_standard(spark: SparkSession, folder: str) -> DataFrame:
    return _layout(spark, folder, "L5").select(
        "file_id", "table_idx", "row_idx", *layouts.STANDARD_FIELDS)


def choose_layout(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).records.select(
        "file_id", "table_idx", "row_idx", "layout", "client_no", "com_type", "exch_cd", "com_cd",
        "contract_date", "month", "month_value_date", "counter_party", "traded_strike_price",
        "call_put", "closeout_qty")


def compose_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and composed year-month of every check-sheet row read."""
    run = statement_run(spark, folder)
    rows = run.evaluated.where(layouts.after_marker("L1", run.options.layout.max_rows))
    year_text, month_text, year_month = layouts.check_sheet_year_month()
    return rows.select("file_id", "table_idx", "row_idx", year_text.alias("year_text"),
                       month_text.alias("month_text"), year_month.alias("year_month"))


# --------------------------------------------------------------------------- cleaning

def union_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement records and current feed lines, text as delivered."""
    run = statement_run(spark, folder)
    stmt = run.records.select(
        "source_path", "table_idx", "row_idx", "layout", *layouts.RECORD_FIELDS)
    feed = feed_run(spark, folder).records.select(
        "source_path", "table_idx", "row_idx", "layout", *layouts.STANDARD_FIELDS)
    return clean.union_statements(stmt, feed).select(
        "source_path", "table_idx", "row_idx", "layout", *layouts.RECORD_FIELDS)


def drop_blank_records(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_blank_records(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "com_cd", "closeout_qty")


def coerce_quantity(spark: SparkSession, folder: str) -> DataFrame:
    kept = clean.coerce_quantity(clean.drop_blank_records(union_statements(spark, folder)))
    return kept.select("source_path", "table_idx", "row_idx", "closeout_qty")


def stamp_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    return clean.stamp_counterparty(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "counter_party")


def alias_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return clean.alias_exchange(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "exch_cd")


def classify_instrument(spark: SparkSession, folder: str) -> DataFrame:
    return clean.classify_instrument(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "com_type")


def merge_client_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.merge_client_columns(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "client_no")


def coalesce_contract_date(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coalesce_contract_date(union_statements(spark, folder)).select(
        "source_path", "table_idx", "row_idx", "contract_date")


def normalize_futures_dates(spark: SparkSession, folder: str) -> DataFrame:
    df = clean.coalesce_contract_date(clean.classify_instrument(union_statements(spark, folder)))
    return clean.normalize_futures_dates(df).select(
        "source_path", "table_idx", "row_idx", "com_type", "contract_date")


def product_root_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delivered product code with its product root."""
    codes = union_statements(spark, folder).select("com_cd").distinct()
    return with_product_root(codes, "com_cd", "root")


def contract_month_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct feed contract-date spelling with its contract code."""
    dates = Inputs(spark, folder).closeout_feed.select("contract_date").distinct()
    return with_contract_month_code(dates, "contract_date", "code")


# --------------------------------------------------------------------------- specification

def unpivot_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return products.unpivot_aliases(scan_contract_spec(spark, folder))


def latest_alias(spark: SparkSession, folder: str) -> DataFrame:
    return products.latest_alias(unpivot_aliases(spark, folder))


def unreachable_spec_keys(spark: SparkSession, folder: str) -> DataFrame:
    return products.unreachable_spec_keys(latest_alias(spark, folder))


def spec_alias_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return products.spec_alias_conflicts(unpivot_aliases(spark, folder))


def enrich_products(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    stmt = run.enriched.select("source_path", "table_idx", "row_idx", "exch_cd", "com_cd",
                               "product_name", "after_map_com_cd")
    feed = feed_run(spark, folder).enriched.select("source_path", "table_idx", "row_idx", "exch_cd",
                                                   "com_cd", "product_name", "after_map_com_cd")
    return stmt.unionByName(feed)


# --------------------------------------------------------------------------- run reports

def table_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).table_outcomes.select(
        "source_path", "table_idx", "layout", "records", "rows_cut")


def failed_files(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).failed_files.select("source_path", "source_file", "reason")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return statement_run(spark, folder).run_summary



# --------------------------------------------------------------------------- analytics

def client_contract_closeouts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_contract_closeouts(project_result(spark, folder))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_products(project_result(spark, folder))


def closeout_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.closeout_rollup(project_result(spark, folder))


def duplicate_closeout_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_closeout_records(project_result(spark, folder))


def daily_closeouts_by_desk(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    return reports.daily_closeouts_by_desk(run.listing, run.failed_files, run.result)


def top_clients_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_clients_by_quantity(project_result(spark, folder))


def client_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_spelling_variants(project_result(spark, folder))


def option_strike_checks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.option_strike_checks(project_result(spark, folder))


def layout_drift_by_desk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.layout_drift_by_desk(statement_run(spark, folder).table_outcomes)


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.header_inventory(statement_run(spark, folder).evaluated)


def layout_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    return layouts.rejected_rows(run.evaluated, run.options.layout).select(
        "source_path", "table_idx", "row_idx", "layout", "cells")


def contract_date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    records = clean.coerce_quantity(clean.drop_blank_records(union_statements(spark, folder)))
    records = clean.coalesce_contract_date(clean.classify_instrument(records))
    return reports.contract_date_parse_failures(
        records.withColumnRenamed("contract_date", "raw_date"))


def misread_contract_months(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["statement_date", "com_cd", "closeout_qty", "contract_date", "month", "month_value_date"]
    stmt = statement_run(spark, folder).records.withColumn("statement_date", controls.folder_date("source_path"))
    feed = feed_run(spark, folder).records.withColumn("statement_date", F.col("business_date"))
    records = clean.coerce_quantity(clean.drop_blank_records(
        clean.union_statements(stmt.select(columns), feed.select(columns))))
    records = clean.coalesce_contract_date(clean.classify_instrument(records))
    return reports.misread_contract_months(records.withColumnRenamed("contract_date", "raw_date"))


def late_feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_feed_deliveries(Inputs(spark, folder).closeout_feed)


def feed_delivery_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_delivery_diffs(Inputs(spark, folder).closeout_feed)


def feed_line_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_line_history(Inputs(spark, folder).closeout_feed)


def spec_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spec_coverage(scan_contract_spec(spark, folder), project_result(spark, folder))


def approx_distinct_clients_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_clients_per_product(project_result(spark, folder))


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_quantity_quantiles(project_result(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_heavy_products(project_result(spark, folder))


def spec_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    clean_spec = scan_contract_spec(spark, folder)
    return components.spec_alias_groups(clean_spec, products.unpivot_aliases(clean_spec))


def suggest_spec_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.suggest_spec_matches(project_result(spark, folder),
                                        products.product_lookup(Inputs(spark, folder).contract_spec))


# --------------------------------------------------------------------------- controls

def feed_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return controls.feed_totals_as_of(Inputs(spark, folder).closeout_feed)


def reconcile_statements_with_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return controls.reconcile_statements_with_feeds(statement_run(spark, folder).result,
                                                    feed_run(spark, folder).enriched)


def resent_statement_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    return controls.resent_statement_tables(run.result, run.files)


def statement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    run = statement_run(spark, folder)
    return controls.statement_gaps(run.listing, run.failed_files)


def account_sheet_false_trades(spark: SparkSession, folder: str) -> DataFrame:
    return controls.account_sheet_false_trades(statement_run(spark, folder).evaluated)


def closeouts_counted_once(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the statement close-outs with every trade counted once to ``closeouts``.

    The records left out go to ``taken_out``, with their reason, and are returned.
    """
    out = out_folder or scratch_folder(spark, "counted-once")
    run = statement_run(spark, folder)
    # Copies are found in several passes over the records, which should be cleaned only once.
    records = run.result.persist()
    judged = controls.judged_records(records, run.files, controls.account_sheet_false_trades(run.evaluated)).persist()
    judged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/closeouts")
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/taken_out")
    judged.unpersist()
    records.unpersist()
    return spark.read.parquet(f"{out}/taken_out").select(*consolidate.LINEAGE_COLUMNS, "reason", "closeout_qty")


def statement_row_ledger(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """How many decoded rows of each statement table met which fate.

    Rows that didn't reach the result are written to ``lost_rows`` with their cells.
    """
    out = out_folder or scratch_folder(spark, "row-ledger")
    fates = controls.row_fates(statement_run(spark, folder)).persist()
    fates.where(~F.col("fate").isin("result", "header")).write.parquet(f"{out}/lost_rows")
    return fates.groupBy("source_path", "table_idx", "fate").agg(F.count(F.lit(1)).alias("row_count"))


def misread_encodings(spark: SparkSession, folder: str) -> DataFrame:
    return encodings.misread_encodings(Inputs(spark, folder).statement_files)


def preview_settings_change(spark: SparkSession, folder: str,
                            settings: consolidate.ConsolidateOptions = PROPOSED_SETTINGS) -> DataFrame:
    """Every statement record that other reading settings would add, remove or change."""
    return controls.changed_records(statement_run(spark, folder).result, statement_run(spark, folder, settings).result)


def learn_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return column_roles.learn_column_roles(statement_run(spark, folder).evaluated)


# --------------------------------------------------------------------------- outputs and streams

def write_merged_csv(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write merged_result.csv for the folder's statements; return it read back."""
    out_folder = out_folder or scratch_folder(spark, "merged-result")
    run = statement_run(spark, folder)
    path = merged_csv.write_merged_csv(run.result, out_folder, consolidate.RESULT_COLUMNS)
    return merged_csv.read_merged_csv(spark, path, consolidate.RESULT_COLUMNS)


def run_statements(spark: SparkSession, folder: str, out_folder: str) -> dict[str, str]:
    """The full statement job: merged CSV plus the three run reports as tables."""
    run = statement_run(spark, folder)
    paths = {"merged_result": merged_csv.write_merged_csv(run.result, out_folder, consolidate.RESULT_COLUMNS)}
    for name in ("table_outcomes", "failed_files", "run_summary"):
        path = f"{out_folder.rstrip('/')}/{name}"
        getattr(run, name).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def run_standard_feed(spark: SparkSession, folder: str, out_folder: str) -> dict[str, str]:
    """The feed job: result partitioned by business date, quarantine beside it."""
    run = feed_run(spark, folder)
    base = out_folder.rstrip("/")
    result = run.enriched.select(*consolidate.FEED_RESULT_PREFIX, *run.options.result_columns, "business_date")
    result.write.mode("overwrite").partitionBy("business_date").parquet(f"{base}/closeouts")
    run.quarantine.write.mode("overwrite").partitionBy("business_date").parquet(f"{base}/quarantine")
    return {"closeouts": f"{base}/closeouts", "quarantine": f"{base}/quarantine"}


def incremental_statement_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Consolidate newly landed statement files run by run from persisted state.

    Runs once over what is new and then again (finding nothing new), as a
    scheduler would; returns the result table after the last run.
    """
    inp = Inputs(spark, folder)
    ingest = stream_statements.IncrementalIngest(spark, state or scratch_folder(spark, "incremental-ingest"))
    schema = stream_statements.result_schema(inp.statement_files, inp.page_tables, inp.contract_spec)
    for _ in range(2):
        ingest.run(inp.statement_files, inp.page_tables, inp.contract_spec)
    return ingest.result(schema)


def stream_statement_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    root = root or scratch_folder(spark, "statement-stream")
    schema = stream_statements.result_schema(inp.statement_files, inp.page_tables, inp.contract_spec)
    result_path, _ = stream_statements.stream_statement_files(
        spark, table_path(folder, STATEMENT_FILES), inp.page_tables, inp.contract_spec, root)
    return stream_statements.read_batches(spark, result_path, schema).select(*schema.fieldNames())


def upsert_feed_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge feed deliveries into a keyed table: older deliveries first, then
    every delivery, then every delivery again (a replay that changes nothing)."""
    inp = Inputs(spark, folder)
    feed = inp.closeout_feed
    table = DeliveryTable(spark, root or scratch_folder(spark, "feed-upsert"),
                          products.product_lookup(inp.contract_spec))
    older = feed.join(F.broadcast(feed_ops.latest_deliveries(feed)), ["feed_file", "received_at"], "left_anti")
    for batch in (older, feed, feed):
        table.merge(batch)
    return table.current()


def stream_feed_closeouts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    table = stream_feeds.stream_feed_closeouts(
        spark, table_path(folder, CLOSEOUT_FEED), products.product_lookup(inp.contract_spec),
        root or scratch_folder(spark, "feed-stream"))
    return table.current().drop("received_at")


def stream_feed_daily_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    totals_path, _ = stream_feeds.stream_feed_daily_totals(
        spark, table_path(folder, CLOSEOUT_FEED), products.product_lookup(inp.contract_spec),
        root or scratch_folder(spark, "feed-daily-totals"))
    schema = "business_date date, exch_cd string, after_map_com_cd string, lines bigint, total_qty double"
    return stream_statements.read_batches(spark, totals_path, schema).where("lines > 0").select(
        "business_date", "exch_cd", "after_map_com_cd", "lines", "total_qty")


def stream_feed_dedupe(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    out = stream_feeds.stream_feed_dedupe(spark, table_path(folder, CLOSEOUT_FEED),
                                          root or scratch_folder(spark, "feed-dedupe"))
    schema = Inputs(spark, folder).closeout_feed.schema
    return stream_statements.read_batches(spark, out, schema).select(*schema.fieldNames())
