"""The consolidation pipelines: statements, standard feeds and both together.

``StatementRun`` wires the operators into one plan and exposes every
intermediate frame, so the run reports reuse the decoded and shaped rows
instead of decoding again. Two frames are persisted (memory and disk): the
decoded rows, whose Python decoding should run once, and the body rows with
every layout's verdict, which feed the result and all three reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.operators import clean, feed as feed_ops, layouts, products, tables
from closeout_engine.operators.tables import TABLE_KEY
from closeout_engine.sources import decoders, statements

# Result columns in output order.
RESULT_COLUMNS = (
    "source_file", "product_name", "after_map_com_cd", "client_no", "com_type", "exch_cd",
    "com_cd", "contract_date", "counter_party", "traded_strike_price", "call_put", "closeout_qty",
)

# The earlier column order, without strike and call/put.
LEGACY_RESULT_COLUMNS = (
    "source_file", "product_name", "after_map_com_cd", "client_no", "com_cd", "exch_cd",
    "com_type", "contract_date", "counter_party", "closeout_qty",
)

LINEAGE_COLUMNS = ("source_path", "table_idx", "row_idx")

UNRECOGNISED = "unrecognised"


@dataclass(frozen=True)
class ConsolidateOptions:
    layout: layouts.LayoutOptions = field(default_factory=layouts.LayoutOptions)
    clean: clean.CleanOptions = field(default_factory=clean.CleanOptions)
    result_columns: tuple[str, ...] = RESULT_COLUMNS
    # Encodings tried in turn for delimited files.
    encodings: tuple[str, ...] = tuple(decoders.DEFAULT_ENCODINGS)
    # Paths of statement files: the batch folder, then the file name.
    batch_pattern: str = statements.BATCH_PATH_PATTERN


def legacy_options() -> ConsolidateOptions:
    """The earlier behaviour: no year-month split, no fill-down, no exchange
    alias, option dates normalised, no strike columns, old column order."""
    return ConsolidateOptions(
        layout=layouts.LayoutOptions(split_year_month=False, fill_merged_cells=False),
        clean=clean.CleanOptions(exchange_aliases={}, normalize_option_dates=True),
        result_columns=LEGACY_RESULT_COLUMNS,
    )


def with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.substring_index("source_path", "/", -1))


def finish_records(records: DataFrame, lookup: DataFrame, options: ConsolidateOptions) -> DataFrame:
    """Clean and enrich layout or feed records (quantities still text)."""
    cleaned = clean.clean_records(records, options.clean)
    return products.enrich_products(cleaned, lookup)


class StatementRun:
    """One consolidation of a landing area: decoded rows to result and reports."""

    def __init__(self, files: DataFrame, page_tables: DataFrame | None, spec: DataFrame,
                 options: ConsolidateOptions | None = None):
        self.files = files
        self.page_tables = page_tables
        self.spec = spec
        self.options = options or ConsolidateOptions()

    def release(self) -> None:
        """Free the persisted frames. The run's frames stay usable, but decode again."""
        for name in ("evaluated", "ingested"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def listing(self) -> DataFrame:
        return statements.scan_statement_files(self.files, self.options.batch_pattern)

    @cached_property
    def ingested(self) -> DataFrame:
        return (statements.ingest_statements(self.files, self.page_tables, self.options.encodings,
                                             self.options.batch_pattern)
                .persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def cells(self) -> DataFrame:
        return tables.blank_to_null(self.ingested.where(F.col("status") == "ok"))

    @cached_property
    def body(self) -> DataFrame:
        return tables.drop_empty_rows_and_tables(tables.promote_header(self.cells))

    @cached_property
    def evaluated(self) -> DataFrame:
        """Body rows with every layout's verdict; the frame all outputs share."""
        return layouts.evaluate_layouts(self.body, self.options.layout).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def markers(self) -> DataFrame:
        return layouts.locate_marker_row(self.evaluated, list(self.options.layout.marker_words))

    @cached_property
    def records(self) -> DataFrame:
        """Records of the winning layout per table, quantities still text."""
        return layouts.chosen_records(self.evaluated, self.options.layout)

    @cached_property
    def lookup(self) -> DataFrame:
        return products.product_lookup(self.spec)

    @cached_property
    def enriched(self) -> DataFrame:
        return finish_records(with_source_file(self.records), self.lookup, self.options)

    @cached_property
    def result(self) -> DataFrame:
        """The consolidated records: lineage first, then the result columns."""
        cols = list(LINEAGE_COLUMNS) + list(self.options.result_columns)
        return self.enriched.select(*cols)

    # ------------------------------------------------------------------ reports

    @cached_property
    def table_outcomes(self) -> DataFrame:
        """Per table: winning layout and record count, or unrecognised, and
        rows lost past the marker-layout row cap."""
        cut = F.lit(False)
        for name, (_, is_cut) in layouts.rows_read(self.options.layout).items():
            cut = cut | ((F.col("winner") == name) & is_cut)
        return (self.evaluated.groupBy(*TABLE_KEY)
                .agg(F.first("source_path").alias("source_path"),
                     F.first("winner").alias("winner"),
                     F.count_if("is_record").alias("records"),
                     F.count_if(cut).alias("rows_cut"))
                .select("file_id", "source_path", "table_idx",
                        F.coalesce("winner", F.lit(UNRECOGNISED)).alias("layout"),
                        F.col("records").cast("long").alias("records"),
                        F.col("rows_cut").cast("long").alias("rows_cut")))

    @cached_property
    def file_flags(self) -> DataFrame:
        """Per file: worst decode status, and whether it has a table or a record."""
        status = self.ingested.select(
            "file_id", F.when(F.col("status") != "ok", F.col("status")).alias("bad_status"),
            F.lit(False).alias("has_table"), F.lit(False).alias("has_record"))
        has_table = self.evaluated.select("file_id", F.lit(None).cast("string").alias("bad_status"),
                                     F.lit(True).alias("has_table"), F.lit(False).alias("has_record"))
        has_record = self.records.select("file_id", F.lit(None).cast("string").alias("bad_status"),
                                         F.lit(False).alias("has_table"), F.lit(True).alias("has_record"))
        return (status.unionByName(has_table).unionByName(has_record)
                .groupBy("file_id")
                .agg(F.max("bad_status").alias("bad_status"), F.max("has_table").alias("has_table"),
                     F.max("has_record").alias("has_record")))

    @cached_property
    def failed_files(self) -> DataFrame:
        """In-scope files without any record, with the reason."""
        flags = self.file_flags
        joined = self.listing.join(flags, "file_id", "left")
        reason = (F.when(F.col("bad_status").isNotNull(), F.col("bad_status"))
                  .when(~F.coalesce("has_table", F.lit(False)), F.lit("no_table"))
                  .otherwise(F.lit(UNRECOGNISED)))
        return (joined.where(~F.coalesce("has_record", F.lit(False)))
                .select("file_id", "source_path", "source_file", "batch", reason.alias("reason")))

    @cached_property
    def run_summary(self) -> DataFrame:
        """One row: files found, tables parsed, files failed, result rows."""
        parts = [
            self.listing.select(F.lit("files_found").alias("metric")),
            self.table_outcomes.where(F.col("layout") != UNRECOGNISED).select(F.lit("tables_parsed").alias("metric")),
            self.failed_files.select(F.lit("files_failed").alias("metric")),
            self.result.select(F.lit("result_rows").alias("metric")),
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        names = ["files_found", "tables_parsed", "files_failed", "result_rows"]
        return union.agg(*[F.count_if(F.col("metric") == n).cast("long").alias(n) for n in names])


def consolidate_statements(files: DataFrame, page_tables: DataFrame | None, spec: DataFrame,
                           options: ConsolidateOptions | None = None) -> StatementRun:
    return StatementRun(files, page_tables, spec, options)


# --------------------------------------------------------------------------- feeds

FEED_RESULT_PREFIX = ("feed_file", "line_no")


class FeedRun:
    """Consolidation of standard-layout feeds from each file's latest delivery."""

    def __init__(self, feed: DataFrame, spec: DataFrame, options: ConsolidateOptions | None = None):
        self.feed = feed
        self.spec = spec
        self.options = options or ConsolidateOptions()

    @cached_property
    def current(self) -> DataFrame:
        return feed_ops.current_feed_lines(self.feed)

    @cached_property
    def records(self) -> DataFrame:
        return feed_ops.feed_records(self.current)

    @cached_property
    def lookup(self) -> DataFrame:
        return products.product_lookup(self.spec)

    @cached_property
    def enriched(self) -> DataFrame:
        return finish_records(self.records, self.lookup, self.options)

    @cached_property
    def result(self) -> DataFrame:
        return self.enriched.select(*FEED_RESULT_PREFIX, *self.options.result_columns)

    @cached_property
    def quarantine(self) -> DataFrame:
        return feed_ops.quarantine_feed_rows(self.current)


def consolidate_standard_feed(feed: DataFrame, spec: DataFrame,
                              options: ConsolidateOptions | None = None) -> FeedRun:
    return FeedRun(feed, spec, options)


def project_result(statement_run: StatementRun, feed_run: FeedRun) -> DataFrame:
    """Statement and feed records together in result order, lineage last."""
    cols = list(statement_run.options.result_columns) + list(LINEAGE_COLUMNS)
    statements_part = statement_run.enriched.select(*cols)
    feed_part = feed_run.enriched.select(*cols)
    return statements_part.unionByName(feed_part)
