"""The statement layouts, built in or given by options, and the choice between them.

Each layout is data: a test for whether a body row yields a record, and the
record fields it yields. ``evaluate_layouts`` computes every layout's test on
every body row in one pass. Table-level facts (marker rows, merged-cell
fill, which layouts yield anything) are window expressions over the table,
all sharing the hash partitioning by table key that header promotion
already created, so choosing layouts adds no shuffle.

Per table the first layout in priority order that yields any row wins; a
layout whose header or marker matches but which yields nothing falls
through to the next.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout_engine.functions.codes import compose_year_month
from closeout_engine.functions.text import cell, named, num
from closeout_engine.operators import tables
from closeout_engine.operators.tables import TABLE_KEY, has_headers, resolved_header

# Text fields of a close-out record, in record order.
RECORD_FIELDS = [
    "client_no", "com_type", "exch_cd", "com_cd", "contract_date", "month",
    "month_value_date", "counter_party", "traded_strike_price", "call_put", "closeout_qty",
]

# The nine header names of the standard layout.
STANDARD_FIELDS = [
    "client_no", "com_type", "exch_cd", "com_cd", "contract_date", "counter_party",
    "traded_strike_price", "call_put", "closeout_qty",
]

# Candidate layouts in priority order.
LAYOUT_PRIORITY = ["L3", "L4", "L1", "L2", "L5"]

# Built-in layouts read below a marker row.
MARKER_LAYOUTS = ["L1", "L2"]

LINEAGE = ["file_id", "source_path", "table_idx", "row_idx", "body_idx"]

# Minimum table width of the marker layouts.
MARKER_LAYOUT_WIDTH = 7

# Account-sheet columns read by layout L4, by the helper column that holds them.
ACCOUNT_FIELDS = {
    "acct_client": "Account Number",
    "acct_market": "Market",
    "acct_product": "Product Name",
    "acct_month": "Month/Value Date",
    "acct_qty": "Closeout Quantity",
}


@dataclass(frozen=True)
class MarkerSheet:
    """A further statement format, whose records follow a row with all marker ``words``.

    ``cells`` pairs record fields with cell positions counted from 0. A row is a
    record when its exchange, product and quantity cells (those that are listed) are
    filled and the quantity is a number. ``name`` is a plain word that no other
    layout has.
    """

    name: str
    words: tuple[str, ...]
    cells: tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class HeaderSheet:
    """A check sheet with its marker ``words`` in the header instead of a body row.

    Its body rows are read as those below the marker row of a check sheet.
    """

    name: str
    words: tuple[str, ...]


@dataclass(frozen=True)
class LayoutOptions:
    """What statement tables may look like.

    ``fill_columns`` are the account-sheet columns whose merged cells are filled, and
    ``header_spellings`` other names of columns, which all layouts accept.
    ``marker_sheets`` are formats tried after the built-in ones and before the standard
    layout, ``header_sheets`` formats tried last.
    """

    split_year_month: bool = True
    fill_merged_cells: bool = True
    max_rows: int | None = tables.DEFAULT_MAX_ROWS
    fill_columns: tuple[str, ...] = tuple(ACCOUNT_FIELDS.values())
    header_spellings: tuple[tuple[str, str], ...] = tables.HEADER_SPELLINGS
    marker_sheets: tuple[MarkerSheet, ...] = ()
    header_sheets: tuple[HeaderSheet, ...] = ()

    @property
    def marker_words(self) -> dict[str, tuple[str, ...]]:
        """The marker words of every layout that is read below a marker row."""
        return tables.MARKER_WORDS | {sheet.name: sheet.words for sheet in self.marker_sheets}

    @property
    def priority(self) -> list[str]:
        *first, standard = LAYOUT_PRIORITY
        return [*first, *(sheet.name for sheet in self.marker_sheets), standard,
                *(sheet.name for sheet in self.header_sheets)]


@dataclass(frozen=True)
class Layout:
    name: str
    yields: Column
    fields: dict[str, Column]


def marker_column(layout: str) -> str:
    return f"marker_{layout}"


def check_sheet_year_month(cells: str = "cells", is_num: str = "is_num") -> tuple[Column, Column, Column]:
    """Year text, month text (a one-digit stored-number month padded to two)
    and their composed year-month, from cells 3 and 4 of a check sheet."""
    year_text = cell(cells, 3)
    raw_month = cell(cells, 4)
    month_is_num = F.coalesce(F.get(F.col(is_num), F.lit(4)), F.lit(False))
    month_text = F.when(month_is_num & (F.length(raw_month) == 1), F.concat(F.lit("0"), raw_month)).otherwise(raw_month)
    return year_text, month_text, compose_year_month(year_text, month_text)


def _stored_zero(i: int) -> Column:
    return F.coalesce(F.get(F.col("is_num"), F.lit(i)) & (num(cell("cells", i)) == F.lit(0.0)), F.lit(False))


def after_marker(layout: str, max_rows: int | None) -> Column:
    """True for body rows after the table's marker row, within the row cap."""
    m = F.col(marker_column(layout))
    cond = m.isNotNull() & (F.col("body_idx") > m)
    if max_rows is not None:
        cond = cond & (F.col("body_idx") <= m + F.lit(max_rows))
    return F.coalesce(cond, F.lit(False))


def beyond_cap(layout: str, max_rows: int | None) -> Column:
    """True for body rows past the row cap of a marker layout."""
    if max_rows is None:
        return F.lit(False)
    m = F.col(marker_column(layout))
    return F.coalesce(m.isNotNull() & (F.col("body_idx") > m + F.lit(max_rows)), F.lit(False))


def rows_read(options: LayoutOptions) -> dict[str, tuple[Column, Column]]:
    """For every layout with a row cap, which body rows it reads and which lie past the cap."""
    reach = {name: (after_marker(name, options.max_rows), beyond_cap(name, options.max_rows))
             for name in options.marker_words}
    within = F.lit(True) if options.max_rows is None else F.col("body_idx") <= options.max_rows
    return reach | {sheet.name: (within, ~within) for sheet in options.header_sheets}


def product_qty_layout() -> Layout:
    """L3: headers ``PRODUCT`` and ``QTY``; no exchange. Needs a parseable
    quantity; the client is ``ACCOUNT``, else ``CLIENT``."""
    qty = named("names", "cells", "QTY")
    return Layout("L3", has_headers(["QTY", "PRODUCT"], "names") & qty.isNotNull() & num(qty).isNotNull(), {
        "client_no": F.coalesce(named("names", "cells", "ACCOUNT"), named("names", "cells", "CLIENT")),
        "com_cd": named("names", "cells", "PRODUCT"),
        "month": named("names", "cells", "MONTH"),
        "closeout_qty": qty,
    })


def account_sheet_layout() -> Layout:
    """L4: account sheets, read from the merged-cell-filled columns."""
    c = {k: F.col(k) for k in ACCOUNT_FIELDS}
    ok = (has_headers(tables.ACCOUNT_SHEET_HEADERS, "names") & c["acct_market"].isNotNull()
          & c["acct_product"].isNotNull() & num(c["acct_qty"]).isNotNull())
    return Layout("L4", ok, {
        "client_no": c["acct_client"],
        "exch_cd": c["acct_market"],
        "com_cd": c["acct_product"],
        "month_value_date": c["acct_month"],
        "closeout_qty": c["acct_qty"],
    })


def check_sheet_layout(options: LayoutOptions, name: str = "L1", is_read: Column | None = None) -> Layout:
    """L1: rows below the 市场/商品/平仓量 marker of a 7+ column table, or those that ``is_read`` tells.

    Exchange cell 1, product cell 2, quantity cell 6; the month joins year
    cell 3 and month cell 4 (or is cell 3 alone without ``split_year_month``).
    A stored-number zero quantity is rejected; text ``0`` is kept.
    """
    qty = cell("cells", 6)
    if is_read is None:
        is_read = after_marker(name, options.max_rows)
    ok = (is_read & (F.size("cells") >= MARKER_LAYOUT_WIDTH)
          & cell("cells", 1).isNotNull() & cell("cells", 2).isNotNull() & qty.isNotNull()
          & ~qty.isin("nan", "-") & ~_stored_zero(6) & num(qty).isNotNull())
    if options.split_year_month:
        year_text, month_text, year_month = check_sheet_year_month()
        ok = ok & year_text.isNotNull() & month_text.isNotNull() & year_month.isNotNull()
        contract_date = year_month
    else:
        contract_date = cell("cells", 3)
    return Layout(name, F.coalesce(ok, F.lit(False)), {
        "exch_cd": cell("cells", 1),
        "com_cd": cell("cells", 2),
        "contract_date": contract_date,
        "closeout_qty": qty,
    })


def exchange_sheet_layout(options: LayoutOptions) -> Layout:
    """L2: futures rows below the 交易所/產品 marker of a 7+ column table.

    Exchange cell 0, product cell 2, month cell 3 (``-`` means none),
    quantity cell 6; text ``0`` and stored zeros are rejected, ``0.0`` kept.
    """
    qty = cell("cells", 6)
    date = cell("cells", 3)
    ok = (after_marker("L2", options.max_rows) & (F.size("cells") >= MARKER_LAYOUT_WIDTH)
          & cell("cells", 0).isNotNull() & cell("cells", 2).isNotNull() & qty.isNotNull()
          & ~qty.isin("nan", "-", "0") & ~_stored_zero(6) & num(qty).isNotNull())
    return Layout("L2", F.coalesce(ok, F.lit(False)), {
        "exch_cd": cell("cells", 0),
        "com_cd": cell("cells", 2),
        "contract_date": F.when(date != F.lit("-"), date),
        "com_type": F.lit("F"),
        "closeout_qty": qty,
    })


def marker_sheet_layout(sheet: MarkerSheet, options: LayoutOptions) -> Layout:
    """A format given by options; see ``MarkerSheet``."""
    fields = {name: cell("cells", position) for name, position in sheet.cells}
    ok = after_marker(sheet.name, options.max_rows) & num(fields["closeout_qty"]).isNotNull()
    for name in ("exch_cd", "com_cd"):
        if name in fields:
            ok = ok & fields[name].isNotNull()
    return Layout(sheet.name, F.coalesce(ok, F.lit(False)), fields)


def header_sheet_layout(sheet: HeaderSheet, options: LayoutOptions) -> Layout:
    """A check sheet without a marker row; see ``HeaderSheet``."""
    is_read, _ = rows_read(options)[sheet.name]
    return check_sheet_layout(options, sheet.name, is_read & holds_words("names", sheet.words))


def standard_layout() -> Layout:
    """L5: the nine standard columns in any order, extra columns ignored, every body row kept."""
    return Layout("L5", has_headers(STANDARD_FIELDS, "names"),
                  {name: named("names", "cells", name) for name in STANDARD_FIELDS})


@functools.cache
def layouts_for(options: LayoutOptions) -> dict[str, Layout]:
    """All layouts for ``options``. Column expressions are immutable and
    name columns only, so each set is built once per process and shared."""
    return {
        "L3": product_qty_layout(),
        "L4": account_sheet_layout(),
        "L1": check_sheet_layout(options),
        "L2": exchange_sheet_layout(options),
        "L5": standard_layout(),
    } | {sheet.name: marker_sheet_layout(sheet, options) for sheet in options.marker_sheets
         } | {sheet.name: header_sheet_layout(sheet, options) for sheet in options.header_sheets}


def holds_words(cells: str, words: Sequence[str]) -> Column:
    """Whether the non-null cells, joined with spaces, hold every word."""
    joined = F.array_join(cells, " ")
    return functools.reduce(Column.__and__, [joined.contains(w) for w in words], F.lit(True))


def with_table_facts(body: DataFrame, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Add column names, marker rows and the (filled) account-sheet columns to body rows.

    ``names`` is the header with other spellings replaced. Marker rows are the first body row per table holding every marker word,
    searching the row's non-null cells joined with spaces. Account-sheet
    columns take, when filling is on, the last non-null value at or above
    each row in the same table (a forward fill for merged cells).
    """
    table = Window.partitionBy(*TABLE_KEY)
    running = table.orderBy("body_idx").rowsBetween(Window.unboundedPreceding, 0)
    body = body.withColumn("names", resolved_header(spellings=options.header_spellings))
    cols = [F.min(F.when(holds_words("cells", words), F.col("body_idx"))).over(table).alias(marker_column(layout))
            for layout, words in options.marker_words.items()]
    is_account = has_headers(tables.ACCOUNT_SHEET_HEADERS, "names")
    for out, name in ACCOUNT_FIELDS.items():
        value = named("names", "cells", name)
        if options.fill_merged_cells and name in options.fill_columns:
            value = F.last(value, ignorenulls=True).over(running)
        cols.append(F.when(is_account, value).alias(out))
    return body.select("*", *cols)


def evaluate_layouts(body: DataFrame, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Body rows with every layout's verdict and the winning layout.

    Adds ``yields_<L>`` per layout, ``winner`` (the table's first layout in
    priority order that yields any row, or null) and ``is_record``.
    """
    specs = layouts_for(options)
    facts = with_table_facts(body, options)
    flagged = facts.select("*", *[specs[n].yields.alias(f"yields_{n}") for n in options.priority])
    table = Window.partitionBy(*TABLE_KEY)
    any_cols = [F.max(F.col(f"yields_{n}")).over(table).alias(f"any_{n}") for n in options.priority]
    with_any = flagged.select("*", *any_cols)
    winner = F.coalesce(*[F.when(F.col(f"any_{n}"), F.lit(n)) for n in options.priority])
    with_winner = with_any.withColumn("winner", winner)
    is_record = F.lit(False)
    for n in reversed(options.priority):
        is_record = F.when(F.col("winner") == n, F.col(f"yields_{n}")).otherwise(is_record)
    return with_winner.withColumn("is_record", is_record)


def _project(df: DataFrame, layout: Layout, layout_name: Column) -> DataFrame:
    cols = [c for c in LINEAGE if c in df.columns]
    out = [F.col(c) for c in cols]
    for name in RECORD_FIELDS:
        out.append(layout.fields.get(name, F.lit(None).cast("string")).alias(name))
    return df.select(*out, layout_name.alias("layout"))


def layout_records(evaluated: DataFrame, name: str, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Every record one layout yields, whichever layout wins the table."""
    spec = layouts_for(options)[name]
    return _project(evaluated.where(F.col(f"yields_{name}")), spec, F.lit(name))


def chosen_records(evaluated: DataFrame, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Records of each table's winning layout, quantities still text."""
    specs = layouts_for(options)
    fields = {}
    for fname in RECORD_FIELDS:
        expr = F.lit(None).cast("string")
        for n in reversed(options.priority):
            value = specs[n].fields.get(fname)
            if value is not None:
                expr = F.when(F.col("winner") == n, value).otherwise(expr)
        fields[fname] = expr
    merged = Layout("chosen", F.col("is_record"), fields)
    return _project(evaluated.where(F.col("is_record")), merged, F.col("winner"))


def rejected_rows(evaluated: DataFrame, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Rows the winning layout read but skipped.

    Candidates are the rows after the marker (within the cap) for layouts with
    one, and every body row for L3 and L4; L5 keeps every row.
    """
    candidate = F.col("winner").isin("L3", "L4")
    for n, (is_read, _) in rows_read(options).items():
        candidate = candidate | ((F.col("winner") == n) & is_read)
    return (evaluated.where(candidate & ~F.col("is_record"))
            .select("file_id", "source_path", "table_idx", "row_idx", F.col("winner").alias("layout"),
                    "cells"))


def choose_layout(body: DataFrame, options: LayoutOptions = LayoutOptions()) -> DataFrame:
    """Per table, the records of the first layout in priority order that
    yields any; tables where none yields are absent."""
    return chosen_records(evaluate_layouts(body, options), options)


def locate_marker_row(facts: DataFrame, names: Sequence[str] = MARKER_LAYOUTS) -> DataFrame:
    """Per table and marker layout, the first body row holding every marker
    word (null when none does). ``facts`` comes from ``with_table_facts``."""
    per_table = facts.groupBy(*TABLE_KEY).agg(
        *[F.first(marker_column(n)).alias(n) for n in names])
    stacked = F.array(*[
        F.struct(F.lit(n).alias("layout"), F.col(n).cast("long").alias("marker_row"))
        for n in names
    ])
    return per_table.select(*TABLE_KEY, F.inline(stacked))


def rows_after_marker(facts: DataFrame, max_rows: int | None = tables.DEFAULT_MAX_ROWS,
                      names: Sequence[str] = MARKER_LAYOUTS) -> DataFrame:
    """Body rows after each table's marker row, at most ``max_rows`` of them,
    one row per table, marker layout and body row."""
    parts = [facts.where(after_marker(n, max_rows)).withColumn("layout", F.lit(n)) for n in names]
    return functools.reduce(DataFrame.unionByName, parts)
