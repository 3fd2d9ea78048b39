"""Table shaping over decoded cell rows.

A table is ``(file_id, table_idx)``. Row order within a table is carried by
``row_idx`` (and ``body_idx`` after empty rows are dropped), never by
partition order, so every operator here gives the same rows however the
data is partitioned.

Per-table steps are window expressions over one hash partitioning by table
key, so the decoded rows are shuffled once for all of them. A table always
comes from one file, so a table partition is never larger than the single
file one decode task already held.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeout_engine.functions.text import blank_to_null_cell, strip

TABLE_KEY = ["file_id", "table_idx"]

# Marker words of the check-sheet (L1) and exchange-sheet (L2) layouts.
MARKER_WORDS = {
    "L1": ("市场", "商品", "平仓量"),
    "L2": ("交易所", "產品"),
}

# Rows read after a marker row.
DEFAULT_MAX_ROWS = 100

# Header names of the account-sheet layout whose merged cells are filled.
ACCOUNT_SHEET_HEADERS = ("Market", "Product Name", "Closeout Quantity")

# Other spellings of standard header names, each with the name it stands for.
HEADER_SPELLINGS = (("closedout_qty", "closeout_qty"),)


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Empty and white-space-only cells become null; other cells are kept as is.

    Input: decoded rows with status ``ok``. Idempotent.
    """
    return rows.withColumn("cells", F.transform("cells", blank_to_null_cell))


def _table_window() -> Window:
    return Window.partitionBy(*TABLE_KEY)


def promote_header(rows: DataFrame) -> DataFrame:
    """Attach each table's row 0, stripped, as ``header`` to its body rows.

    Row 0 itself is not a body row. Tables without a row 0 or without body
    rows give nothing. The header is taken with a window over the table, so
    this step and every later per-table step share one hash partitioning by
    table key: the decoded rows are shuffled once.
    """
    first_row = F.when(F.col("row_idx") == 0, F.transform("cells", strip))
    header = F.first(first_row, ignorenulls=True).over(_table_window())
    return (rows.withColumn("header", header)
            .where((F.col("row_idx") > 0) & F.col("header").isNotNull()))


def drop_empty_rows_and_tables(body: DataFrame, pdf_format: str = "pdf") -> DataFrame:
    """Drop empty PDF rows and headerless PDF tables, then number body rows.

    ``body`` comes from ``promote_header`` and carries ``format``. For PDF
    tables ``body_idx`` renumbers surviving rows 1, 2, 3... in ``row_idx``
    order; for other formats it equals ``row_idx``.
    """
    is_pdf = F.coalesce(F.col("format") == F.lit(pdf_format), F.lit(False))
    has_cell = F.exists("cells", lambda c: c.isNotNull())
    has_header = F.exists("header", lambda c: c.isNotNull())
    kept = body.where(~is_pdf | (has_cell & has_header))
    order = _table_window().orderBy("row_idx")
    renumbered = F.row_number().over(order).cast("long")
    return kept.withColumn("body_idx", F.when(is_pdf, renumbered).otherwise(F.col("row_idx")))


def used_spellings(header: F.Column, spellings: Sequence[tuple[str, str]]) -> list[F.Column]:
    """For each spelling, whether it stands for its name in this header.

    It does when the name itself and all spellings of it listed earlier are absent.
    Null header cells say nothing about it, while ``array_contains`` alone gives
    null for them.
    """
    def has(name: str) -> F.Column:
        return F.coalesce(F.array_contains(header, name), F.lit(False))

    used = []
    for i, (spelling, name) in enumerate(spellings):
        condition = has(spelling) & ~has(name)
        for earlier, same in spellings[:i]:
            if same == name:
                condition = condition & ~has(earlier)
        used.append(condition)
    return used


def is_renamed(header: F.Column, spellings: Sequence[tuple[str, str]]) -> F.Column:
    return F.coalesce(reduce(or_, used_spellings(header, spellings), F.lit(False)), F.lit(False))


def resolved_header(header: str = "header", spellings: Sequence[tuple[str, str]] = HEADER_SPELLINGS) -> F.Column:
    """The header with other spellings replaced by the names they stand for."""
    h = F.col(header)

    def name_of(x: F.Column) -> F.Column:
        out = x
        for (spelling, name), used in zip(spellings, used_spellings(h, spellings)):
            out = F.when((x == spelling) & used, F.lit(name)).otherwise(out)
        return out

    return F.when(is_renamed(h, spellings), F.transform(h, name_of)).otherwise(h)


def resolve_column_aliases(body: DataFrame, spellings: Sequence[tuple[str, str]] = HEADER_SPELLINGS) -> DataFrame:
    """One row per table: its header after aliasing, and whether it changed."""
    tables = body.groupBy(*TABLE_KEY).agg(F.first("header").alias("header"))
    return tables.select(*TABLE_KEY, resolved_header(spellings=spellings).alias("header"),
                         is_renamed(F.col("header"), spellings).alias("renamed"))


def has_headers(names: Sequence[str], header: str = "header") -> F.Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(F.col(header), n)
    return F.coalesce(cond, F.lit(False))


def forward_fill(body: DataFrame, order_col: str = "body_idx",
                 chunk_rows: int = 1 << 20) -> DataFrame:
    """Fill every null cell from the nearest non-null cell above it.

    Works per table and column position, in ``order_col`` order; values never
    cross tables and leading nulls stay null. Implemented as a two-level
    prefix scan so one very long table is still spread over many tasks:
    rows are cut into chunks of ``chunk_rows``, each chunk is filled on its
    own, and a chunk's leading nulls take the last value of the nearest
    earlier chunk that has one.
    """
    cols = [c for c in body.columns if c != "cells"]
    cells = (body.select(*TABLE_KEY, order_col, F.posexplode("cells").alias("pos", "cell"))
             .withColumn("chunk", F.floor(F.col(order_col) / F.lit(chunk_rows))))
    part = TABLE_KEY + ["pos", "chunk"]
    within = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("local", F.last("cell", ignorenulls=True).over(within))

    tails = cells.groupBy(*part).agg(
        F.max_by(F.col("cell"), F.when(F.col("cell").isNotNull(), F.col(order_col))).alias("tail"))
    before = (Window.partitionBy(*TABLE_KEY, "pos").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = tails.select(*part, F.last("tail", ignorenulls=True).over(before).alias("carry"))

    filled = (cells.join(carry, part, "left")
              .select(*TABLE_KEY, order_col, "pos", F.coalesce("local", "carry").alias("cell")))
    rebuilt = (filled.groupBy(*TABLE_KEY, order_col)
               .agg(F.array_sort(F.collect_list(F.struct("pos", "cell"))).alias("pairs"))
               .select(*TABLE_KEY, order_col, F.transform("pairs", lambda p: p["cell"]).alias("cells")))
    return body.select(*cols).join(rebuilt, TABLE_KEY + [order_col], "inner")
