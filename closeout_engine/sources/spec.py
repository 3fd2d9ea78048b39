"""Reading a contract specification CSV file into the specification table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.functions.text import named, strip
from closeout_engine.operators.products import SPEC_COLUMNS
from closeout_engine.sources import statements

# Header names of the specification CSV, by table column.
SPEC_CSV_HEADERS = {
    "cq_exchange": "CQ Exchange", "cq_code": "CQ Code", "product_name": "Product Name",
    "es_exchange": "ES Exchange", "es_code": "ES Code", "ex_exchange": "EX Exchange",
    "ex_code": "EX Code", "sp_exchange": "SP Exchange", "sp_code": "SP Code",
    "sp_code_1": "SP Code 1", "sp_code_2": "SP Code 2", "sp_code_3": "SP Code 3",
}


def read_contract_spec_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a specification CSV (UTF-8, optional BOM) as the specification table.

    Uses the statement CSV decoder, so line order is kept: ``spec_row`` is
    the data line number from 1. Missing fields read as null.
    """
    raw = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("source_path"),
        F.lit("csv").alias("format"), "content")
    rows = statements.decode_statement_files(raw).where(F.col("status") == "ok")
    header = (rows.where(F.col("row_idx") == 0)
              .select("file_id", F.transform("cells", strip).alias("header")))
    body = rows.where(F.col("row_idx") > 0).join(header, "file_id")
    return body.select(
        F.col("row_idx").alias("spec_row"),
        *[named("header", "cells", SPEC_CSV_HEADERS[c]).alias(c) for c in SPEC_COLUMNS])
