"""The single merged CSV file that spreadsheet users open directly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout_engine.session import checkpoint_root
from closeout_engine.sinks import files

MERGED_FILE_NAME = "merged_result.csv"

UTF8_BOM = "\ufeff"

# CSV settings matching what spreadsheet tools expect: quote only when
# needed, double embedded quotes, empty text and nulls as empty fields, and
# no trimming of cell text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_merged_csv(result: DataFrame, out_folder: str, columns: Sequence[str],
                     sort_by: Sequence[str] = ("source_path", "table_idx", "row_idx"),
                     file_name: str = MERGED_FILE_NAME) -> str:
    """Write ``columns`` of ``result`` as one UTF-8 (with BOM) CSV file.

    Rows are sorted by ``sort_by`` in parallel and checkpointed in that order.
    Only the final write runs as one task, which reads the sorted parts one
    after another; without the checkpoint it would do the whole sort too. The
    file replaces any earlier one of the same name. Returns its path.
    """
    spark = result.sparkSession
    out_folder = out_folder.rstrip("/")
    staging = f"{out_folder}/_staging-{uuid.uuid4().hex}"
    checkpoint_root(spark)
    ordered = result.orderBy(*sort_by).select(*columns).checkpoint()
    first, rest = columns[0], list(columns[1:])
    with_bom = ordered.select(F.col(first).alias(UTF8_BOM + first), *rest)
    as_text = with_bom.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in with_bom.columns])
    as_text.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staging)
    target = f"{out_folder}/{file_name}"
    files.move_single_part(spark, staging, target)
    files.remove_own_folder(spark, staging)
    return target


def read_merged_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the merged file back as text columns, skipping its header line.

    Spark reads parts of the file in parallel only where every record is one line.
    A field with a line break leaves a line with an odd number of quotes; only a
    file with such a line, or with a carriage return, is read as a whole.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path)
    broken = not lines.where((quotes % 2 == 1) | F.col("value").contains("\r")).isEmpty()
    separator = {} if broken else {"lineSep": "\n"}
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine=str(broken).lower(), encoding="UTF-8",
                     nullValue="", emptyValue="", mode="PERMISSIVE", **separator)
            .csv(path))
