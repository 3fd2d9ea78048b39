"""Statement landing area: listing, scoping and decoding into cell rows.

The landing area is a DataFrame with one row per file (``file_id``, ``path``,
``modified_at``, ``length``, ``content``): either a stored listing or
``read_landing_folder`` over a real folder. Decoding runs per file inside a
``mapInArrow`` task, so it scales with the number of executors; everything
after it is built-in DataFrame work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout_engine.sources import decoders

# Decoding runs in Python on the executors. Shipping these modules by value
# with each task means executors need nothing installed beyond PySpark.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Suffixes of statement files, compared case-sensitively.
STATEMENT_SUFFIXES = (".csv", ".xls", ".xlsx", ".pdf", ".PDF")

# A batch folder is <landing folder>/<desk>/<eight digits>; statements sit directly in it.
# The landing folder is the first one of that name in a path.
BATCH_PATH_PATTERN = r"^((?:(?!/landing/).)*/landing/[^/]+/[0-9]{8})/([^/]+)$"

CELL_ROW_FIELDS = [
    T.StructField("file_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("is_num", T.ArrayType(T.BooleanType())),
]
DECODED_SCHEMA = T.StructType(CELL_ROW_FIELDS + [
    T.StructField("page", T.IntegerType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("delimiter", T.StringType()),
])

CSV_CHOICE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("delimiter", T.StringType()),
    T.StructField("had_bom", T.BooleanType()),
    T.StructField("lines", T.LongType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("readable", T.BooleanType()),
])


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.BooleanType: pa.bool_(),
    }
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(mapping[type(f.dataType.elementType)])))
        else:
            fields.append(pa.field(f.name, mapping[type(f.dataType)]))
    return pa.schema(fields)


# --------------------------------------------------------------------------- listing

def _zero_byte_files(spark: SparkSession, root: str, depth: int) -> list[tuple[str, int]]:
    """Paths and modification times of empty files ``depth`` levels below
    ``root``; Spark's file sources skip empty files, but a failed-file report
    must list them."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/*" * depth)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        if status.isFile() and status.getLen() == 0:
            found.append((status.getPath().toUri().getPath(), status.getModificationTime()))
    return found


def read_landing_folder(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Read a landing folder (``<root>/<desk>/<yyyymmdd>/<file>``) as a file listing.

    Uses Spark's ``binaryFile`` source; ``file_id`` is a 64-bit hash of the
    path. Sub-folders such as ``archive`` are listed too and left out later
    by ``statement_listing``. Empty files, which the file source skips, are
    added from the file-system listing at the statement depth.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .load(root))
    listed = raw.select(
        F.regexp_replace("path", r"^file:", "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )
    empty = _zero_byte_files(spark, root, depth)
    if empty:
        extra = spark.createDataFrame(
            [(p, t) for p, t in empty], "path string, modified_ms long"
        ).select("path", F.timestamp_millis("modified_ms").alias("modified_at"),
                 F.lit(0).cast("long").alias("length"), F.lit(b"").cast("binary").alias("content"))
        listed = listed.unionByName(extra).dropDuplicates(["path"])
    return listed.select(F.xxhash64("path").alias("file_id"), "path", "modified_at", "length", "content")


def statement_listing(files: DataFrame, batch_pattern: str = BATCH_PATH_PATTERN) -> DataFrame:
    """In-scope statement files with their lineage and bytes.

    A file is in scope when it sits directly in a batch folder and its name
    ends with a statement suffix. ``format`` is the suffix in lower case.
    """
    path = F.col("path")
    suffix_ok = reduce(lambda a, b: a | b, [path.endswith(s) for s in STATEMENT_SUFFIXES])
    return (
        files.where(suffix_ok & path.rlike(batch_pattern))
        .select(
            F.col("file_id"),
            path.alias("source_path"),
            F.regexp_extract(path, batch_pattern, 2).alias("source_file"),
            F.regexp_extract(path, batch_pattern, 1).alias("batch"),
            F.lower(F.regexp_extract(path, r"\.([A-Za-z]+)$", 1)).alias("format"),
            F.col("modified_at"),
            F.col("content"),
        )
    )


def scan_statement_files(files: DataFrame, batch_pattern: str = BATCH_PATH_PATTERN) -> DataFrame:
    """One row per in-scope statement file: id, path, name, batch folder and format."""
    return statement_listing(files, batch_pattern).select(
        "file_id", "source_path", "source_file", "batch", "format")


# --------------------------------------------------------------------------- decoding

def _spread(df: DataFrame, key: str) -> DataFrame:
    """Give the decode step at least one partition per core.

    Large listings already arrive in many splits and are left alone; a small
    listing stored in one file is hash-spread by file so decoding runs in
    parallel.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def _decode_file(file_id, source_path, fmt, content, encodings, decoders_by_format):
    """Decoded rows of one file as tuples, or one 'unreadable' row."""
    rows = []

    def emit(status, table_idx=None, row_idx=None, cells=None, is_num=None, page=None,
             strategy=None, encoding=None, delimiter=None):
        rows.append((file_id, source_path, fmt, status, table_idx, row_idx, cells, is_num,
                     page, strategy, encoding, delimiter))

    data = bytes(content) if content is not None else b""
    try:
        if fmt == "csv":
            result = decoders.decode_delimited(data, encodings)
            for i, cells in enumerate(result.rows):
                emit("ok", 0, i, cells, [False] * len(cells),
                     encoding=result.encoding, delimiter=result.delimiter)
        elif fmt == "xlsx":
            table = decoders.decode_xlsx(data)
            if table is not None:
                for i, (cells, flags) in enumerate(zip(table.rows, table.is_num)):
                    emit("ok", 0, i, cells, flags)
        else:
            decode = decoders_by_format.get(fmt)
            if decode is None:
                emit("decoder_missing")
                return rows
            for t_idx, table in enumerate(decode(data)):
                for i, (cells, flags) in enumerate(zip(table.rows, table.is_num)):
                    emit("ok", t_idx, i, cells, flags, page=table.page, strategy=table.strategy)
    except decoders.DecoderMissing:
        rows.clear()
        emit("decoder_missing")
        return rows
    except Exception:
        rows.clear()
    if not rows:
        emit("unreadable")
    return rows


def decode_statement_files(listing: DataFrame,
                           encodings: Iterable[str] = decoders.DEFAULT_ENCODINGS,
                           decoders_by_format: dict | None = None) -> DataFrame:
    """Decode in-scope files into cell rows on the executors.

    ``listing`` comes from ``statement_listing``. CSV and ``.xlsx`` use the
    built-in decoders; other formats use ``decoders_by_format`` (by default
    the optional PDF and ``.xls`` decoders). Every file yields its rows with
    status ``ok``, or one row with status ``unreadable`` or
    ``decoder_missing`` and null cells.
    """
    encodings = tuple(encodings)
    by_format = dict(decoders_by_format) if decoders_by_format is not None else {
        "pdf": decoders.decode_pdf, "xls": decoders.decode_xls}
    arrow_schema = _arrow_schema(DECODED_SCHEMA)
    names = arrow_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("file_id").to_pylist()
            paths = batch.column("source_path").to_pylist()
            fmts = batch.column("format").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                rows = _decode_file(ids[i], paths[i], fmts[i], contents[i].as_py(), encodings, by_format)
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(columns[j]), type=arrow_schema.field(j).type) for j in range(len(names))],
                    schema=arrow_schema,
                )

    source = _spread(listing.select("file_id", "source_path", "format", "content"), "file_id")
    return source.mapInArrow(decode_batches, DECODED_SCHEMA)


def ingest_delimited(files: DataFrame,
                     encodings: Iterable[str] = decoders.DEFAULT_ENCODINGS) -> DataFrame:
    """Rows of text cells from every in-scope delimited (``.csv``) file."""
    listing = statement_listing(files).where(F.col("format") == "csv")
    return (decode_statement_files(listing, encodings)
            .where(F.col("status") == "ok")
            .select("file_id", "table_idx", "row_idx", "cells", "encoding", "delimiter"))


def ingest_workbooks(files: DataFrame) -> DataFrame:
    """Rows of text cells, with numeric flags, from each in-scope ``.xlsx`` file."""
    listing = statement_listing(files).where(F.col("format") == "xlsx")
    return (decode_statement_files(listing)
            .where(F.col("status") == "ok")
            .select("file_id", "table_idx", "row_idx", "cells", "is_num"))


def ingest_pdf_tables(files: DataFrame) -> DataFrame:
    """Tables extracted from in-scope PDF files, page by page.

    Ruled tables come first; text-aligned tables only for pages without
    them, all with tolerance 3. Without the PDF library every PDF is
    reported once with status ``decoder_missing``.
    """
    listing = statement_listing(files).where(F.col("format") == "pdf")
    return (decode_statement_files(listing, decoders_by_format={"pdf": decoders.decode_pdf})
            .select("file_id", "source_path", "status", "page", "table_idx", "row_idx",
                    "strategy", "cells", "is_num"))


def ingest_statements(files: DataFrame, page_tables: DataFrame | None = None,
                      encodings: Iterable[str] = decoders.DEFAULT_ENCODINGS,
                      batch_pattern: str = BATCH_PATH_PATTERN) -> DataFrame:
    """Decode every in-scope statement file into rows of text cells.

    CSV and ``.xlsx`` files are decoded here. PDF and ``.xls`` files take
    their rows from ``page_tables`` (tables already extracted upstream) when
    it is given, else from the optional decoders. A file that yields no row
    gets one row with status ``unreadable`` (or ``decoder_missing``).
    Cells are left exactly as decoded.
    """
    listing = statement_listing(files, batch_pattern)
    out_cols = [f.name for f in CELL_ROW_FIELDS]
    if page_tables is None:
        return decode_statement_files(listing, encodings).select(*out_cols)
    decoded = decode_statement_files(
        listing.where(F.col("format").isin("csv", "xlsx")), encodings).select(*out_cols)
    other = listing.where(F.col("format").isin("pdf", "xls")).select("file_id", "source_path", "format")
    pages = page_tables.select("file_id", "table_idx", "row_idx", "cells", "is_num")
    extracted = (
        other.join(pages, "file_id", "left")
        .withColumn("status", F.when(F.col("row_idx").isNull(), F.lit("unreadable")).otherwise(F.lit("ok")))
        .select(*out_cols)
    )
    return decoded.unionByName(extracted)


# --------------------------------------------------------------------------- audit

def csv_decode_choices(files: DataFrame,
                       encodings: Iterable[str] = decoders.DEFAULT_ENCODINGS) -> DataFrame:
    """Per delimited file: chosen encoding and delimiter, BOM, line count, width."""
    encodings = tuple(encodings)
    arrow_schema = _arrow_schema(CSV_CHOICE_SCHEMA)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in arrow_schema.names}
            ids = batch.column("file_id").to_pylist()
            paths = batch.column("source_path").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                data = contents[i].as_py() or b""
                res = decoders.decode_delimited(bytes(data), encodings)
                for name, value in (("file_id", ids[i]), ("source_path", paths[i]),
                                    ("encoding", res.encoding), ("delimiter", res.delimiter),
                                    ("had_bom", res.had_bom), ("lines", res.lines),
                                    ("width", res.width), ("readable", res.readable)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    listing = statement_listing(files).where(F.col("format") == "csv")
    source = _spread(listing.select("file_id", "source_path", "content"), "file_id")
    return source.mapInArrow(audit, CSV_CHOICE_SCHEMA)
