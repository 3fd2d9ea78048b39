"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.session import scratch_folder

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. No other Unicode space counts.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs the tasks it was running and nothing before them.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(column.cast("string"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column``.

    ``column`` holds texts or arrays of int. A single longer value makes a piece
    of its own; values are never cut.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = (pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type)
                   else pc.binary_length(values))
        sizes = pc.fill_null(lengths, 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
    # Python workers wait for later tasks; they should not hold this one's buffers meanwhile.
    pa.default_memory_pool().release_unused()
