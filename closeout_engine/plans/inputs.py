"""Loading the input tables of a consolidation from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Table names in an input folder (one Parquet table each).
STATEMENT_FILES = "statement_files"
PAGE_TABLES = "page_tables"
CONTRACT_SPEC = "contract_spec"
CLOSEOUT_FEED = "closeout_feed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Inputs:
    """Lazily read input tables of one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    @property
    def statement_files(self) -> DataFrame:
        return self.read(STATEMENT_FILES)

    @property
    def page_tables(self) -> DataFrame:
        return self.read(PAGE_TABLES)

    @property
    def contract_spec(self) -> DataFrame:
        return self.read(CONTRACT_SPEC)

    @property
    def closeout_feed(self) -> DataFrame:
        return self.read(CLOSEOUT_FEED)
