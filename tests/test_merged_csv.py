"""The merged CSV file, read back in parallel where its records are single lines."""

import pytest

from closeout_engine.sinks.merged_csv import read_merged_csv, write_merged_csv


@pytest.mark.parametrize("text, whole", [('say "12", or', False), ("two\nlines", True), ("a\rreturn", True)])
def test_file_is_read_in_parts(spark, tmp_path, text, whole):
    rows = [(i, text if i == 7 else f" é{i}", None if i % 2 else "x") for i in range(2_000)]
    path = write_merged_csv(spark.createDataFrame(rows, "n long, a string, b string"), str(tmp_path), ["a", "b"], ["n"])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        read = read_merged_csv(spark, path, ["a", "b"])
        assert (read.rdd.getNumPartitions() == 1) == whole
        assert sorted(r.a for r in read.collect()) == sorted(a for _, a, _ in rows)
        assert read.where("b = 'x'").count() == read.where("b is null").count() == 1_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
