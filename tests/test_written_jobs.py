"""Jobs that write several tables, whose parts must fit together."""

import pytest
from pyspark.sql import functions as F

from closeout_engine.plans import controls, jobs
from closeout_engine.sources.statements import BATCH_PATH_PATTERN
from compare import rows_of


def same(a, b):
    return rows_of(a.toPandas(), a.columns) == rows_of(b.select(*a.columns).toPandas(), a.columns)


def test_every_record_is_counted_or_taken_out(spark, sf001, tmp_path):
    taken = jobs.closeouts_counted_once(spark, sf001, str(tmp_path))
    result = jobs.consolidate_statements(spark, sf001)
    whole = spark.read.parquet(str(tmp_path / "taken_out")).drop("reason")
    assert same(result, spark.read.parquet(str(tmp_path / "closeouts")).unionByName(whole))
    assert taken.where("reason = 'total'").count() > 0 and taken.count() == whole.count()


def test_records_are_cleaned_once_for_all_passes(spark, sf001, tmp_path, monkeypatch):
    judge, kept = controls.judged_records, []

    def judged_records(records, *others):
        kept.append(records.is_cached)
        return judge(records, *others)

    monkeypatch.setattr(controls, "judged_records", judged_records)
    jobs.closeouts_counted_once(spark, sf001, str(tmp_path))
    assert kept == [True]


def test_every_decoded_row_has_one_fate(spark, sf001, tmp_path):
    run = jobs.statement_run(spark, sf001)
    ledger = jobs.statement_row_ledger(spark, sf001, str(tmp_path)).persist()
    assert ledger.agg(F.sum("row_count")).first()[0] == run.ingested.where("status = 'ok'").count()
    assert ledger.where("fate = 'result'").agg(F.sum("row_count")).first()[0] == run.result.count()
    cut = {tuple(r) for r in run.table_outcomes.where("rows_cut > 0").select("source_path", "table_idx", "rows_cut").collect()}
    assert cut == {(r.source_path, r.table_idx, r.row_count) for r in ledger.where("fate = 'over_cap'").collect()}
    rejected = ledger.where("fate = 'rejected'").agg(F.sum("row_count")).first()[0]
    assert rejected == jobs.layout_rejected_rows(spark, sf001).count()
    assert spark.read.parquet(str(tmp_path / "lost_rows")).where("fate = 'rejected'").count() == rejected


def test_statement_and_feed_runs_write_their_tables(spark, sf001, tmp_path):
    paths = jobs.run_statements(spark, sf001, str(tmp_path / "statements"))
    assert same(jobs.failed_files(spark, sf001), spark.read.parquet(paths["failed_files"]))
    assert same(jobs.run_summary(spark, sf001), spark.read.parquet(paths["run_summary"]))
    lines = sum(1 for _ in open(paths["merged_result"].removeprefix("file:"), encoding="utf-8-sig"))
    assert lines > jobs.consolidate_statements(spark, sf001).count()
    paths = jobs.run_standard_feed(spark, sf001, str(tmp_path / "feed"))
    assert same(jobs.consolidate_standard_feed(spark, sf001), spark.read.parquet(paths["closeouts"]))
    assert same(jobs.quarantine_feed_rows(spark, sf001), spark.read.parquet(paths["quarantine"]))


def test_decode_choices_agree_with_decoded_rows(spark, sf001):
    choices = jobs.csv_decode_choices(spark, sf001).where("readable")
    decoded = (jobs.ingest_delimited(spark, sf001).groupBy("file_id", "encoding", "delimiter")
               .agg(F.count("*").alias("lines"), F.max(F.size("cells")).alias("width")))
    assert same(decoded, choices)


@pytest.mark.parametrize("path, is_statement", [
    ("/landing/d/20260101/x.csv", True), ("/data/landing/20250101/20260101/x.csv", True),
    ("/landing/d/archive/20260101/x.csv", False), ("/landing/d/20260101/archive/x.csv", False),
    ("/landing/d/2026010/x.csv", False), ("/landing/a/landing/d/20260101/x.csv", False)])
def test_statements_lie_directly_in_batch_folders(spark, path, is_statement):
    assert spark.range(1).select(F.lit(path).rlike(BATCH_PATH_PATTERN)).first()[0] == is_statement
