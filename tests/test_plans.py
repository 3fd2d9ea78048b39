"""Physical-plan properties: pruning, pushdown and join strategy."""

from closeout_engine.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.late_feed_deliveries(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<feed_file:string,line_no:bigint,business_date:date,received_at:timestamp>" in plan


def test_statement_scan_pushes_suffix_filters(spark, sf001):
    plan = _plan(jobs.scan_statement_files(spark, sf001))
    assert "PushedFilters" in plan and "StringEndsWith(path,.csv)" in plan
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_product_lookup_is_broadcast(spark, sf001):
    plan = _plan(jobs.consolidate_standard_feed(spark, sf001))
    assert "BroadcastHashJoin" in plan
