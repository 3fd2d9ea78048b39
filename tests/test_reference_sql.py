"""Spark jobs against their DuckDB reference SQL on the shared test tables."""

import pytest

from closeout_engine.plans import jobs
from closeout_engine.plans.reference_sql import REFERENCE_SQL
from compare import diff, duckdb_rows

JOBS = {
    "scan_statement_files": jobs.scan_statement_files,
    "scan_contract_spec": jobs.scan_contract_spec,
    "unpivot_aliases": jobs.unpivot_aliases,
    "latest_alias": jobs.latest_alias,
    "spec_alias_conflicts": jobs.spec_alias_conflicts,
    "contract_month_code": jobs.contract_month_codes,
    "consolidate_standard_feed": jobs.consolidate_standard_feed,
    "upsert_feed_deliveries": jobs.upsert_feed_deliveries,
    "stream_feed_closeouts": jobs.stream_feed_closeouts,
    "quarantine_feed_rows": jobs.quarantine_feed_rows,
    "stream_feed_daily_totals": jobs.stream_feed_daily_totals,
    "stream_feed_dedupe": jobs.stream_feed_dedupe,
    "late_feed_deliveries": jobs.late_feed_deliveries,
    "feed_delivery_diffs": jobs.feed_delivery_diffs,
    "unreachable_spec_keys": jobs.unreachable_spec_keys,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert diff(JOBS[name](spark, folder), expected) == []
