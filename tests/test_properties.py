"""Properties of the consolidation checked against brute force on small data."""

import pandas as pd
from pyspark.sql import functions as F

from closeout_engine.operators import components, products
from closeout_engine.plans import consolidate, jobs, reports
from closeout_engine.plans.inputs import Inputs
from compare import rows_of


def test_result_does_not_depend_on_partitioning(spark, sf001):
    inp = Inputs(spark, sf001)
    base = consolidate.StatementRun(inp.statement_files, inp.page_tables, inp.contract_spec).result
    shuffled = consolidate.StatementRun(inp.statement_files.repartition(7), inp.page_tables.repartition(5),
                                        inp.contract_spec).result
    cols = base.columns
    assert rows_of(base.toPandas(), cols) == rows_of(shuffled.toPandas(), cols)


def test_every_file_has_records_or_a_failure(spark, sf001):
    run = jobs.statement_run(spark, sf001)
    with_records = run.result.select("source_path").distinct()
    failed = run.failed_files.select("source_path")
    covered = with_records.unionByName(failed)
    assert run.listing.select("source_path").subtract(covered).count() == 0
    assert with_records.join(failed, "source_path").count() == 0


def test_enrichment_keeps_row_count(spark, sf001):
    run = jobs.feed_run(spark, sf001)
    cleaned = consolidate.clean.clean_records(run.records)
    assert products.enrich_products(cleaned, run.lookup).count() == cleaned.count()


def test_top_clients_match_brute_force(spark, sf001):
    result = jobs.project_result(spark, sf001)
    got = reports.top_clients_by_quantity(result, salt_buckets=4).toPandas()
    pdf = result.where(F.col("after_map_com_cd").isNotNull() & F.col("client_no").isNotNull()).select(
        "after_map_com_cd", "client_no", "closeout_qty").toPandas()
    totals = pdf.groupby(["after_map_com_cd", "client_no"], as_index=False)["closeout_qty"].sum()
    totals["neg"] = -totals["closeout_qty"].round(6)
    totals = totals.sort_values(["after_map_com_cd", "neg", "client_no"])
    totals["rank"] = totals.groupby("after_map_com_cd").cumcount() + 1
    want = totals[totals["rank"] <= 10]
    assert sorted(zip(got.after_map_com_cd, got["rank"], got.client_no)) == \
        sorted(zip(want.after_map_com_cd, want["rank"], want.client_no))


def test_spec_groups_match_union_find(spark, sf001):
    clean_spec = products.scan_contract_spec(Inputs(spark, sf001).contract_spec)
    aliases = products.unpivot_aliases(clean_spec)
    got = {r.spec_row: (r.group_id, r.group_size)
           for r in components.spec_alias_groups(clean_spec, aliases).collect()}
    parent = {r.spec_row: r.spec_row for r in clean_spec.select("spec_row").collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_row = {}
    for r in aliases.select("spec_row", "alias_exchange", "alias_code").collect():
        key = (r.alias_exchange, r.alias_code)
        if key in first_row:
            a, b = find(first_row[key]), find(r.spec_row)
            parent[max(a, b)] = min(a, b)
        else:
            first_row[key] = r.spec_row
    groups = {}
    for row in parent:
        groups.setdefault(find(row), []).append(row)
    want = {row: (min(members), len(members)) for members in groups.values() for row in members}
    assert got == want


def test_approximate_reports_within_bounds(spark, sf001):
    result = jobs.project_result(spark, sf001)
    pdf = result.select("after_map_com_cd", "client_no", "exch_cd", "com_cd", "closeout_qty").toPandas()
    est = reports.approx_distinct_clients_per_product(result).toPandas().set_index("after_map_com_cd")
    exact = pdf[pdf.after_map_com_cd.notna()].groupby("after_map_com_cd")["client_no"].nunique()
    for code, n in exact.items():
        e = est.loc[code, "est_clients"]
        assert abs(e - n) <= max(1, 0.05 * n) and e <= est.loc[code, "exact_rows"]

    n_all = len(pdf)
    heavy = reports.approx_heavy_products(result).toPandas()
    counts = pdf["com_cd"].value_counts(dropna=False)
    must = {k for k, v in counts.items() if v >= 0.01 * n_all}
    got = set(heavy.com_cd)
    assert {None if pd.isna(k) else k for k in must} <= {None if pd.isna(k) else k for k in got}

    q = reports.approx_quantity_quantiles(result).toPandas()
    for row in q.itertuples():
        values = pdf[pdf.exch_cd == row.exch_cd] if row.exch_cd is not None else pdf[pdf.exch_cd.isna()]
        s = values.closeout_qty.sort_values().to_numpy()
        n = len(s)
        for quant, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = (s < v).sum() + 1, (s <= v).sum()
            assert lo <= (quant + 0.01) * n + 1 and hi >= (quant - 0.01) * n - 1
