"""Columns are recognised by their cells, on the shared statement tables."""

import pytest
from pyspark.sql import functions as F

from closeout_engine.operators.column_roles import HEADER_ROLES, QUANTITY, learn_column_roles
from closeout_engine.plans import jobs


@pytest.fixture(scope="module")
def evaluated(spark, data_root):
    return jobs.statement_run(spark, f"{data_root}/sf0.1").evaluated


def test_quantities_are_found_without_the_header(evaluated):
    names = {layout: next(n for n, role in roles.items() if role == QUANTITY) for layout, roles in HEADER_ROLES.items()}
    tables = (evaluated.where(F.col("winner").isin(*HEADER_ROLES)).groupBy("file_id", "table_idx")
              .agg(F.first("winner").alias("layout"), F.first("names").alias("names"), F.count("*").alias("rows"))
              .where("rows >= 20").collect())
    proposed = learn_column_roles(evaluated).where(F.col("role") == QUANTITY).collect()
    found = {(r.file_id, r.table_idx): r.column_idx for r in proposed}
    assert len(found) == len(proposed)
    right = sum(found.get((t.file_id, t.table_idx)) == t.names.index(names[t.layout]) for t in tables)
    assert len(tables) >= 100 and right >= 0.9 * len(tables)


def test_a_file_has_no_part_in_learning_for_itself(spark):
    """Made-up tables: the only file with letters as quantities must not learn that from itself."""
    schema = ("file_id long, table_idx int, winner string, names array<string>, cells array<string>")
    usual = [(i, 0, "L3", ["PRODUCT", "QTY"], ["ES", str(n)]) for i in range(5) for n in range(20)]
    odd = [(9, 0, "L3", ["QTY", "PRODUCT"], ["ES", str(n)]) for n in range(20)]
    unknown = [(10, 0, None, [None, None, None], [str(n), "ES", None]) for n in range(3)]
    roles = {(r.file_id, r.column_idx): r.role for r in
             learn_column_roles(spark.createDataFrame(usual + odd + unknown, schema)).collect()}
    assert (roles[9, 0], roles[9, 1]) == ("com_cd", QUANTITY)
    assert {k: v for k, v in roles.items() if k[0] == 10} == {(10, 0): QUANTITY, (10, 1): "com_cd"}
