"""Joins that stay even when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_spread(rows: DataFrame, facts: DataFrame, keys: list[str], id_col: str, salts: int = 64) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` per key, safe for very frequent keys.

    A key's rows are spread over ``salts`` groups by their id. The facts are sent
    only to the groups that exist, so rare keys cost one copy for each row at most.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int"))
    sent = salted.select(*keys, "__salt").distinct().join(facts, keys)
    return salted.join(sent, [*keys, "__salt"]).drop("__salt")
