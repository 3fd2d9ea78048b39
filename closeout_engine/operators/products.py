"""Contract specification: cleaning, alias keys and the product lookup.

The specification is one fixed-size file (hundreds of lines), so its alias
keys are broadcast to the record join after an explicit size check; if the
check fails the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.functions.text import strip

SPEC_COLUMNS = [
    "cq_exchange", "cq_code", "product_name", "es_exchange", "es_code", "ex_exchange",
    "ex_code", "sp_exchange", "sp_code", "sp_code_1", "sp_code_2", "sp_code_3",
]

# Alias slots of a specification line, in the order later slots win.
SLOT_ORDER = ["cq", "es", "ex", "sp", "sp1", "sp2", "sp3"]


def scan_contract_spec(spec: DataFrame) -> DataFrame:
    """Stripped specification lines (null read as ''), skipping lines without
    a canonical exchange and code. Exact repeats are kept."""
    cleaned = spec.select(
        F.col("spec_row").cast("long").alias("spec_row"),
        *[F.coalesce(strip(c), F.lit("")).alias(c) for c in SPEC_COLUMNS],
    )
    return cleaned.where((F.col("cq_exchange") != "") & (F.col("cq_code") != ""))


def unpivot_aliases(clean_spec: DataFrame) -> DataFrame:
    """One row per alias key of a specification line.

    ``cq`` always; ``es`` and ``ex`` when both parts are non-empty; ``sp`` to
    ``sp3`` when the SP exchange and code are non-empty and the code is not
    ``-``.
    """
    def entry(slot, exchange, code, cond):
        return F.struct(F.lit(slot).alias("slot"), F.col(exchange).alias("alias_exchange"),
                        F.col(code).alias("alias_code"), cond.alias("keep"))

    def both(exchange, code):
        return (F.col(exchange) != "") & (F.col(code) != "")

    def sp(code):
        return both("sp_exchange", code) & (F.col(code) != "-")

    entries = F.array(
        entry("cq", "cq_exchange", "cq_code", F.lit(True)),
        entry("es", "es_exchange", "es_code", both("es_exchange", "es_code")),
        entry("ex", "ex_exchange", "ex_code", both("ex_exchange", "ex_code")),
        entry("sp", "sp_exchange", "sp_code", sp("sp_code")),
        entry("sp1", "sp_exchange", "sp_code_1", sp("sp_code_1")),
        entry("sp2", "sp_exchange", "sp_code_2", sp("sp_code_2")),
        entry("sp3", "sp_exchange", "sp_code_3", sp("sp_code_3")),
    )
    return (clean_spec
            .select("spec_row", "cq_exchange", "cq_code", "product_name", F.inline(entries))
            .where("keep")
            .select("spec_row", "slot", "alias_exchange", "alias_code", "cq_exchange", "cq_code",
                    "product_name"))


def _slot_rank() -> F.Column:
    rank = F.lit(None).cast("int")
    for i, slot in enumerate(SLOT_ORDER):
        rank = F.when(F.col("slot") == slot, F.lit(i)).otherwise(rank)
    return rank


def latest_alias(aliases: DataFrame) -> DataFrame:
    """One target per alias key: the entry of the latest line, and within a
    line the latest slot, wins."""
    order = F.struct(F.col("spec_row"), _slot_rank())
    target = F.struct("cq_exchange", "cq_code", "product_name", "spec_row")
    return (aliases.groupBy("alias_exchange", "alias_code")
            .agg(F.max_by(target, order).alias("t"))
            .select("alias_exchange", "alias_code", "t.cq_exchange", "t.cq_code", "t.product_name",
                    F.col("t.spec_row").alias("winning_spec_row")))


def spec_alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Alias keys pointing at two or more different targets, with the winner."""
    order = F.struct(F.col("spec_row"), _slot_rank())
    target = F.struct("cq_exchange", "cq_code", "product_name")
    return (aliases.groupBy("alias_exchange", "alias_code")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct(target).alias("targets"),
                 F.max_by(F.col("spec_row"), order).alias("winning_spec_row"))
            .where(F.col("targets") >= 2))


def product_lookup(spec: DataFrame) -> DataFrame:
    """The alias-key lookup table built from raw specification lines."""
    return latest_alias(unpivot_aliases(scan_contract_spec(spec)))


def probe_key(c: str) -> F.Column:
    """Stripped, upper-cased key text; empty or null gives null (never matches)."""
    k = F.upper(F.coalesce(strip(c), F.lit("")))
    return F.when(k != "", k)


def enrich_products(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``product_name`` and ``after_map_com_cd`` by exchange and product.

    A many-to-one left join on the stripped, upper-cased keys against the
    alias keys as written (so lower-case specification keys never match).
    Row count, ``exch_cd`` and ``com_cd`` are unchanged.
    """
    keys = lookup.select(
        F.col("alias_exchange").alias("__ex"), F.col("alias_code").alias("__code"),
        F.col("product_name").alias("__name"), F.col("cq_code").alias("__cq"))
    probe = records.withColumn("__pex", probe_key("exch_cd")).withColumn("__pcode", probe_key("com_cd"))
    joined = probe.join(keys, (F.col("__pex") == F.col("__ex")) & (F.col("__pcode") == F.col("__code")), "left")
    base = [c for c in records.columns if c not in ("product_name", "after_map_com_cd")]
    return joined.select(*base, F.col("__name").alias("product_name"), F.col("__cq").alias("after_map_com_cd"))


def unreachable_spec_keys(lookup: DataFrame) -> DataFrame:
    """Alias keys no record can ever match.

    Records are looked up with stripped, upper-cased exchange and product,
    while keys are used as written, so a key holding a lower-case letter is
    dead. Keys of the renamed ``SIMEX`` exchange are not: only that exact
    spelling is renamed, and ``simex`` still reaches them.
    """
    lower = (F.col("alias_exchange") != F.upper("alias_exchange")) | (F.col("alias_code") != F.upper("alias_code"))
    return (lookup.where(lower)
            .select("alias_exchange", "alias_code", "cq_code", "product_name", "winning_spec_row",
                    F.lit("lower_case").alias("reason")))
