"""Record cleaning: the per-record rules applied after layouts are chosen.

Every rule is a column expression, so the whole chain compiles into one
whole-stage-codegen projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout_engine.functions.codes import DEFAULT_DATE_FORMATS, with_contract_month_code, with_product_root
from closeout_engine.functions.text import num

# The house counterparty code stamped on every record.
HOUSE_COUNTERPARTY = "PSC0000"

# Retired exchange codes and their replacements.
DEFAULT_EXCHANGE_ALIASES = {"SIMEX": "SGX"}


@dataclass(frozen=True)
class CleanOptions:
    counter_party: str = HOUSE_COUNTERPARTY
    exchange_aliases: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_EXCHANGE_ALIASES))
    normalize_option_dates: bool = False
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS


def union_statements(statement_records: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Stack statement records and feed lines by column name; nothing is dropped."""
    return statement_records.unionByName(feed_records, allowMissingColumns=True)


def drop_blank_records(df: DataFrame) -> DataFrame:
    """Drop records with neither a product nor a quantity (null, not blank)."""
    return df.where(F.col("com_cd").isNotNull() | F.col("closeout_qty").isNotNull())


def coerce_quantity(df: DataFrame) -> DataFrame:
    """Quantity becomes a double; records without a plain finite number go."""
    return df.withColumn("closeout_qty", num("closeout_qty")).where(F.col("closeout_qty").isNotNull())


def stamp_counterparty(df: DataFrame, counter_party: str = HOUSE_COUNTERPARTY) -> DataFrame:
    return df.withColumn("counter_party", F.lit(counter_party))


def alias_exchange(df: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Replace exchange codes that equal an alias key exactly."""
    aliases = DEFAULT_EXCHANGE_ALIASES if aliases is None else aliases
    expr = F.col("exch_cd")
    for old, new in aliases.items():
        expr = F.when(F.col("exch_cd") == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn("exch_cd", expr)


def classify_instrument(df: DataFrame) -> DataFrame:
    """``O`` when the product code contains a dot, else ``F``."""
    return df.withColumn(
        "com_type", F.when(F.col("com_cd").contains("."), F.lit("O")).otherwise(F.lit("F")))


def merge_client_columns(df: DataFrame, extra: str = "Client_no", target: str = "client_no") -> DataFrame:
    """Append a second account column (``Client_no``) to ``client_no`` and drop it.

    Spark resolves names case-insensitively, so the two columns are told
    apart by position. Missing values count as empty text.
    """
    names = df.columns
    if extra not in names:
        return df
    positions = {i: f"__col{i}" for i in range(len(names))}
    renamed = df.toDF(*positions.values())
    extra_col = positions[names.index(extra)]
    target_col = positions[names.index(target)] if target in names else None
    base = F.col(target_col) if target_col else F.lit(None).cast("string")
    merged = F.concat(F.coalesce(base, F.lit("")), F.coalesce(F.col(extra_col), F.lit("")))
    out = []
    for i, name in enumerate(names):
        if name == extra:
            continue
        c = merged if positions[i] == target_col else F.col(positions[i])
        out.append(c.alias(name))
    if target_col is None:
        out.append(merged.alias(target))
    return renamed.select(*out)


def coalesce_contract_date(df: DataFrame) -> DataFrame:
    """Contract date from ``contract_date``, else ``month``, else ``month_value_date``."""
    return df.withColumn("contract_date", F.coalesce("contract_date", "month", "month_value_date"))


def normalize_futures_dates(df: DataFrame, normalize_option_dates: bool = False,
                            date_formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Rewrite futures' contract dates as contract codes; options keep theirs
    unless ``normalize_option_dates`` is set."""
    only = None if normalize_option_dates else (F.col("com_type") == "F")
    return with_contract_month_code(df, "contract_date", "contract_date", date_formats, only_when=only)


def root_products(df: DataFrame) -> DataFrame:
    return with_product_root(df, "com_cd", "com_cd")


def clean_records(records: DataFrame, options: CleanOptions = CleanOptions()) -> DataFrame:
    """The full per-record chain, in the order the rules depend on each other:
    type before date normalisation, and exchange alias and product root
    before the specification lookup."""
    df = drop_blank_records(records)
    df = coerce_quantity(df)
    df = stamp_counterparty(df, options.counter_party)
    df = alias_exchange(df, options.exchange_aliases)
    df = classify_instrument(df)
    df = merge_client_columns(df)
    if "month" not in df.columns:
        df = df.withColumn("month", F.lit(None).cast("string"))
    if "month_value_date" not in df.columns:
        df = df.withColumn("month_value_date", F.lit(None).cast("string"))
    df = coalesce_contract_date(df)
    df = normalize_futures_dates(df, options.normalize_option_dates, options.date_formats)
    return root_products(df)
