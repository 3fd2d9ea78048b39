"""Which column of a statement table holds which field, judged by its cells alone.

Tables with known headers teach what the cells of each field look like: their
shapes (``9999`` or ``AAA-99``) and their values. A column gets the field under which
its cells are most likely. When a table is judged, the counts of its own file are
subtracted from what was learnt, so a file never vouches for itself.

Shapes and values are counted in a fixed number of buckets. What is learnt therefore
stays small enough for every task, however many statements there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout_engine.functions.text import strip
from closeout_engine.operators.tables import TABLE_KEY

QUANTITY = "closeout_qty"
OTHER = "other"
ROLES = ["client_no", "exch_cd", "com_cd", "contract_date", "traded_strike_price", "call_put", QUANTITY, OTHER]

# The fields that each layout's headers name. Columns of these layouts with another
# header hold none of the fields.
HEADER_ROLES = {
    "L3": {"ACCOUNT": "client_no", "CLIENT": "client_no", "PRODUCT": "com_cd", "MONTH": "contract_date",
           "QTY": QUANTITY},
    "L4": {"Account Number": "client_no", "Market": "exch_cd", "Product Name": "com_cd",
           "Month/Value Date": "contract_date", "Closeout Quantity": QUANTITY},
    "L5": {role: role for role in ROLES[:-1]},
}

BUCKETS = 8_192
SMOOTHING = 0.1
# Cells of a column resemble each other, so more of them add no certainty.
CELLS_THAT_COUNT = 10


def known_role() -> Column:
    """The role that a recognised table's header gives a column; null in other tables."""
    role = F.lit(None).cast("string")
    for layout, names in HEADER_ROLES.items():
        # Of columns with the same name, layouts read the first.
        is_first = F.array_position("names", F.col("name")) == F.col("column_idx") + 1
        of_name = F.lit(OTHER)
        for name, field in names.items():
            of_name = F.when(is_first & (F.col("name") == name), F.lit(field)).otherwise(of_name)
        role = F.when(F.col("winner") == layout, of_name).otherwise(role)
    return role


def cell_signs(cell: Column) -> Column:
    """The buckets of a cell's shape and of its value."""
    text = strip(cell)
    shape = F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{L}+", "A")
    return F.array(*[F.pmod(F.xxhash64(F.lit(kind), what), F.lit(BUCKETS)).cast("int")
                     for kind, what in (("shape", F.left(shape, F.lit(20))), ("value", F.upper(text)))])


def per_role(value: Column) -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("known") == role, value)), F.lit(0)).alias(role) for role in ROLES]


def learn_column_roles(evaluated: DataFrame) -> DataFrame:
    """Propose a field for every column of tables without a marker row.

    ``evaluated`` are body rows with every layout's verdict. Judged are the tables of
    the layouts in ``HEADER_ROLES`` and those that no layout recognises, and of these
    all columns with a non-null cell. Returns ``file_id``, ``table_idx``, ``column_idx``,
    ``role`` (null for none of the fields) and ``score`` from 0 to 1. A table has at most
    one column with quantities.
    """
    column = [*TABLE_KEY, "column_idx"]
    cells = (evaluated.where(F.col("winner").isNull() | F.col("winner").isin(*HEADER_ROLES))
             .select(*TABLE_KEY, "winner", "names", F.posexplode("cells").alias("column_idx", "cell"))
             .where(F.col("cell").isNotNull())
             .withColumn("name", F.get("names", F.col("column_idx")))
             .select(*column, known_role().alias("known"), F.explode(cell_signs(F.col("cell"))).alias("sign"))
             .groupBy(*column, "known", "sign").agg(F.count(F.lit(1)).alias("times")))
    labelled = cells.where(F.col("known").isNotNull())

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({role: f"{prefix}_{role}" for role in ROLES})

    signs = renamed(labelled.groupBy("sign").agg(*per_role(F.col("times"))), "all")
    own = renamed(labelled.groupBy("file_id", "sign").agg(*per_role(F.col("times"))), "own")
    own_sums = renamed(labelled.groupBy("file_id").agg(*per_role(F.col("times"))), "file")
    sums = renamed(labelled.agg(*per_role(F.col("times"))), "sum")

    def likelihood(role: str) -> Column:
        seen = F.coalesce(F.col(f"all_{role}"), F.lit(0)) - F.coalesce(F.col(f"own_{role}"), F.lit(0))
        total = F.col(f"sum_{role}") - F.coalesce(F.col(f"file_{role}"), F.lit(0))
        return F.sum(F.col("times") * F.log((seen + SMOOTHING) / (total + SMOOTHING * BUCKETS)))

    # There are at most BUCKETS signs, and one row of sums.
    judged = (cells.join(F.broadcast(signs), "sign", "left").join(own, ["file_id", "sign"], "left")
              .join(own_sums, "file_id", "left").join(F.broadcast(sums))
              .groupBy(*column).agg(F.sum("times").alias("times"), *[likelihood(r).alias(r) for r in ROLES]))
    weight = F.least(F.lit(1.0), F.lit(2.0 * CELLS_THAT_COUNT) / F.col("times"))
    best = F.greatest(*ROLES)
    odds = judged.select(*column, *[F.exp((F.col(r) - best) * weight).alias(r) for r in ROLES])
    total = sum((F.col(r) for r in ROLES[1:]), F.col(ROLES[0]))
    # The column most surely of quantities keeps them, and the others take their next best role.
    first = F.row_number().over(Window.partitionBy(*TABLE_KEY).orderBy(F.desc(F.col(QUANTITY) / total), "column_idx"))

    def ranked(roles: list[str]) -> Column:
        return F.array_max(F.array(*[F.struct((F.col(r) / total).alias("score"), F.lit(r).alias("role")) for r in roles]))

    choice = F.when(first == 1, ranked(ROLES)).otherwise(ranked([r for r in ROLES if r != QUANTITY]))
    return (odds.select(*column, choice.alias("choice"))
            .select(*column, F.when(F.col("choice.role") != OTHER, F.col("choice.role")).alias("role"), "choice.score"))
