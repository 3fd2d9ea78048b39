"""Analytical reports over consolidated close-out records and the feeds.

Every report is an aggregation that Spark combines map-side before its
shuffle, so a hot client, exchange or product costs one partial row per
task rather than one oversized group. Top-k lists rank within salted
sub-groups first and then over the few survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout_engine.functions.codes import MONTH_LETTERS, with_contract_month_code
from closeout_engine.functions.text import WHITESPACE, num, strip
from closeout_engine.operators.feed import LINE_KEY
from closeout_engine.operators.layouts import STANDARD_FIELDS
from closeout_engine.session import checkpoint_root
from closeout_engine.sources.statements import BATCH_PATH_PATTERN

# Salt buckets for the first ranking pass of per-group top-k lists.
TOP_K_SALT_BUCKETS = 64

RECORD_IDENTITY = [
    "client_no", "com_type", "exch_cd", "com_cd", "contract_date", "traded_strike_price",
    "call_put", "closeout_qty",
]


def _sum_qty() -> Column:
    return F.sum("closeout_qty").alias("total_qty")


def _count(name: str = "records") -> Column:
    return F.count(F.lit(1)).alias(name)


def client_contract_closeouts(result: DataFrame) -> DataFrame:
    """Total closed-out quantity per client, canonical product and contract."""
    return (result.where(F.col("after_map_com_cd").isNotNull())
            .groupBy("client_no", "after_map_com_cd", "contract_date")
            .agg(_sum_qty(), _count()))


def unmatched_products(result: DataFrame) -> DataFrame:
    """Exchange and product pairs with no specification entry, with volume."""
    return (result.where(F.col("after_map_com_cd").isNull())
            .groupBy("exch_cd", "com_cd")
            .agg(_count(), _sum_qty(), F.count_distinct("source_path").alias("files")))


def closeout_rollup(result: DataFrame) -> DataFrame:
    """Totals by exchange, product and contract month with subtotals.

    Level 3 is the full grouping, 2 drops the contract month, 1 keeps only the
    exchange and 0 is the grand total.
    """
    rolled = (result.rollup("exch_cd", "after_map_com_cd", "contract_date")
              .agg(_sum_qty(), _count(), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "exch_cd", "after_map_com_cd",
                         "contract_date", "total_qty", "records")


def duplicate_closeout_records(result: DataFrame) -> DataFrame:
    """Record contents that occur in two or more rows, with where they occur."""
    return (result.groupBy(*RECORD_IDENTITY)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_path").alias("files"))
            .where(F.col("occurrences") >= 2))


def daily_closeouts_by_desk(listing: DataFrame, failed: DataFrame, result: DataFrame,
                            batch_pattern: str = BATCH_PATH_PATTERN) -> DataFrame:
    """Per desk and statement date: files, failed files, records and quantity.

    The batch folder is read from each path, so no join to the listing is
    needed; one aggregation over the three inputs stacked.
    """
    def part(df, path_col, files, failed_n, records, qty):
        return df.select(
            F.regexp_extract(path_col, batch_pattern, 1).alias("batch"),
            F.lit(files).alias("files"), F.lit(failed_n).alias("failed"),
            F.lit(records).alias("records"), qty.cast("double").alias("qty"))

    stacked = (part(listing, "source_path", 1, 0, 0, F.lit(0.0))
               .unionByName(part(failed, "source_path", 0, 1, 0, F.lit(0.0)))
               .unionByName(part(result, "source_path", 0, 0, 1, F.col("closeout_qty"))))
    per_batch = stacked.groupBy("batch").agg(
        F.sum("files").cast("long").alias("files"), F.sum("failed").cast("long").alias("failed"),
        F.sum("records").cast("long").alias("records"), F.sum("qty").alias("total_qty"))
    return per_batch.where(F.col("files") > 0).select(
        F.regexp_extract("batch", r"/([^/]+)/[0-9]{8}$", 1).alias("desk"),
        F.try_to_date(F.regexp_extract("batch", r"([0-9]{8})$", 1), "yyyyMMdd").alias("batch_date"),
        "files", "failed", "records", "total_qty")


def top_clients_by_quantity(result: DataFrame, k: int = 10,
                            salt_buckets: int = TOP_K_SALT_BUCKETS) -> DataFrame:
    """Per canonical product, the ``k`` clients with the largest net quantity.

    Ranking runs twice: within (product, client-hash bucket) to keep at most
    ``k`` per bucket, then per product over those survivors, so no single
    task ranks every client of a very popular product.
    """
    totals = (result.where(F.col("after_map_com_cd").isNotNull() & F.col("client_no").isNotNull())
              .groupBy("after_map_com_cd", "client_no").agg(_sum_qty()))
    order = [F.col("total_qty").desc(), F.col("client_no").asc()]
    salted = totals.withColumn("salt", F.pmod(F.xxhash64("client_no"), F.lit(salt_buckets)))
    first = Window.partitionBy("after_map_com_cd", "salt").orderBy(*order)
    survivors = salted.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k)
    final = Window.partitionBy("after_map_com_cd").orderBy(*order)
    return (survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("after_map_com_cd", F.col("rank").cast("int"), "client_no", "total_qty"))


def client_key(col: str = "client_no") -> Column:
    """Account number with case and every white-space character (spaces,
    tabs, line breaks from wrapped cells) removed."""
    return F.upper(F.translate(F.col(col), WHITESPACE, ""))


def client_spelling_variants(result: DataFrame) -> DataFrame:
    """Account numbers that differ only by case or white space.

    Records are first totalled per exact spelling (map-side combined, so a
    hot account costs one partial row per task); only then are the spellings
    of one normalised key gathered, and a key has as many entries as it has
    distinct spellings, not records. Keys with a single spelling are dropped.
    """
    per_spelling = (result.where(F.col("client_no").isNotNull())
                    .groupBy(client_key().alias("client_key"), "client_no")
                    .agg(_count(), _sum_qty()))
    spelling = F.struct("client_no", "records", "total_qty")
    return (per_spelling.groupBy("client_key")
            .agg(F.count(F.lit(1)).cast("int").alias("variants"),
                 F.array_sort(F.collect_list(spelling)).alias("spellings"),
                 F.sum("records").alias("records"), F.sum("total_qty").alias("total_qty"))
            .where(F.col("variants") >= 2))


# Call/put markers an option record may carry.
CALL_PUT_MARKERS = ["C", "P"]


def option_strike_checks(result: DataFrame) -> DataFrame:
    """Option records whose strike is missing or not a number, or whose
    call/put marker is not one of ``CALL_PUT_MARKERS``, with every problem
    found. A row-wise filter: no shuffle."""
    strike = F.col("traded_strike_price")
    cp = F.col("call_put")
    problems = F.filter(F.array(
        F.when(strike.isNull(), F.lit("strike_missing"))
         .when(num(strike).isNull(), F.lit("strike_not_numeric")),
        F.when(cp.isNull(), F.lit("call_put_missing"))
         .when(~cp.isin(*CALL_PUT_MARKERS), F.lit("call_put_not_c_or_p")),
    ), lambda p: p.isNotNull())
    return (result.where(F.col("com_type") == "O")
            .select("source_path", "table_idx", "row_idx", "exch_cd", "com_cd", "contract_date",
                    "traded_strike_price", "call_put", problems.alias("problems"))
            .where(F.size("problems") > 0))


def layout_drift_by_desk(outcomes: DataFrame, batch_pattern: str = BATCH_PATH_PATTERN) -> DataFrame:
    """Per desk and statement month, the tables each layout won (or that no
    layout recognised) and their share of the month's tables.

    A broker changing its statement format shows up as a layout's share
    falling, or the unrecognised share rising, from one month to the next.
    Tables are counted per (desk, month, layout) with map-side combining;
    the share window then runs over those few counts, not over tables.
    """
    batch = F.regexp_extract("source_path", batch_pattern, 1)
    counts = (outcomes.select(
                  F.regexp_extract(batch, r"/([^/]+)/[0-9]{8}$", 1).alias("desk"),
                  F.date_trunc("month", F.try_to_date(F.regexp_extract(batch, r"([0-9]{8})$", 1), "yyyyMMdd"))
                   .cast("date").alias("month"),
                  "layout")
              .where(F.col("desk") != "")
              .groupBy("desk", "month", "layout").agg(F.count(F.lit(1)).alias("tables")))
    month_total = F.sum("tables").over(Window.partitionBy("desk", "month"))
    return counts.select("desk", "month", "layout", "tables",
                         F.round(F.col("tables") / month_total, 6).alias("share"))


def header_inventory(evaluated: DataFrame) -> DataFrame:
    """Distinct headers of unrecognised tables, with how often they occur."""
    per_table = (evaluated.groupBy("file_id", "table_idx")
                 .agg(F.first("header").alias("header"), F.first("source_path").alias("source_path"),
                      F.first("winner").alias("winner")))
    return (per_table.where(F.col("winner").isNull())
            .groupBy("header")
            .agg(F.count(F.lit(1)).alias("tables"), F.count_distinct("source_path").alias("files"),
                 F.min("source_path").alias("first_path"))
            .select("header", F.size("header").cast("int").alias("width"), "tables", "files", "first_path"))


def contract_date_parse_failures(records: DataFrame) -> DataFrame:
    """Futures contract-date spellings no rule understood, with counts.

    ``records`` are cleaned up to quantity coercion, with the instrument type
    and the coalesced raw date.
    The code depends only on the spelling, so records are counted per
    spelling first (combined map-side) and the date rules then run once per
    distinct spelling instead of once per record.
    """
    futures = records.where((F.col("com_type") == "F") & F.col("raw_date").isNotNull())
    spellings = futures.groupBy("raw_date").agg(_count())
    # The code comes out of a one-element explode: a filter on a generated
    # column is neither pushed below the aggregation nor rewritten into the
    # full rule expression, so the rules stay a projection computed once per
    # spelling (and small enough for generated code).
    coded = with_contract_month_code(spellings, "raw_date", "__code")
    coded = coded.select("raw_date", "records", F.explode_outer(F.array("__code")).alias("__code"))
    return coded.where(F.col("__code").isNull()).select("raw_date", "records")


def misread_contract_months(records: DataFrame) -> DataFrame:
    """Spellings of futures' contract dates by what they look like, with impossible and expired months.

    ``records`` are as for ``contract_date_parse_failures``, with the date of their
    statement (``statement_date``). ``pattern`` is the spelling with every ASCII letter
    as ``A`` and every digit as ``9``. ``invalid`` counts records whose contract month
    is no month letter and year, ``expired`` those whose month lies before their
    statement's. ``example`` is the first such spelling, ``example_code`` how it was read.
    Spellings without a contract month are left out.
    """
    futures = records.where((F.col("com_type") == "F") & F.col("raw_date").isNotNull())
    spellings = futures.groupBy("raw_date", F.trunc("statement_date", "month").alias("stated")).agg(_count())
    coded = with_contract_month_code(spellings, "raw_date", "__code")
    # As above, the explode keeps the date rules a projection of their own.
    coded = coded.select("raw_date", "stated", "records", F.explode_outer(F.array("__code")).alias("code"))
    valid = F.col("code").rlike(rf"^[{MONTH_LETTERS}][0-9]{{4}}\z")
    months = F.substring("code", 2, 4).try_cast("int") * 12 + F.instr(F.lit(MONTH_LETTERS), F.substring("code", 1, 1))
    expired = valid & F.coalesce(months < F.year("stated") * 12 + F.month("stated"), F.lit(False))
    pattern = F.regexp_replace(F.regexp_replace("raw_date", "[A-Za-z]", "A"), "[0-9]", "9")
    example = F.min(F.when(~valid | expired, F.struct("raw_date", "code")))
    return (coded.where(F.col("code").isNotNull()).groupBy(pattern.alias("pattern"))
            .agg(F.sum("records").alias("records"), F.sum(F.when(valid, 0).otherwise(F.col("records"))).alias("invalid"),
                 F.sum(F.when(expired, F.col("records")).otherwise(0)).alias("expired"), example.alias("first"))
            .select("pattern", "records", "invalid", "expired", F.col("first.raw_date").alias("example"),
                    F.col("first.code").alias("example_code")))


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery (feed file, received_at) with its business date
    and number of distinct lines."""
    return feed.groupBy("feed_file", "received_at").agg(
        F.max("business_date").alias("business_date"),
        F.count_distinct("line_no").alias("lines"))


def late_feed_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries received after their business date, flagging re-deliveries."""
    deliveries = feed_deliveries(feed)
    per_file = Window.partitionBy("feed_file")
    first_seen = F.min("received_at").over(per_file)
    days_late = F.datediff(utc_date("received_at"), F.col("business_date"))
    return (deliveries.select("*", first_seen.alias("first_received"), days_late.alias("days_late"))
            .where(F.col("days_late") > 0)
            .select("feed_file", "received_at", "business_date", F.col("days_late").cast("int"),
                    F.col("lines").cast("long"), (F.col("received_at") > F.col("first_received")).alias("redelivery")))


def feed_delivery_diffs(feed: DataFrame) -> DataFrame:
    """Each re-delivery against the delivery before it: lines added, removed,
    changed and unchanged, matching lines by number.

    Every line is joined with its counterpart in the neighbouring delivery
    on (file, line number, delivery), so the work spreads over line numbers
    even when one file is very large.
    """
    lines = feed.distinct()
    order = Window.partitionBy("feed_file").orderBy("received_at")
    deliveries = (feed.select("feed_file", "received_at").distinct()
                  .select("feed_file", "received_at",
                          F.lag("received_at").over(order).alias("prev_received"),
                          F.lead("received_at").over(order).alias("next_received")))
    tagged = lines.join(deliveries, ["feed_file", "received_at"])
    fields = STANDARD_FIELDS
    cur = tagged.where(F.col("prev_received").isNotNull()).select(
        "feed_file", "line_no", F.col("received_at").alias("delivery"),
        *[F.col(c).alias(f"cur_{c}") for c in fields], F.lit(True).alias("in_cur"))
    prev = tagged.where(F.col("next_received").isNotNull()).select(
        "feed_file", "line_no", F.col("next_received").alias("delivery"),
        *[F.col(c).alias(f"prev_{c}") for c in fields], F.lit(True).alias("in_prev"))
    both = cur.join(prev, ["feed_file", "line_no", "delivery"], "full_outer")
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
    in_cur = F.coalesce("in_cur", F.lit(False))
    in_prev = F.coalesce("in_prev", F.lit(False))
    return (both.groupBy("feed_file", F.col("delivery").alias("received_at"))
            .agg(F.count_if(in_cur & ~in_prev).alias("added"),
                 F.count_if(in_prev & ~in_cur).alias("removed"),
                 F.count_if(in_cur & in_prev & ~same).alias("changed"),
                 F.count_if(in_cur & in_prev & same).alias("unchanged")))


def feed_line_history(feed: DataFrame) -> DataFrame:
    """Every delivered version of each feed line, oldest first, with the
    delivery it came from and which fields changed against the version
    before it (``new`` for a line's first delivery).

    Exact repeats within one delivery count once. One shuffle on (file, line
    number) serves both the de-duplication and the window, so each group
    holds one line's deliveries and the work spreads over lines even when
    one file is very large.
    """
    fields = STANDARD_FIELDS
    order = Window.partitionBy("feed_file", "line_no").orderBy("received_at", *fields)
    versions = (feed.select("feed_file", "line_no", "received_at", "business_date", *fields)
                .repartition("feed_file", "line_no").distinct())
    lagged = versions.select(
        "*", F.row_number().over(order).alias("version"),
        F.lag("received_at").over(order).alias("previous_received_at"),
        *[F.lag(c).over(order).alias(f"prev_{c}") for c in fields])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in fields]),
                       lambda name: name.isNotNull())
    is_new = F.col("version") == 1
    status = (F.when(is_new, F.lit("new"))
              .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    return lagged.select(
        "feed_file", "line_no", F.col("version").cast("int"), "received_at", "business_date",
        "previous_received_at", status.alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"),
        *fields)


def spec_coverage(clean_spec: DataFrame, result: DataFrame) -> DataFrame:
    """For every canonical code: matched records and quantity, zero if none."""
    codes = clean_spec.select("cq_code").distinct()
    matched = (result.where(F.col("after_map_com_cd").isNotNull())
               .groupBy(F.col("after_map_com_cd").alias("cq_code")).agg(_count(), _sum_qty()))
    joined = codes.join(matched, "cq_code", "left")
    records = F.coalesce("records", F.lit(0)).cast("long")
    return joined.select("cq_code", records.alias("records"),
                         F.coalesce("total_qty", F.lit(0.0)).alias("total_qty"),
                         (records > 0).alias("used"))


def approx_distinct_clients_per_product(result: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients per canonical product, never above the
    product's exact row count.

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``): one compact
    binary sketch per product and partition, merged after one shuffle. Small
    counts are kept exactly by the sketch's list mode; at ``lg_config_k``
    14 the relative standard error is under 1%.
    """
    agg = (result.where(F.col("after_map_com_cd").isNotNull())
           .groupBy("after_map_com_cd")
           .agg(F.count(F.lit(1)).alias("exact_rows"),
                F.hll_sketch_estimate(F.hll_sketch_agg("client_no", lg_config_k)).alias("est")))
    return agg.select("after_map_com_cd", "exact_rows",
                      F.least(F.col("est"), F.col("exact_rows")).cast("long").alias("est_clients"))


def approx_quantity_quantiles(result: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile quantity per exchange."""
    agg = result.groupBy("exch_cd").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("closeout_qty", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("exch_cd", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_products(result: DataFrame, share: float = 0.01) -> DataFrame:
    """Product roots holding at least ``share`` of all records.

    Counts are exact (combined map-side); the total comes from a scalar
    subquery over the same aggregation, which Spark runs once and reuses.
    """
    counts = result.groupBy("com_cd").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))


# Groups that the codes of one exchange are spread over when compared with its alias keys.
CODE_GROUPS = 16


def suggest_spec_matches(result: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest a specification product for each unmatched exchange and code.

    Candidates are the alias keys listed on the same exchange. Each is scored
    by how alike the codes are (edit distance relative to the longer code)
    and by what matched records teach: the share of the unmatched pair's
    clients who also closed out the candidate product on that exchange. The
    best-scoring candidate per pair is returned.

    ``result`` is read once. What clients closed out is kept as a checkpoint, with
    one row per exchange, client and product or unmatched code.
    """
    def probe(c):
        return F.upper(strip(c))

    checkpoint_root(result.sparkSession)
    product = F.col("after_map_com_cd")
    facts = (result.where(F.col("exch_cd").isNotNull() & (product.isNotNull() | F.col("com_cd").isNotNull()))
             .groupBy(probe("exch_cd").alias("ex"), "client_no", product.alias("cq_code"),
                      F.when(product.isNull(), probe("com_cd")).alias("code"))
             .agg(F.count(F.lit(1)).alias("records")).checkpoint())
    unmatched = facts.where(F.col("cq_code").isNull())
    pairs = unmatched.groupBy("ex", "code").agg(F.sum("records").alias("records"), F.count("client_no").alias("clients"))
    keys = lookup.select(F.col("alias_exchange").alias("ex"), F.col("alias_code").alias("cand_code"),
                         "cq_code", "product_name")
    # One exchange may have most of the codes, so its codes are spread over several groups.
    spread_pairs = pairs.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(CODE_GROUPS)).cast("int"))
    spread_keys = keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CODE_GROUPS - 1))))
    candidates = spread_pairs.join(spread_keys, ["ex", "part"]).drop("part")
    longest = F.greatest(F.length("code"), F.length("cand_code"))
    similarity = F.lit(1.0) - F.levenshtein("code", "cand_code") / longest
    candidates = candidates.withColumn("name_similarity", similarity)

    # A client has no more products than the specification, but may have any number of
    # unmatched codes. These travel in CODE_GROUPS parts, each of which is compared on its own.
    client = ["ex", "client_no"]
    part = F.pmod(F.xxhash64("code"), F.lit(CODE_GROUPS)).alias("part")
    products_of = facts.where(F.col("cq_code").isNotNull()).groupBy(*client).agg(F.collect_list("cq_code").alias("cq_codes"))
    shared = (unmatched.groupBy(*client, part).agg(F.collect_list("code").alias("codes"))
              .join(products_of, client).repartition(*client, "part")
              .select("ex", "cq_codes", F.explode("codes").alias("code"))
              .select("ex", "code", F.explode("cq_codes").alias("cq_code"))
              .groupBy("ex", "code", "cq_code").agg(F.count(F.lit(1)).alias("shared_clients")))
    scored = (candidates.join(shared, ["ex", "code", "cq_code"], "left")
              .withColumn("client_overlap",
                          F.coalesce(F.col("shared_clients") / F.col("clients"), F.lit(0.0)))
              .withColumn("score", F.lit(0.5) * F.col("name_similarity") + F.lit(0.5) * F.col("client_overlap")))
    found = F.struct("cq_code", "product_name", "cand_code", "name_similarity", "client_overlap", "score")
    first = F.struct((-F.col("score")).alias("below"), "cq_code", "cand_code")
    return (scored.where(F.col("score") > 0)
            .groupBy("ex", "code", "records").agg(F.min_by(found, first).alias("best"))
            .select("ex", "code", "records", "best.*")
            .select(F.col("ex").alias("exch_cd"), F.col("code").alias("com_cd"), "records",
                    F.col("cq_code").alias("suggested_cq_code"),
                    F.col("product_name").alias("suggested_product_name"),
                    F.col("cand_code").alias("via_alias_code"),
                    "name_similarity", "client_overlap", "score"))
