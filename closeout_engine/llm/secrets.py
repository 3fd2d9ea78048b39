"""Secrets in documents, told apart by who owns them.

Patterns find assignments to secret names, access keys and long hexadecimal
strings. Other long strings of mixed letters and digits may be keys as well,
or examples that everybody copies. That shows only over the whole corpus: each
candidate is counted by the different texts and the owners that have it, where
copies of a text count once, for one owner. Strings that many texts or owners
share are examples; all others are reported too.
Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, stored, text_of
from closeout_engine.operators.skew import joined_spread

# Kinds in the order in which they are listed at the same position: pattern,
# the group that must be long enough (0: the whole match), and its least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "key": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
ADDED = "key"
# From this many owners or different texts on, a string is a widely copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_TEXTS = 10


def spans(matches: Column, gaps: Column, kind: str) -> Column:
    """Where the matches lie, from their lengths and those of the text between them."""
    pattern, group, least = KINDS[kind]

    def total(texts: Column, n: Column) -> Column:
        return F.aggregate(F.slice(texts, F.lit(1), n), F.lit(0), lambda sum_, t: sum_ + F.length(t))

    def span(match: Column, i: Column) -> Column:
        start = total(gaps, i + 1) + total(matches, i)
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("order"),
                        (start + F.length(match)).alias("end"), F.length(value).alias("size"),
                        F.xxhash64(value).alias("value"))

    return F.filter(F.transform(matches, span), lambda s: s["size"] >= least)


def written(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["order"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, owner_col: str = "source") -> DataFrame:
    """Find secrets in every whole text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``; ``base``, the spans of the
    three fixed kinds; ``spans``, which adds long mixed strings that are no
    examples; and ``examples``, how many of the spans found are strings shared by
    at least three owners or ten different texts. A span has ``start`` and ``end`` (code points, end
    exclusive) and ``order``, its kind's place in ``KINDS``. Null texts count as
    empty, and a null owner is an owner. Rows that repeat an id are expected to
    repeat the text. Other columns are not read.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"),
                        F.coalesce(docs[owner_col].cast("string"), F.lit("")).alias("owner"),
                        text_of(docs["text"]).alias("text"))
    matched = texts.select("*", *[F.regexp_extract_all("text", F.lit(KINDS[k][0]), F.lit(0)).alias(k) for k in KINDS])
    none = F.array().cast("array<struct<start:int,order:int,end:int,size:int,value:bigint>>")
    found = stored(matched.select("doc_id", "owner", F.xxhash64("text").alias("text_hash"), F.array_sort(F.concat(*[
        F.when(F.size(k) > 0, spans(F.col(k), F.split("text", KINDS[k][0], -1), k)).otherwise(none)
        for k in KINDS])).alias("all")), "secret-spans")

    strings = (found.where(F.size("all") > 0).dropDuplicates(["doc_id"])
               .select("doc_id", "owner", "text_hash", F.explode("all").alias("span"))
               .withColumn("value", F.col("span.value")))
    spread = (strings.groupBy("value", "text_hash").agg(F.min("owner").alias("owner"))
              .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("value").agg(((F.count(F.lit(1)) >= EXAMPLE_OWNERS) | (F.sum("texts") >= EXAMPLE_TEXTS))
                                    .alias("example")))
    added = list(KINDS).index(ADDED)
    per_doc = (joined_spread(strings, spread, ["value"], "doc_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct("span", "example")).alias("counted")))
    base = F.filter("all", lambda s: s["order"] != added)
    own = F.transform(F.filter(F.coalesce("counted", F.array()), lambda c: (c["span"]["order"] == added)
                               & ~c["example"]), lambda c: c["span"])
    # What a base span covers already isn't added again.
    fresh = F.filter(own, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (found.join(per_doc, "doc_id", "left")
            .select("doc_id", base.alias("base"), F.array_sort(F.concat(base, fresh)).alias("spans"),
                    F.size(F.filter(F.coalesce("counted", F.array()), lambda c: c["example"]))
                    .alias("examples")))


def count_of(found: Column, kind: str) -> Column:
    """How many spans are of this kind."""
    order = list(KINDS).index(kind)
    return F.size(F.filter(found, lambda s: s["order"] == order)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where."""
    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS if kind != ADDED]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), "examples")
