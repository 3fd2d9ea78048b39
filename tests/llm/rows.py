"""Small document tables for the corpus tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, extra=None):
    """A documents table of ``texts``, with ids from 0."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in extra or []:
        df = df.withColumn(name, df["doc_id"] * 0 + 7)
    return df
