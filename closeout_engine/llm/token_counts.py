"""Token counts of texts, without their tokens.

Texts are encoded in batches on the executors, and only their lengths come back.
They are cut where no token can lie across the cut: at white space and, in long
stretches without any, at some other places. Equal pieces of a batch of texts are
encoded once. Batches are balanced by bytes, whatever the number of texts or
pieces, so a task never holds the tokens of more than a batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from closeout_engine.llm.common import free_name, read_table, slices, text_of

SLICE_BYTES = 8 << 20
# Characters encoded at once, and in a piece of a long stretch without white space.
BATCH_CHARACTERS = 256 << 10
PIECE_CHARACTERS = 32 << 10
# Besides what white space parts, word vocabularies join neither a digit and a
# letter, nor a mark of Chinese text and what follows it.
SAFE_END = re.compile(r"[0-9](?=[A-Za-z])|[、。，](?=[^\W_])")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    # Spark runs one task per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """Cut a text after at least ``size`` characters, but only at safe places."""
    start = 0
    while len(text) - start > size and (found := SAFE_END.search(text, start + size)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def encoded_lengths(texts: list[str], encoder: Tokenizer) -> np.ndarray:
    """The number of tokens of every text, encoded in batches of about equal size."""
    counts = np.zeros(len(texts), np.int64)
    waiting, owners, held = [], [], 0

    def count() -> None:
        np.add.at(counts, owners, [len(e) for e in encoder.encode_batch_fast(waiting, add_special_tokens=False)])

    for owner, text in enumerate(texts):
        for piece in pieces(text):
            if waiting and held + len(piece) > BATCH_CHARACTERS:
                count()
                waiting, owners, held = [], [], 0
            waiting.append(piece)
            owners.append(owner)
            held += len(piece)
    if waiting:
        count()
    return counts


def token_counts(texts: pa.Array, encoder: Tokenizer) -> np.ndarray:
    """The number of tokens of every text of a column without nulls."""
    lists = pc.ascii_split_whitespace(texts)
    coded = pc.list_flatten(lists).dictionary_encode()
    lengths = encoded_lengths(coded.dictionary.to_pylist(), encoder)[coded.indices.to_numpy()]
    # Sums of whole numbers below 2**53 are exact in doubles.
    return np.bincount(pc.list_parent_indices(lists).to_numpy(), lengths, len(texts)).astype(np.int64)


def with_token_counts(docs: DataFrame, text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Replace the text by its size: ``n_bytes`` in UTF-8 and ``n_tokens``.

    Tokens are those of the word vocabulary in ``vocabulary_path``, without begin
    and end tokens; a special token's own string in a text counts as that token.
    Null and empty texts have none. Other columns and repeated rows pass through;
    existing columns named ``n_bytes`` or ``n_tokens`` are replaced.
    """
    path = vocabulary_path or default_vocabulary()
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "n_bytes", "n_tokens")]
    names = [f.name for f in kept]
    given = free_name(docs, "given")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, given, SLICE_BYTES):
            texts = part.column(given)
            counts = token_counts(texts, tokenizer(path))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in names], pc.binary_length(texts).cast(pa.int64()), pa.array(counts)],
                [*names, "n_bytes", "n_tokens"])

    schema = T.StructType([*kept, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(*names, text_of(docs[text_col]).alias(given)).mapInArrow(count, schema)


def document_sizes(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    return (with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
