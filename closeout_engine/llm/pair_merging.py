"""Byte-pair encoding with a published vocabulary, by proposal and check.

A word is first cut greedily into the longest vocabulary entries. That is often,
but not always, what merging pairs by rank would give. It is the same exactly
when every two neighbours are compatible, that is when merging their bytes from
scratch would give these two tokens again. All neighbours of all new words are
checked at once in numpy, and only words with an incompatible pair are merged
step by step. Corpora repeat their words, so each task remembers the tokens of
words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout_engine.llm.common import free_name, read_table, slices, text_of

# How byte-level vocabularies of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max
# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 300_000
SLICE_BYTES = 2 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairVocabulary:
    """A byte-level vocabulary with its merges, and the words seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = byte_of_character()
        vocabulary = spec["model"]["vocab"]
        self.ids = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()}
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.made_at = np.full(self.size, -1)
        keys = np.empty(len(merges), np.int64)
        self.merges = {}
        for rank, (a, b) in enumerate(merges):
            x, y, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            keys[rank] = x * self.size + y
            self.merges[x, y] = rank, whole
            if self.made_at[whole] < 0:
                self.left[whole], self.right[whole], self.made_at[whole] = x, y, rank
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        spelled = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.bytes_of = np.array([*(spelled.get(i, b"") for i in range(self.size)), b""], object)
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.words = regex.compile(WORDS)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, NEVER if they don't."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of two tokens gives both again.

        Walks back through the merges that made the two tokens, the latest
        first, and looks at the two pieces that touch each other at each time.
        If those could have merged before one of them was used up in its own
        token, the cut between the tokens would not exist. Equal ranks merge
        from left to right.
        """
        fine = np.ones(len(left), bool)
        todo = np.arange(len(left))
        a, b = left.astype(np.int64), right.astype(np.int64)
        a_used, b_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(todo):
            rank = self.merge_rank(a, b)
            clash = (rank < a_used) & (rank <= b_used) & (rank < NEVER)
            fine[todo[clash]] = False
            made_a, made_b = self.made_at[a], self.made_at[b]
            go = ~clash & ((made_a >= 0) | (made_b >= 0))
            todo, a, b, a_used, b_used = todo[go], a[go], b[go], a_used[go], b_used[go]
            made_a, made_b = made_a[go], made_b[go]
            undo_a = made_a > made_b
            a_used, b_used = np.where(undo_a, made_a, a_used), np.where(undo_a, b_used, made_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def longest_first(self, word: bytes) -> list[int]:
        ids, found, at, end = self.ids, [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def merged(self, word: bytes) -> list[int]:
        """Merge pairs by rank, the leftmost of equals first."""
        merges = self.merges
        tokens: list[int | None] = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(tokens)), -1], list(range(-1, len(tokens) - 1))
        waiting = [(merges[p][0], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = merges[pair][1], None, after[j]
            if (k := after[i]) >= 0:
                before[k] = i
                if (new := (tokens[i], tokens[k])) in merges:
                    heapq.heappush(waiting, (merges[new][0], i, new))
            if (k := before[i]) >= 0 and (new := (tokens[k], tokens[i])) in merges:
                heapq.heappush(waiting, (merges[new][0], k, new))
        return [t for t in tokens if t is not None]

    def learn(self, words: list[str]) -> None:
        """Find the tokens of new words and remember them."""
        spelled = [word.encode() for word in words]
        found = [[self.special[w]] if w in self.special else self.longest_first(b) for w, b in zip(words, spelled)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for tokens in found for t in tokens), np.int64, counts.sum())
        word_of = np.repeat(np.arange(len(found)), counts)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = ~self.compatible(flat[inside], flat[inside + 1])
        failing = np.unique(word_of[inside[wrong]])
        if len(failing):
            for i in failing:
                found[i] = self.merged(spelled[i])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((t for tokens in found for t in tokens), np.int64, counts.sum())
        self.tokens = np.concatenate([self.tokens, flat.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def cut(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.words.findall(text)
        pieces = self.special_pattern.split(text)
        return [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else self.words.findall(piece))]

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Token ids of every text; null stays null."""
        if len(self.known) > REMEMBERED:
            self.forget()
        known, numbers, ends, missing, new = self.known, [], [0], [], []
        for text in texts:
            missing.append(text is None)
            for word in self.cut(text or ""):
                if (number := known.get(word)) is None:
                    number = known[word] = len(known)
                    new.append(word)
                numbers.append(number)
            ends.append(len(numbers))
        if new:
            self.learn(new)
        number = np.array(numbers, np.int64)
        first, counts = self.starts[number], self.starts[number + 1] - self.starts[number]
        stops = np.concatenate([[0], np.cumsum(counts)])
        flat = self.tokens[np.repeat(first - stops[:-1], counts) + np.arange(stops[-1])]
        return pa.ListArray.from_arrays(pa.array(stops[ends].astype(np.int32)), pa.array(flat, pa.int32()),
                                        mask=pa.array(missing))

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        """The text of every list of ids; null stays null."""
        ids = pc.fill_null(column.values, -1).to_numpy()
        ends = column.offsets.to_pylist()
        known = (ids >= 0) & (ids < self.size)
        spelled = self.bytes_of[np.where(known, ids, self.size)]
        return pa.array([b"".join(spelled[a:b].tolist()).decode("utf-8", "replace") if there else None
                         for a, b, there in zip(ends, ends[1:], column.is_valid().to_pylist())], pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PairVocabulary:
    return PairVocabulary(path)


def _with_columns(df: DataFrame, source: str, new: dict[str, T.DataType], limit: int, work) -> DataFrame:
    """Add the columns that ``work`` makes from slices of the column ``source``."""
    kept = [f for f in df.schema.fields if f.name not in new]
    names = [f.name for f in kept]
    # The source travels once, also where it is kept or replaced.
    given = source if source in names else free_name(df, "given")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, given, limit):
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], *work(part.column(given))],
                                             [*names, *new])

    sent = df.select(*names) if given == source else df.select(*names, df[source].alias(given))
    return sent.mapInArrow(run, T.StructType([*kept, *[T.StructField(name, kind) for name, kind in new.items()]]))


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 vocabulary_path: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as ``ids_col``, an array of int.

    The ids are those of merging pairs by rank. A special token's own string in
    a text counts as that token. Null texts give null, empty texts an empty
    array. Other columns and repeated rows pass through; an existing column
    named ``ids_col`` is replaced.
    """
    path = vocabulary_path or default_vocabulary()
    return _with_columns(docs, text_col, {ids_col: T.ArrayType(T.IntegerType())}, SLICE_BYTES,
                         lambda column: [vocabulary(path).encode(column.to_pylist())])


def decode_tokens(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "text",
                  vocabulary_path: str | None = None) -> DataFrame:
    """Add the text that token ids stand for as ``text_col``; the reverse of
    ``encode_texts``. Null gives null; ids outside the vocabulary give nothing."""
    path = vocabulary_path or default_vocabulary()
    return _with_columns(docs, ids_col, {text_col: T.StringType()}, SLICE_BYTES,
                         lambda column: [vocabulary(path).decode(column)])


def encode_and_decode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                      decoded_col: str = "decoded", vocabulary_path: str | None = None) -> DataFrame:
    """Add the token ids of every text and, as ``decoded_col``, the text those ids stand for.

    The same as ``encode_texts`` followed by ``decode_tokens``, in one pass, so
    that a task needs one Python process and sends its ids only once.
    ``decoded_col`` may be ``text_col``, which is then replaced.
    """
    path = vocabulary_path or default_vocabulary()

    def work(column: pa.Array) -> list[pa.Array]:
        ids = vocabulary(path).encode(column.to_pylist())
        return [ids, vocabulary(path).decode(ids)]

    return _with_columns(docs, text_col, {ids_col: T.ArrayType(T.IntegerType()), decoded_col: T.StringType()},
                         SLICE_BYTES, work)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, ids and decoded text of every document, as digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_of(F.col("text")).alias("text"))
    return (encode_and_decode(docs)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
