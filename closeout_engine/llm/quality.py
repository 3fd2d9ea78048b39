"""Document quality by ordinal regression on graded ratings.

Grades are ordered, so one weighted sum of text features is shared by all of
them and ordered thresholds cut it into grades (a cumulative-link model with
the logistic link). Features are the shares of hashed three-byte strings in a
text and the share of words that repeat the word before them. The model gives
the expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout_engine.llm.common import free_name, read_table, slices
from closeout_engine.llm.hashed_words import text_bytes, word_hashes
from closeout_engine.llm.labelled import labelled_sample

BITS = 12
SLICE_BYTES = 1 << 20


def hashed_strings(data: np.ndarray) -> np.ndarray:
    """The feature number of every three-byte string."""
    if len(data) < 3:
        return np.empty(0, np.int64)
    wide = data.astype(np.uint64)
    joined = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    return (joined * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


def repeat_shares(column: pa.Array) -> np.ndarray:
    """The share of each text's words that equal the word before."""
    hashes, texts = word_hashes(column)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) \
        else np.zeros(1, np.int64)
    first, last = texts[:-1], texts[1:]
    return np.where(last - first > 1, same[last] - same[np.minimum(first + 1, last)], 0) / np.maximum(1, last - first)


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text."""
    data, texts = text_bytes(column)
    strings = hashed_strings(data)
    table = np.zeros((len(column), (1 << BITS) + 1), np.float32)
    for i, (a, b) in enumerate(zip(texts, texts[1:])):
        if b - a > 2:
            table[i, :-1] = np.bincount(strings[a:b - 2], minlength=1 << BITS) / (b - a - 2)
    table[:, -1] = repeat_shares(column)
    return table


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and the thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def sums(self, column: pa.Array) -> np.ndarray:
        data, texts = text_bytes(column)
        totals = np.concatenate([[0], np.cumsum(self.weights[hashed_strings(data)], dtype=np.float64)])
        first, last = texts[:-1], np.maximum(texts[1:] - 2, texts[:-1])
        last, first = np.minimum(last, len(totals) - 1), np.minimum(first, len(totals) - 1)
        return (totals[last] - totals[first]) / np.maximum(1, last - first) + self.weights[-1] * repeat_shares(column)

    def tails(self, column: pa.Array) -> np.ndarray:
        """The chance of each grade from 1 up, or a higher one, per text."""
        return chance(self.sums(column)[:, None] - self.thresholds[None, :])


def fit(x: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 300, rate: float = 0.05,
        decay: float = 1e-3) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps on the likelihood of the grades.

    ``x`` is scaled in place, as it is the largest thing in the task's memory.
    """
    middle = x.mean(axis=0)
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x) / len(x) - middle**2, 0)) + np.float32(1e-4)
    x -= middle
    x /= spread
    shares = np.cumsum(np.bincount(grades, minlength=n_grades) + 1) / (len(grades) + n_grades)
    cuts = np.log(shares[:-1] / (1 - shares[:-1]))
    # The first threshold and the logarithms of the gaps keep the thresholds in order.
    free = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.diff(cuts) + 1e-6)])
    n, speed, size = x.shape[1], np.zeros(len(free)), np.zeros(len(free))
    for step in range(1, steps + 1):
        gaps = np.exp(free[n + 1:])
        cuts = free[n] + np.concatenate([[0], np.cumsum(gaps)])
        total = x @ free[:n].astype(np.float32)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = (chance(edges[grades + i] - total) for i in (1, 0))
        inside = np.maximum(upper - lower, 1e-9)
        to_upper = np.bincount(grades, upper * (1 - upper) / inside, n_grades)[:-1]
        to_lower = np.bincount(grades, lower * (1 - lower) / inside, n_grades)[1:]
        to_cuts = (to_upper - to_lower) / len(x)
        to_gaps = np.cumsum(to_cuts[::-1])[::-1][1:] * gaps
        to_weights = x.T @ ((upper + lower - 1) / len(x)).astype(np.float32) - decay * free[:n]
        slope = np.concatenate([to_weights, [to_cuts.sum()], to_gaps])
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        free += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    weights = free[:n] / spread
    cuts = free[n] + np.concatenate([[0], np.cumsum(np.exp(free[n + 1:]))])
    return OrdinalModel(weights, cuts + weights @ middle)


def fitted(docs: DataFrame, labels: DataFrame, n_grades: int, max_rows: int) -> OrdinalModel:
    """Fit a model in one task on at most ``max_rows`` labelled documents."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, grades = None, []
        for part in slices(batches, "text", SLICE_BYTES):
            if table is None:
                table = np.zeros((max_rows, (1 << BITS) + 1), np.float32)
            for some in np.array_split(np.arange(part.num_rows), part.num_rows // 200 + 1):
                rows = part.slice(some[0], len(some))
                if len(grades) + len(some) > len(table):
                    table = np.concatenate([table, np.zeros_like(table)])
                table[len(grades):len(grades) + len(some)] = features(rows.column("text"))
                grades += rows.column("label").to_pylist()
        if grades:
            model = fit(table[:len(grades)], np.array(grades, np.int64), n_grades)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tolist()],
                                              "thresholds": [model.thresholds.tolist()]})

    rows = (labelled_sample(docs, labels, max_rows).repartition(1)
            .mapInArrow(learn, "weights array<double>, thresholds array<double>").collect())
    if not rows:
        return OrdinalModel(np.zeros((1 << BITS) + 1), np.zeros(n_grades - 1))
    return OrdinalModel(np.array(rows[0].weights), np.array(rows[0].thresholds))


def quality(docs: DataFrame, labels: DataFrame, n_grades: int, wanted: int = 1, max_rows: int = 5_000,
            grade_col: str = "expected_grade", chance_col: str = "tail_chance") -> DataFrame:
    """Add ``expected_grade`` and ``tail_chance`` to every document.

    ``labels`` has ``doc_id`` and ``label``, a grade from 0 to ``n_grades - 1``.
    ``tail_chance`` is the probability of grade ``wanted`` or higher. Whole texts
    are scored. Null and empty texts have no features and get the grade of a text
    with none; without labels every document gets the same. Columns of ``docs``
    with these two names are replaced, all others and repeated rows pass through.
    """
    model = fitted(docs, labels.select("doc_id", F.col("label").cast("int")), n_grades, max_rows)
    kept = [c for c in docs.columns if c not in (grade_col, chance_col)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            tails = model.tails(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in kept], pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])],
                [*kept, grade_col, chance_col])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(grade_col, T.DoubleType()),
                           T.StructField(chance_col, T.DoubleType())])
    return docs.select(*kept).mapInArrow(score, schema)


def ratings(labels: DataFrame) -> DataFrame:
    """Three grades from the labels: 0 poor, 1 well written but toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("label"))


def accepted(docs: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Keep the documents that are more likely well written than poor, with their columns."""
    chance_col = free_name(docs, "tail_chance")
    scored = quality(docs, ratings(labels), 3, grade_col=free_name(docs, "expected_grade"), chance_col=chance_col)
    return scored.where(F.col(chance_col) >= least_chance).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether selection keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (quality(docs, ratings(read_table(spark, folder, "labels")), 3)
            .select("doc_id", "expected_grade", "tail_chance", (F.col("tail_chance") >= 0.5).alias("accepted")))
