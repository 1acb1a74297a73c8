"""Text quality on an ordered scale: cumulative-link regression over hashed text features.

One weight vector is shared by all grades and ordered thresholds cut its score into them:
`P(grade <= k) = sigmoid(threshold_k - score)`. That gives an expected grade and the probability of
reaching a wanted grade, from labels that are ordered but not evenly spaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch, table
from salescast.llm.words import SYMBOL, WORD, Tokens, texts_of, tokens

HASH_BITS = 18
SHARES = (0.02, 0.05, 0.1, 0.2, 0.4)
SHAPES = 3
WIDTH = (1 << HASH_BITS) + SHAPES * len(SHARES)
PLAIN = np.frombuffer(b".,?!-'", np.uint8)
TOXIC, POOR, GOOD = 0, 1, 2


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the features in `kept` (others weigh nothing) and the ordered thresholds."""

    kept: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(WIDTH)
        out[self.kept] = self.weights
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _shape_features(data: np.ndarray, offsets: np.ndarray, found: Tokens) -> Iterator[tuple[np.ndarray, int]]:
    """Texts whose share of capitals, unusual symbols or immediately repeated words reaches each step."""
    n = len(offsets) - 1
    words = found.kind == WORD
    owner, hashes = found.text[words], found.hash[words]
    n_words = np.maximum(1, np.bincount(owner, minlength=n))
    capitals = np.diff(np.r_[0, np.cumsum((data >= 65) & (data <= 90))][offsets]) / np.maximum(1, np.diff(offsets))
    plain = (found.end - found.start == 1) & np.isin(data[found.start], PLAIN)
    symbols = np.bincount(found.text[(found.kind == SYMBOL) & ~plain], minlength=n) / n_words
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][same], minlength=n) / n_words
    feature = 1 << HASH_BITS
    for values in (capitals, symbols, repeats):
        for share in SHARES:
            yield np.flatnonzero(values >= share), feature
            feature += 1


def features(data: np.ndarray, offsets: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted `text, feature` pairs, each once: hashed words and symbol runs present, and shape steps reached.

    `used` marks the features worth listing.
    """
    found = tokens(data, offsets)
    owner, hashed = found.text, (found.hash >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    if used is not None:
        wanted = used[hashed]
        owner, hashed = owner[wanted], hashed[wanted]
    pairs = [owner * WIDTH + hashed]
    pairs += [texts * WIDTH + feature for texts, feature in _shape_features(data, offsets, found)]
    return np.divmod(np.unique(np.concatenate(pairs)), WIDTH)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in texts_of(batch.column(1)):
            n = len(offsets) - 1
            owner, feature = features(data, offsets)
            ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists], ["grade", "features"])


def _gradients(model: OrdinalModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log-loss gradient of one partition: of the kept weights, then of the thresholds."""
    weights, cuts = model.dense(), model.thresholds
    total = np.zeros(len(model.kept) + len(cuts))
    for batch in batches:
        grade = batch.column(0).to_numpy()
        lists = batch.column(1)
        feature = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())
        score = np.bincount(row, weights[feature], minlength=len(grade))
        below = np.vstack([0 * score, _sigmoid(cuts[:, None] - score), 0 * score + 1])
        slope = below * (1 - below)
        at = np.arange(len(grade))
        chance = np.maximum(below[grade + 1, at] - below[grade, at], 1e-12)
        upper, lower = slope[grade + 1, at] / chance, slope[grade, at] / chance
        total[: len(model.kept)] += np.bincount(feature, (upper - lower)[row], minlength=WIDTH)[model.kept]
        by_cut = np.bincount(grade, -upper, len(cuts) + 1)[:-1] + np.bincount(grade, lower, len(cuts) + 1)[1:]
        total[len(model.kept) :] += by_cut
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gradient"])


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int = 3,
    max_rows: int = 20_000,
    min_share: float = 0.002,
    steps: int = 60,
    rate: float = 0.1,
    prior: float = 5.0,
) -> OrdinalModel | None:
    """Fit the model on the texts of `docs` rated in `ratings` (doc_id, grade from 0 to `grades - 1`).

    At most `max_rows` ratings are used, chosen by a hash of the id, so reruns agree. Features present in
    under `min_share` of the rated texts get no weight, and `prior` pulls weights to zero the more the fewer texts
    are rated. Every step sums the gradient over the partitions of
    the sample; only that sum, of fixed width, reaches the driver. Ratings with a null grade or id do not
    count; None is returned when no rated text is left.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    usable = ratings.where(F.col("grade").between(0, grades - 1) & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)
    # The hint is safe: the chosen ratings are at most `max_rows` narrow rows.
    rated = docs.select("doc_id", "text").join(F.broadcast(scratch.write(chosen)), "doc_id")
    sample = rated.select(F.col("grade").cast("int"), F.col("text").cast("binary"))
    sample = scratch.write(sample.mapInArrow(_feature_lists, "grade int, features array<int>").repartition(6))
    by_grade = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    n = sum(by_grade.values())
    if not n:
        return None
    common = sample.select(F.explode("features").alias("f")).groupBy("f").count().where(F.col("count") >= min_share * n)
    kept = np.sort(np.array([r["f"] for r in common.select("f").collect()], np.int64))
    reached = (np.cumsum([by_grade.get(k, 0) for k in range(grades)])[:-1] + 0.5) / (n + 1)
    at = np.r_[np.zeros(len(kept)), np.log(reached / (1 - reached))]
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        model = OrdinalModel(kept, at[: len(kept)], at[len(kept) :])
        parts = sample.mapInArrow(lambda batches, m=model: _gradients(m, batches), "gradient binary").collect()
        gradient = np.sum([np.frombuffer(p["gradient"]) for p in parts], axis=0) / n
        gradient[: len(kept)] += prior / n * at[: len(kept)]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        at[len(kept) :] = np.sort(at[len(kept) :])
    return OrdinalModel(kept, at[: len(kept)], at[len(kept) :])


def grader(model: OrdinalModel | None, wanted: int = GOOD) -> Callable[[Column], Column]:
    """A column function from whole texts to `struct(expected_grade, tail_probability)`.

    `tail_probability` is the chance of a grade of at least `wanted`. Null and empty texts have no feature
    and get the thresholds' own grade. Without a model both values are null.
    """
    names = ["expected_grade", "tail_probability"]
    if model is None:
        return lambda text: F.struct(*(F.lit(None).cast("double").alias(name) for name in names))

    def grades(texts: pa.Array) -> pa.Array:
        weights = model.dense()
        used = weights[: 1 << HASH_BITS] != 0
        expected, tail = [np.empty(0)], [np.empty(0)]
        for _, data, offsets in texts_of(texts):
            owner, feature = features(data, offsets, used)
            score = np.bincount(owner, weights[feature], minlength=len(offsets) - 1)
            above = _sigmoid(score - model.thresholds[:, None])
            expected.append(above.sum(axis=0))
            tail.append(above[wanted - 1])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (expected, tail)], names)

    graded = F.arrow_udf(grades, "expected_grade double, tail_probability double")
    return lambda text: graded(text.cast("binary"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from two-way labels: toxic texts lowest, poor ones next, good ones highest."""
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    return labels.select("doc_id", grade.alias("grade"))


def select(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text is good with a probability of at least `least`.

    The model is fitted on the documents that `labels` names. Without any usable label all rows stay.
    """
    return docs.where(_good(grader(fit(docs, ratings(labels)))(F.col("text")), least))


def _good(graded: Column, least: float) -> Column:
    return F.coalesce(graded["tail_probability"] >= least, F.lit(True))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the whole `documents` table that a model of its `labels` finds neither poor nor toxic."""
    docs = table(spark, root, "documents")
    model = fit(docs, ratings(table(spark, root, "labels")))
    graded = docs.select("doc_id", grader(model)(F.col("text")).alias("grade"))
    return graded.where(_good(F.col("grade"), 0.5)).select("doc_id", "grade.*")
