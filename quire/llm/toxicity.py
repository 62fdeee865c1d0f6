"""Severity of toxic language by cumulative-link ordinal regression.

A text is the sparse set of its words and word beginnings (beginnings catch
inflected and compounded insults).  All severity thresholds share one weight
per feature, P(severity > k) = sigmoid(w.x - threshold_k), so rare severe
texts learn from mild ones.  The output is the expected severity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.hashing import ALPHANUMERIC, WordHasher
from quire.llm.id_filter import likely_in
from quire.session import materialize

FEATURE_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7, 8)


def _features(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and where each text's begin."""
    words, at = hasher(texts)
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), at


class Cues(NamedTuple):
    columns: np.ndarray  # hashed features in use, ascending
    odds: np.ndarray     # log odds of each for toxic texts, over all labelled rows


class OrdinalModel(NamedTuple):
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def above(self, row: np.ndarray, column: np.ndarray, rows: int) -> np.ndarray:
        """P(severity > k) for every row and threshold, from the pairs (row, column) of features held."""
        total = np.bincount(row, weights=self.weights[column], minlength=rows)
        return 1 / (1 + np.exp(-np.clip(total[:, None] - self.thresholds, -30, 30)))


def held_columns(columns: np.ndarray, features: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (row, column) in order: which of the features in use each text holds."""
    place = np.full((1 << FEATURE_BITS), -1, dtype=np.int32)
    place[columns] = np.arange(len(columns))
    found = place[features]
    used = np.flatnonzero(found >= 0)
    pairs = np.unique((np.searchsorted(at, used, side="right") - 1) << FEATURE_BITS | found[used])
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit_ordinal(cues: Cues, row: np.ndarray, column: np.ndarray, severity: np.ndarray, grades: int, decay: float = 3e-5,
                steps: int = 800, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood of the cumulative logits over all thresholds (Adam, full batches).

    A cue too rare for the sampled rows keeps its log odds over all rows as
    its weight; the others start at 0.
    Thresholds are a first value and positive gaps, which keeps them ordered.
    """
    above = (severity[:, None] > np.arange(grades)).astype(np.float64)
    n, size = len(severity), len(cues.columns)
    rest = np.where(np.bincount(column, minlength=size) > 0, 0.0, cues.odds)  # where weights decay to
    w = np.concatenate([rest, [2.0], np.zeros(grades - 1)])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        weights, first, gaps = w[:size], w[size], np.exp(w[size + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        error = OrdinalModel(cues.columns, weights, thresholds).above(row, column, n) - above
        down = -error.mean(axis=0)
        grad = np.concatenate([np.bincount(column, weights=error.sum(axis=1)[row], minlength=size) / n + decay * (weights - rest),
                               [down.sum()], [down[k + 1:].sum() * g for k, g in enumerate(gaps)]])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return OrdinalModel(cues.columns, w[:size], w[size] + np.concatenate([[0], np.cumsum(np.exp(w[size + 1:]))]))


def _row_counts(texts: DataFrame, columns: np.ndarray | None = None) -> DataFrame:
    """(feature, n): how many texts hold each feature, of those in ``columns`` if given."""
    wanted = None if columns is None else np.isin(np.arange(1 << FEATURE_BITS), columns)

    def make():
        hasher = WordHasher(ALPHANUMERIC, PREFIX_BYTES)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            features, at = _features(hasher, batch.column(0).to_pylist())
            row = np.repeat(np.arange(batch.num_rows), np.diff(at))
            if wanted is not None:
                row, features = row[wanted[features]], features[wanted[features]]
            held = np.unique(row << FEATURE_BITS | features) & ((1 << FEATURE_BITS) - 1)
            used, n = np.unique(held, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(used), pa.array(n)], names=["feature", "n"])
        return count

    return map_batches(texts, make, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _cues(learning: DataFrame, toxic: DataFrame) -> Cues:
    """All features that speak clearly for toxic texts, counted over all ``learning`` rows and the ``toxic`` ones among them."""
    bad_rows, rows = toxic.count(), learning.count()
    good_rows = rows - bad_rows
    bad = _row_counts(toxic.select("text")).where("n > 2").toPandas().astype("int64")  # 2**FEATURE_BITS rows at most
    if bad.empty:
        return Cues(np.zeros(0, np.int64), np.zeros(0))
    every = _row_counts(learning.select("text"), bad["feature"].to_numpy()).toPandas().astype("int64")
    both = bad.merge(every, on="feature", suffixes=("_bad", "_all")).sort_values("feature")
    held, other = both["n_bad"].to_numpy() + 0.5, (both["n_all"] - both["n_bad"]).to_numpy() + 0.5
    odds = np.log(held / (bad_rows + 1)) - np.log(other / (good_rows + 1))
    clear = odds / np.sqrt(1 / held + 1 / other) > 2.5
    return Cues(both["feature"].to_numpy()[clear], odds[clear])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", grades: int = 3, rows_per_class: int = 4000) -> DataFrame:
    """(id, severity, toxic) for every text: expected severity from 0 to ``grades``, and whether it is likely above 0.

    Labels say toxic (1) or not (0).  A toxic row's grade follows from how many
    of the learned cues it holds compared with other toxic rows (equal parts).
    The model learns from about ``rows_per_class`` rows of either label among
    the ``docs`` rows where ``learn_from`` holds; the cues are counted over all
    of these, rows without a label among the harmless ones.  NULL and empty texts hold no cue and get the lowest severity.
    Without any toxic example all texts get severity 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn_from.alias("learn"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    learning = rows.where("learn").select("id", "text")
    # Labels meet ids alone; only the few texts that are toxic or sampled are picked out and stored.
    labelled = learning.select("id").join(marked, "id")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, rows_per_class / max(1, sizes.get(1, 0))).otherwise(rows_per_class / max(1, sizes.get(0, 0)))
    chosen = labelled.withColumn("sampled", F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 < share).where("sampled or toxic = 1")
    picked = materialize(likely_in(learning, chosen).join(chosen, "id"))
    sample = picked.where("sampled")
    cues = _cues(learning, picked.where("toxic = 1"))
    columns = cues.columns

    def find():
        hasher = WordHasher(ALPHANUMERIC, PREFIX_BYTES)

        def columns_of(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, column = held_columns(columns, *_features(hasher, batch.column(1).to_pylist()))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, column.astype(np.int32))], names=["toxic", "held"])
        return columns_of

    held = map_batches(sample.select("toxic", "text"), find, "toxic int, held array<int>").toPandas()
    model = None
    if len(columns) and sizes.get(1):
        toxic, count = held["toxic"].to_numpy(), held["held"].map(len).to_numpy(dtype=np.int64)
        row, column = np.repeat(np.arange(len(held)), count), np.concatenate([np.zeros(0, np.int64), *held["held"]]).astype(np.int64)
        cuts = np.quantile(count[toxic == 1], np.arange(1, grades) / grades) if toxic.any() else np.zeros(grades - 1)
        severity = np.where(toxic == 1, 1 + (count[:, None] > cuts).sum(axis=1), 0)
        model = fit_ordinal(cues, row, column, severity, grades)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        hasher = WordHasher(ALPHANUMERIC, PREFIX_BYTES)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            if sent.value is None:
                above = np.zeros((batch.num_rows, 1))
            else:
                above = sent.value.above(*held_columns(sent.value.columns, *_features(hasher, batch.column(1).to_pylist())), batch.num_rows)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1).astype(np.float64)), pa.array(above[:, 0] >= 0.5)],
                                              names=["id", "severity", "toxic"])
        return score

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows.select("id", "text"), make, f"id {kind}, severity double, toxic boolean").withColumnRenamed("id", id_col)
