"""Text quality from trusted examples and unlabelled text (positive-unlabelled learning).

Good texts are known, bad ones are not: unlabelled web text mixes both.  With an
estimated share of good texts (the class prior) the risk of calling a bad text
good can be written with positives and unlabelled rows only.  Its estimate may
fall below zero when the model overfits; the non-negative form takes a step
back whenever that happens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.hashing import SPACED, WordHasher

FEATURES = 256 + 6


def text_features(hasher: WordHasher, texts: list[str | None]) -> np.ndarray:
    """Byte frequencies, length, word length and repetition of whole texts (rows x FEATURES)."""
    words, at = hasher(texts)
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        if len(raw) == 0:
            continue
        own = words[at[i]:at[i + 1]]
        n = max(1, len(own))
        distinct = len(np.unique(own))
        pairs = len(np.unique(own[1:] ^ (own[:-1] * np.uint64(3)))) if len(own) > 1 else 1
        out[i, :256] = np.sqrt(np.bincount(raw, minlength=256) / len(raw))
        # Repetition is judged against the length: long texts repeat common words anyway.
        out[i, 256:] = (np.log1p(len(raw)), np.log1p(len(raw) / n), distinct / n, np.log(distinct) / np.log(n + 1),
                        pairs / max(1, n - 1), np.count_nonzero(own[1:] == own[:-1]) / n)
    return out


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(((x - self.mean) / self.scale) @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                            rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """A logistic model that minimises the non-negative unbiased risk (Adam, full batches).

    risk = prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))
    with the logistic loss; ``prior`` is the share of positives among the
    unlabelled rows.  Without positives or unlabelled rows every score is the prior.
    """
    both = np.vstack([positive, unlabelled])
    if len(positive) == 0 or len(unlabelled) == 0:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(prior / (1 - prior))))
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-2
    p, u = ((np.hstack([(x - mean) / scale, np.ones((len(x), 1))])) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative = u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p)
        if negative_risk >= 0:
            grad = negative - prior * (p.T @ sigmoid(-zp)) / len(p)
        else:
            grad = -negative
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.2) -> float:
    """The share of positives among unlabelled rows.

    A model that tells the two samples apart is fitted on a random half of each.
    Above any score the other unlabelled half holds at least the prior's share
    of what the positive half holds there, and hardly more where only positives
    score so high: the prior is the smallest such ratio, over scores that the
    share ``least`` of positives or more reaches.  Returns the median of five
    splits, or 0.5 with fewer than four rows.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    rnd = np.random.default_rng(0)
    found = []
    for _ in range(5):
        positive, unlabelled = rnd.permutation(positive), rnd.permutation(unlabelled)
        model = fit_positive_unlabelled(positive[::2], unlabelled[::2], prior=0.5, steps=300)
        p, u = np.sort(model.score(positive[1::2])), np.sort(model.score(unlabelled[1::2]))
        at = p[:int(len(p) * (1 - least)) + 1]
        above = [1 - np.searchsorted(x, at) / len(x) for x in (u, p)]
        found.append((above[0] / above[1]).min())
    return float(np.clip(np.median(found), 0.01, 0.99))


def _featurizer():
    hasher = WordHasher(SPACED)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = text_features(hasher, batch.column(1).to_pylist())
        lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, FEATURES, dtype=np.int32), x.ravel())
        return pa.RecordBatch.from_arrays([batch.column(0), lists], names=["group", "x"])
    return features


def _sample(rows: DataFrame, at_most: int) -> DataFrame:
    """About ``at_most`` rows, chosen by a hash of the id."""
    share = at_most / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(share * 1_000_003))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows_per_class: int = 4000, threshold: float = 0.3) -> DataFrame:
    """(id, score, predicted) for every text: how likely it is a good one, and whether it reaches ``threshold``.

    The model learns from about ``rows_per_class`` texts labelled 1 and as many
    texts taken without regard to labels, all among the ``docs`` rows where
    ``learn_from`` holds.  The class prior is the labelled share of 1 among
    these, or is estimated from both samples if no row is labelled 0.  NULL texts count as empty and are scored like any other; NULL
    labels are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn_from.alias("learn"))
    known = rows.where("learn").select("id")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null").join(
        known, "id")
    share = marked.agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).first()
    prior = ((share["good"] or 0) + 1) / (share["n"] + 2)
    chosen = _sample(marked.where("label = 1").select("id"), rows_per_class).select("id", F.lit(1).alias("group")).unionByName(
        _sample(known, rows_per_class).select("id", F.lit(0).alias("group")))
    # Both samples are bounded by ``rows_per_class``, so they can be sent to every task.
    texts = rows.join(F.broadcast(chosen), "id").select("group", "text")
    sample = map_batches(texts, _featurizer, "group int, x array<float>").toPandas()
    groups = [np.array(sample[sample["group"] == g]["x"].tolist(), dtype=np.float64).reshape(-1, FEATURES) for g in (1, 0)]
    if share["n"] and share["good"] == share["n"]:
        prior = estimate_prior(*groups)
    model = docs.sparkSession.sparkContext.broadcast(fit_positive_unlabelled(*groups, prior=prior))

    def make():
        hasher = WordHasher(SPACED)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            s = model.value.score(text_features(hasher, batch.column(1).to_pylist()))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(s.astype(np.float64)), pa.array((s >= threshold).astype(np.int32))],
                                              names=["id", "score", "predicted"])
        return score

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows.select("id", "text"), make, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
