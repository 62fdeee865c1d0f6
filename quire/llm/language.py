"""Language of a text from string kernels.

The kernel of two texts is the share of character n-grams (one to three
letters, counted by presence) that they have in common.  A few landmark texts
stand for the training rows (Nystrom approximation): a text is described by its
kernel values with the landmarks, and one ridge regression per language scores
that description.  Both steps are matrix products over whole batches.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches

ROWS_AT_ONCE = 128
GRAM_BITS = 18
NONE = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed 1-, 2- and 3-grams a text holds; None if it has no letter.

    Upper case and everything between words are ignored.
    """
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = codes * letter
    # A single gap stands for each run of other characters.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate([[np.uint32(0)], codes[keep]])
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    grams = np.zeros(len(codes), dtype=np.uint32)
    for n in range(3):
        if n >= len(codes):
            break
        grams = (grams[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        seen[grams >> np.uint32(32 - GRAM_BITS)] = True
    return seen


class LanguageModel(NamedTuple):
    """Landmarks as presence over the n-grams that any of them holds, and the regression weights."""

    languages: list[str]
    grams: np.ndarray      # the n-grams in use
    landmarks: np.ndarray  # n-grams x landmarks
    sizes: np.ndarray      # n-grams of each landmark
    weights: np.ndarray    # (landmarks + 1) x languages

    def kernel(self, seen: list[np.ndarray]) -> np.ndarray:
        x = np.stack([s[self.grams] for s in seen]).astype(np.float32)
        sizes = np.array([np.count_nonzero(s) for s in seen])
        return (x @ self.landmarks) / np.sqrt(np.outer(sizes, self.sizes))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        labels, scores = [NONE] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts) if self.languages else 0, ROWS_AT_ONCE):  # presence takes 256 KB a text
            seen = {i: s for i, t in enumerate(texts[at:at + ROWS_AT_ONCE], at) if (s := gram_presence(t)) is not None}
            rows = list(seen)
            if not rows:
                continue
            k = self.kernel(list(seen.values()))
            out = np.hstack([k, np.ones((len(rows), 1))]) @ self.weights
            best = out.argmax(axis=1)
            for i, b, value in zip(rows, best, out.max(axis=1)):
                labels[i], scores[i] = self.languages[b], min(1.0, max(0.0, (1 + value) / 2))
        return labels, scores


def fit_language_model(rows: list[tuple[str, str]], landmarks_per_language: int = 32, ridge: float = 0.01) -> LanguageModel:
    """Learns from (text, language) pairs; the first distinct texts of each language are its landmarks."""
    distinct = {text: lang for text, lang in rows if lang}
    known = [(t, lang) for t, lang in sorted(distinct.items()) if gram_presence(t) is not None]
    languages = sorted({lang for _, lang in known})
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    marks = [gram_presence(t) for name in languages for t in [t for t, lang in known if lang == name][:landmarks_per_language]]
    grams = np.flatnonzero(np.any(marks, axis=0))
    shell = LanguageModel(languages, grams, np.stack([s[grams] for s in marks], axis=1).astype(np.float32),
                          np.array([np.count_nonzero(s) for s in marks]), np.zeros(0))
    parts = [known[at:at + ROWS_AT_ONCE] for at in range(0, len(known), ROWS_AT_ONCE)]  # presence is computed again rather than kept
    k = np.hstack([np.concatenate([shell.kernel([gram_presence(t) for t, _ in part]) for part in parts]), np.ones((len(known), 1))]).astype(np.float64)
    target = np.where(np.array([lang for _, lang in known])[:, None] == np.array(languages), 1.0, -1.0)
    # Rows of a language share a weight of one, so a common language does not drown the others.
    weight = 1 / (target > 0).sum(axis=0)[target.argmax(axis=1)][:, None]
    between = np.zeros((k.shape[1], k.shape[1]))
    between[:-1, :-1] = shell.kernel(marks)
    weights = np.linalg.solve(k.T @ (k * weight) + ridge * between + 1e-6 * np.eye(len(between)), k.T @ (target * weight))
    return shell._replace(weights=weights)


def _training_rows(docs: DataFrame, fold: Column, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` distinct texts of each language, chosen by a hash of the text; all if there are fewer."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & fold).select("text", "lang")
    # Copies are chosen together, so only distinct texts count.
    sizes = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], F.lit(per_language / r["count"])).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    return sorted((r["text"], r["lang"]) for r in known.where(place < share).distinct().collect())


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = 300) -> DataFrame:
    """(id, lang_pred, score) for every text.

    The model learns from about ``per_language`` distinct texts of each
    language among the rows where ``learn_from`` holds and text and language
    are known; the rest of its input is the text alone.  Texts that are NULL or
    hold no letter get ``und`` and score 0, and so does everything if there is
    nothing to learn from.  Repeated texts get equal answers; the first language in
    alphabetical order wins a tie.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       learn_from.alias("learn"))
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(_training_rows(rows, F.col("learn"), per_language)))

    def make():
        def label(batch: pa.RecordBatch) -> pa.RecordBatch:
            labels, scores = model.value.predict(batch.column(1).to_pylist())
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.string()), pa.array(scores)],
                                              names=["id", "lang_pred", "score"])
        return label

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows.select("id", "text"), make, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
