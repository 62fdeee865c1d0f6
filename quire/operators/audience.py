"""Who reviewed which books: books with shared reviewers, and recommendations.

Both start from distinct (reviewer, book) pairs.  Popular books and busy
reviewers hold a large part of all pairs, so no step gives all pairs of one of
them to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.sequences import rank_within
from quire.session import materialize, ship_package

BOOKS_PER_SLOT = 1_000
MOST_SLOTS = 48            # every slot reads all pairs, so they are copied this often at most
READERS_PER_ROW = 1_000_000
PARTNERS_HELD = 1_000_000  # pairs of books that a task holds before it drops all but the best
FACTOR_BLOCK = 20_000   # books scored at once, by falling length of their factors
SCORES_AT_ONCE = 4_000_000


def reviewer_books(historical_reviews: DataFrame) -> DataFrame:
    """Distinct pairs (reviewer_id, asin), both non-null, with the smallest review id as ``first_id``."""
    return historical_reviews.where("reviewer_id is not null and asin is not null").groupBy("reviewer_id", "asin").agg(
        F.min("id").alias("first_id"))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """Distinct values with consecutive numbers from 0, in their order."""
    column = values.columns[0]
    ranked = rank_within(values.distinct().withColumn("_all", F.lit(0)), "_all", [F.col(column)])
    return materialize(ranked.select(column, (F.col("rank") - 1).cast("int").alias(name)))


class _Slot:
    """The books of one slot with their best partners so far.

    ``readers`` holds the reviewers of each book by its place in the slot; all
    books are then compared with them one by one.
    """

    def __init__(self, readers: dict[int, list[np.ndarray]], k: int):
        self.k = k
        places = np.array(list(readers), dtype=np.int64)
        lists = [np.concatenate(parts) for parts in readers.values()]
        every, books = np.concatenate(lists), np.repeat(places, [len(x) for x in lists])
        self.books = books[np.argsort(every, kind="stable")]
        self.starts = np.searchsorted(np.sort(every), np.arange(every.max() + 3))  # of each reviewer's books
        self.sizes = np.bincount(books)
        self.least = np.zeros(len(self.sizes), dtype=np.float32)  # share of both sizes that a partner's shared reviewers must reach
        self.shared = np.zeros(len(self.sizes), dtype=np.float32)
        self.held, self.rows = [], 0

    def count(self, readers: np.ndarray) -> None:
        """Adds some reviewers of the compared book to the counts of those they share with each book here."""
        readers = np.minimum(readers, len(self.starts) - 2)
        first, books = self.starts[readers], self.starts[readers + 1] - self.starts[readers]
        busy = books > 64
        for start, n in zip(first[busy], books[busy]):
            self.shared[self.books[start:start + n]] += 1
        first, books = first[~busy], books[~busy]
        if total := books.sum():
            np.add.at(self.shared, self.books[np.repeat(first - np.cumsum(books) + books, books) + np.arange(total)], 1)

    def compare(self, other: int, size: int, own_place: int | None) -> None:
        """Keeps the books here for which the counted one, ``other`` with ``size`` reviewers, can be among the best."""
        if own_place is not None:
            self.shared[own_place] = 0
        found = np.flatnonzero(self.shared >= np.maximum(self.least * (self.sizes + size), 0.5))
        self.held.append(np.stack([found, np.full(len(found), other), self.shared[found].astype(np.int64), np.full(len(found), size)]))
        self.rows += len(found)
        self.shared[:] = 0
        if self.rows > PARTNERS_HELD + len(self.sizes) * self.k:
            self.best()

    def best(self) -> pd.DataFrame:
        """Drops all but each book's ``k`` best partners and returns these."""
        book, other, shared, size = np.concatenate(self.held, axis=1)
        similarity = shared / (self.sizes[book] + size - shared)
        order = np.lexsort([other, -shared, -similarity, book])
        rank = np.arange(len(book)) - np.searchsorted(book[order], book[order]) + 1
        order, rank = order[rank <= self.k], rank[rank <= self.k]
        self.held, self.rows = [np.stack([book, other, shared, size])[:, order]], len(order)
        last = order[rank == self.k]
        self.least[book[last]] = similarity[last] / (1 + similarity[last]) * (1 - 1e-5)  # less, for rounding
        return pd.DataFrame({"item": book[order], "rank": rank, "other": other[order], "shared": shared[order], "similarity": similarity[order]})


def _best_partners(slots: int, k: int):
    """Finds the best partners of one slot's books: its own books come first, then all books, each in one or more rows."""
    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, slot, number, current, size = {}, None, 0, None, 0
        place = lambda item: item // slots if item % slots == number else None
        for frame in frames:
            for item, is_own, readers in zip(frame["item"], frame["own"], frame["readers"]):
                if is_own:
                    number = item % slots
                    own.setdefault(item // slots, []).append(readers)
                    continue
                if slot is None:
                    slot = _Slot(own, k)
                if item != current and current is not None:
                    slot.compare(current, size, place(current))
                    size = 0
                slot.count(readers)
                current, size = item, size + len(readers)
        if slot is not None:
            slot.compare(current, size, place(current))
            found = slot.best()
            yield found.assign(item=found["item"] * slots + number)
    return best


def most_similar_books(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each book's ``k`` others with the largest share of common reviewers: asin, rank, other_asin, shared, similarity.

    similarity = reviewers of both / reviewers of at least one.  Ties go to the
    larger ``shared``, then to the smaller asin.

    A busy reviewer links thousands of books with each other, so linked books
    are never listed.  Books are dealt out over slots; each slot's task reads
    the reviewers of all books and keeps the best partners of its own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(pairs.sparkSession)
    users, items = _numbered(pairs.select("reviewer_id"), "user"), _numbered(pairs.select("asin"), "item")  # items in the order of asin
    slots = max(1, min(MOST_SLOTS, -(-items.count() // BOOKS_PER_SLOT)))
    readers = pairs.join(users, "reviewer_id").join(items, "asin").groupBy("item", F.floor(F.col("user") / READERS_PER_ROW)).agg(
        F.collect_list("user").alias("readers"))
    copies = readers.select("item", "readers", F.explode(F.sequence(F.lit(-1), F.lit(slots - 1))).alias("slot")).select(
        "item", "readers", (F.col("slot") < 0).alias("own"), F.when(F.col("slot") < 0, F.col("item") % slots).otherwise(F.col("slot")).alias("slot"))
    dealt = copies.repartitionById(slots, F.col("slot").cast("int")).sortWithinPartitions(F.desc("own"), "item")
    best = dealt.select("item", "own", "readers").mapInPandas(
        _best_partners(slots, k), "item int, rank int, other int, shared long, similarity double")
    return best.join(items, "item").join(items.select(F.col("item").alias("other"), F.col("asin").alias("other_asin")), "other").select(
        "asin", "rank", "other_asin", "shared", "similarity")


def fit_tastes(pairs: DataFrame, model_path: str, rank: int = 8, weight: float = 1.0, penalty: float = 1.0,
               steps: int = 10, seed: int = 7) -> tuple[ALSModel, DataFrame, DataFrame]:
    """A latent-factor model of who reviews what, stored at ``model_path``/model.

    Reviewing a book is implicit feedback of confidence 1 + ``weight``; all
    other books count as weakly disliked.  Also stores and returns the numbers
    that reviewers (``user``) and books (``item``) have in the model.  Most
    reviewers have few reviews, hence the few factors and the strong penalty.
    """
    users, items = _numbered(pairs.select("reviewer_id"), "user"), _numbered(pairs.select("asin"), "item")
    users.write.parquet(f"{model_path}/reviewers")
    items.write.parquet(f"{model_path}/books")
    ratings = pairs.join(users, "reviewer_id").join(items, "asin").select("user", "item", F.lit(1.0).alias("rating"))
    model = ALS(rank=rank, maxIter=steps, regParam=penalty, alpha=weight, implicitPrefs=True, seed=seed, userCol="user", itemCol="item",
                ratingCol="rating").fit(materialize(ratings))
    model.write().save(f"{model_path}/model")
    return model, users, items


def _best_of_block(numbers: np.ndarray, factors: np.ndarray, k: int):
    """Merges each reviewer's best books so far with those of one block."""
    order = np.argsort(numbers)
    ordered = numbers[order]

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), max(1, SCORES_AT_ONCE // len(numbers))):
                part = frame.iloc[start:start + max(1, SCORES_AT_ONCE // len(numbers))]
                scores = np.array(part["features"].tolist(), dtype=np.float32) @ factors.T
                items, values = [], []
                for row, known, old_items, old_values in zip(scores, part["known"], part["items"], part["scores"]):
                    at = np.minimum(np.searchsorted(ordered, known), len(ordered) - 1)
                    row[order[at[ordered[at] == known]]] = -np.inf
                    top = np.argpartition(-row, k - 1)[:k] if len(row) > k else np.arange(len(row))
                    top = top[row[top] > -np.inf]
                    found, value = np.concatenate([old_items, numbers[top]]), np.concatenate([old_values, row[top]])
                    keep = np.lexsort([found, -value])[:k]
                    items.append(found[keep].astype(np.int32))
                    values.append(value[keep].astype(np.float32))
                yield part.assign(items=items, scores=values)
    return best


def with_popularity(model: ALSModel, known: DataFrame, share: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """The model's factors (id, features) of reviewers and books, with one more for a book's popularity.

    It adds up to ``share`` to a score, by the logarithm of a book's reviewers,
    and decides where little is known of a reviewer's taste.
    """
    counts = known.groupBy("item").agg(F.log1p(F.count(F.lit(1))).alias("known_by")).withColumnRenamed("item", "id")
    most = counts.agg(F.max("known_by")).first()[0]
    append = lambda value: F.array_append("features", value.cast("float")).alias("features")
    return (model.userFactors.select("id", append(F.lit(1.0))),
            model.itemFactors.join(counts, "id").select("id", append(share * F.col("known_by") / most)))


def best_unread(users: DataFrame, items: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """(user, items, scores): the ``k`` books with the highest predicted score among those a reviewer hasn't reviewed.

    ``users`` and ``items`` hold factors (id, features), whose inner product is
    the score, and ``known`` the pairs (user, item) to leave out.  Books are scored in
    blocks, those with the longest factors first.  No score exceeds the
    product of both lengths, so a reviewer whose k-th score lies above what the
    next block can reach is done; most are after the first block.
    """
    ship_package(known.sparkSession)
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + x * x))
    items = items.withColumn("length", length(F.col("features")))
    ranked = materialize(rank_within(items.withColumn("_all", F.lit(0)), "_all", [F.desc("length"), F.col("id")]).withColumn(
        "block", F.floor((F.col("rank") - 1) / FACTOR_BLOCK).cast("int")))
    tops = {r["block"]: r["top"] for r in ranked.groupBy("block").agg(F.max("length").alias("top")).collect()}  # one row per block
    lists = known.groupBy("user").agg(F.collect_set("item").alias("known"))
    rest = users.withColumnRenamed("id", "user").join(lists, "user").select(
        "user", "features", length(F.col("features")).alias("length"), "known",
        F.array().cast("array<int>").alias("items"), F.array().cast("array<float>").alias("scores"))
    done = []
    for block in sorted(tops):
        rows = ranked.where(F.col("block") == block).select("id", "features").toPandas()  # FACTOR_BLOCK rows at most
        best = _best_of_block(rows["id"].to_numpy(), np.array(rows["features"].tolist(), dtype=np.float32), k)
        scored = rest.mapInPandas(best, rest.schema)
        if block + 1 not in tops:
            done.append(scored)
            break
        scored = materialize(scored)
        finished = (F.size("scores") == k) & (F.element_at("scores", -1) > F.col("length") * tops[block + 1])
        done.append(scored.where(F.coalesce(finished, F.lit(False))))
        rest = scored.where(~F.coalesce(finished, F.lit(False)))
        if rest.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("user", "items", "scores")


def recommend_books(pairs: DataFrame, model_path: str, k: int = 10) -> DataFrame:
    """The ``k`` books each reviewer is most likely to review next: reviewer_id, rank, asin, score.

    Learns from ``pairs`` (reviewer_id, asin), stores the model, and leaves out
    what a reviewer has reviewed.  Fewer than ``k`` only if fewer books are left.
    """
    pairs = materialize(pairs.select("reviewer_id", "asin"))
    if pairs.isEmpty():
        return pairs.select("reviewer_id", F.lit(1).alias("rank"), "asin", F.lit(0.0).alias("score"))
    model, users, items = fit_tastes(pairs, model_path)
    known = pairs.join(users, "reviewer_id").join(items, "asin").select("user", "item")
    best = best_unread(*with_popularity(model, known), known, k)
    rows = best.select("user", F.posexplode(F.arrays_zip("items", "scores")).alias("at", "b"))
    return rows.select("user", (F.col("at") + 1).alias("rank"), F.col("b.items").alias("item"), F.col("b.scores").cast("double").alias("score")).join(
        items, "item").join(users, "user").select("reviewer_id", "rank", "asin", "score")
