"""Book ratings corrected for reviewers."""

import random

import numpy as np

from quire.operators.fairness import book_ratings, fair_ratings

SCHEMA = "id long, reviewer_id string, asin string, review_rating int"


def test_values_match_a_dense_solution(spark):
    # Made-up ratings: one reviewer rates every book, one book is rated by everybody, some have no reviewer.
    rnd = random.Random(9)
    pairs = [(f"r{rnd.randrange(25)}", f"b{rnd.randrange(12)}") for _ in range(150)]
    pairs += [("busy", f"b{i}") for i in range(12)] + [(f"r{i}", "hit") for i in range(25)] + [(None, "b1")] * 4
    rows = [(i, r, b, rnd.randrange(1, 6)) for i, (r, b) in enumerate(pairs)]
    odd = [(900, "r1", None, 5), (901, "r1", "b1", None), (902, "r1", "b1", 9)]
    got = {r["asin"]: r for r in fair_ratings(book_ratings(spark.createDataFrame(rows + rows[:40] + odd, SCHEMA))).collect()}

    books, people = sorted({b for _, b in pairs}), sorted({r for r, _ in pairs if r})
    design = np.zeros((len(rows), len(books) + len(people)))
    for i, (_, r, b, _) in enumerate(rows):
        design[i, books.index(b)] = 1
        if r:
            design[i, len(books) + people.index(r)] = 1
    stars = np.array([r[3] for r in rows], dtype=float)
    values = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    assert set(got) == set(books)
    for value, b in zip(values, books):
        own = [s for _, _, x, s in rows if x == b]
        assert got[b]["ratings"] == len(own) and abs(got[b]["mean_rating"] - np.mean(own)) < 1e-9
        assert abs(got[b]["fair_rating"] - stars.mean() - value) < 1e-4


def test_equal_ratings_stay_and_empty_tables_work(spark):
    same = spark.createDataFrame([(i, f"r{i % 3}", f"b{i % 4}", 4) for i in range(20)], SCHEMA)
    assert {r["fair_rating"] for r in fair_ratings(book_ratings(same)).collect()} == {4.0}
    assert fair_ratings(book_ratings(same.where("id < 0"))).count() == 0
