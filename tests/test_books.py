"""Books by their reviewers, the also-bought network and categories, on small made-up tables."""

import collections
import itertools
import random

import numpy as np
import pandas as pd

from quire.operators import audience
from quire.operators.audience import best_unread, most_similar_books, recommend_books, reviewer_books
from quire.operators.categories import category_report
from quire.operators.network import bought_links, network_books, page_rank


def test_recommendations_follow_planted_tastes(spark, scratch):
    rnd = random.Random(1)
    pairs = set()
    for reviewer in range(240):  # three circles of readers with 25 books each, and some strays
        own = reviewer % 3
        pairs |= {(f"A{reviewer}", f"B{own}-{b}") for b in rnd.sample(range(25), 12)} | {(f"A{reviewer}", f"B{rnd.randrange(3)}-{rnd.randrange(25)}")}
    got = collections.defaultdict(list)
    for r in recommend_books(spark.createDataFrame(sorted(pairs), "reviewer_id string, asin string"), f"{scratch}/tastes").collect():
        got[r["reviewer_id"]].append((r["rank"], r["asin"], r["score"]))
    right = 0
    for reviewer, books in got.items():
        books.sort()
        assert [b[0] for b in books] == list(range(1, 11)) and [b[2] for b in books] == sorted((b[2] for b in books), reverse=True)
        assert not {(reviewer, b[1]) for b in books} & pairs and len({b[1] for b in books}) == 10
        right += sum(b[1].startswith(f"B{int(reviewer[1:]) % 3}-") for b in books)
    assert len(got) == 240 and right > 0.9 * 2400
    assert spark.read.parquet(f"{scratch}/tastes/books").count() == 75
    assert recommend_books(spark.createDataFrame([], "reviewer_id string, asin string"), f"{scratch}/none").count() == 0


def test_best_unread_books_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(audience, "FACTOR_BLOCK", 20)
    rng = np.random.default_rng(2)
    users, items = rng.normal(size=(30, 4)).round(2), (rng.normal(size=(90, 4)) * rng.uniform(0.1, 3, (90, 1))).round(2)
    known = {(u, i) for u in range(30) for i in rng.choice(90, 5 if u else 84, replace=False).tolist()}
    frame = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>")
    got = {r["user"]: r["items"] for r in best_unread(frame(users), frame(items), spark.createDataFrame(sorted(known), "user int, item int"), 10).collect()}
    for u in range(30):
        scores = {i: users[u] @ items[i] for i in range(90) if (u, i) not in known}
        assert np.allclose([scores[i] for i in got[u]], sorted(scores.values(), reverse=True)[:10], atol=1e-4)


def test_similar_books_with_a_busy_reviewer(spark, monkeypatch):
    monkeypatch.setattr(audience, "BOOKS_PER_SLOT", 7)
    rnd = random.Random(3)
    rows = [(i, f"A{rnd.randrange(40)}", f"B{rnd.randrange(50)}") for i in range(500)] + [(900 + b, "busy", f"B{b}") for b in range(60)]
    rows += rows[:50] + [(2000, None, "B1"), (2001, "A1", None), (2002, "hermit", "only")]
    got = {tuple(r) for r in most_similar_books(reviewer_books(spark.createDataFrame(rows, "id long, reviewer_id string, asin string")), 4).collect()}
    readers = collections.defaultdict(set)
    for _, reviewer, book in rows:
        if reviewer and book:
            readers[book].add(reviewer)
    want = set()
    for book in readers:
        found = [(-len(readers[book] & readers[o]) / len(readers[book] | readers[o]), -len(readers[book] & readers[o]), o)
                 for o in readers if o != book and readers[book] & readers[o]]
        want |= {(book, rank, o, -n, -s) for rank, (s, n, o) in enumerate(sorted(found)[:4], 1)}
    assert got == want


def test_network_scores_match_a_dense_solution(spark):
    rnd = random.Random(4)
    documents = [(f"B{i}", [f"B{rnd.randrange(60)}" for _ in range(rnd.randrange(8))] + [None, f"B{i}"]) for i in range(45)]
    documents += [("B1", ["B2", "B59"]), ("B44", None), (None, ["B7"]), *documents[:5]]
    table = spark.createDataFrame(documents, "asin string, also_bought array<string>")
    links = {(a, b) for a, bs in documents for b in bs or [] if a and b and a != b}
    books = sorted({a for a, _ in documents if a} | {b for a, bs in documents if a for b in bs or [] if b})
    move = np.zeros((len(books), len(books)))
    for a, b in links:
        move[books.index(b), books.index(a)] = 1
    inward = move.sum(axis=1)
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / len(books))
    want = np.linalg.solve(np.eye(len(books)) - 0.85 * move, np.full(len(books), 0.15 / len(books)))
    got = {r["asin"]: (r["links_in"], r["score"]) for r in page_rank(network_books(table), bought_links(table)).collect()}
    assert sorted(got) == books and abs(sum(s for _, s in got.values()) - 1) < 1e-9
    assert all(got[b][0] == inward[i] and abs(got[b][1] / want[i] - 1) < 1e-3 for i, b in enumerate(books))


def test_category_figures_by_hand(spark):
    documents = [("A", 2.0, [["Books", "Poems"], ["Books"], None]), ("A", 4.0, [["Books", None]]), ("B", None, [["Poems"]]), ("C", 6.0, [["Books"]]),
                 (None, 9.0, [["Books"]]), ("D", 1.0, None)]
    reviews = [("A", 5, "four"), ("A", 5, "four"), ("A", None, None), ("B", 1, ""), ("C", 3, "sixsix"), (None, 2, "x")]
    got = {r["category"]: tuple(r)[1:] for r in category_report(
        spark.createDataFrame(documents, "asin string, price double, categories array<array<string>>"),
        spark.createDataFrame(reviews, "asin string, review_rating int, review_text string")).collect()}
    # Books: points (4, 2), (4, 4) and (6, 6), whose correlation is the square root of 3/4.
    assert got["Books"][:5] == (2, 4, 13 / 3, 14 / 3, 4.0) and abs(got["Books"][5] - 0.75 ** 0.5) < 1e-12
    assert got["Poems"] == (2, 4, 11 / 3, 4.0, 2.0, None) and len(got) == 2


def test_a_slot_keeps_only_the_best_partners(monkeypatch):
    monkeypatch.setattr(audience, "PARTNERS_HELD", 100)
    # One made-up reviewer has all 300 books, which links every two of them; book 7 comes in two rows.
    rng = np.random.default_rng(5)
    readers = [np.array([0, *rng.choice(np.arange(1, 40), 1 + i % 6, replace=False)]) for i in range(300)]
    rows = [(i, False, r) for i, r in enumerate(readers)]
    rows[7:8] = [(7, False, readers[7][:1]), (7, False, readers[7][1:])]
    rows = [(i, True, readers[i]) for i in range(1, 300, 3)] + rows
    frame = pd.DataFrame(rows, columns=["item", "own", "readers"])
    kept = []
    best = audience._Slot.best
    monkeypatch.setattr(audience._Slot, "best", lambda slot: kept.append(slot.rows) or best(slot))
    found = pd.concat(audience._best_partners(3, 2)(frame[i:i + 50] for i in range(0, len(frame), 50)))
    assert max(kept) < 1000  # of 30,000 linked pairs
    sets = [set(r.tolist()) for r in readers]
    want = set()
    for i in range(1, 300, 3):
        order = sorted((-len(sets[i] & x) / len(sets[i] | x), -len(sets[i] & x), j) for j, x in enumerate(sets) if j != i)
        want |= {(i, rank, j, -n, -s) for rank, (s, n, j) in enumerate(order[:2], 1)}
    assert set(found.itertuples(index=False, name=None)) == want
