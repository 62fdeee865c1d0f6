"""Characteristic phrases and spelling suggestions."""

import random

from quire.operators.phrases import characteristic_phrases, neighbouring_words
from quire.operators.spelling import suggest_spellings


def test_planted_phrases_come_first(spark):
    # Made-up texts: 'plot twist' always stands together, 'the' stands before anything.
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(x for _ in range(20) for x in rnd.choice([["plot", "twist"], ["the", rnd.choice(words)], [rnd.choice(words)]]))
             for _ in range(60)]
    reviews = spark.createDataFrame([(t,) for t in [*texts, "", "alone", None]], "reviewText string")
    got = characteristic_phrases(neighbouring_words(reviews), 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3] and (got[0]["first_word"], got[0]["second_word"]) == ("plot", "twist")
    assert got[0]["occurrences"] == sum(t.split().count("plot") for t in texts)


def test_no_neighbours_no_phrases(spark):
    assert characteristic_phrases(neighbouring_words(spark.createDataFrame([("one",), (None,)], "reviewText string"))).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_words(spark):
    rnd = random.Random(5)
    known = {"".join(rnd.choice("abAé") for _ in range(rnd.randrange(1, 9))): rnd.choice([1, 10, 30, 500]) for _ in range(300)}
    known |= {"x" * 300: 40, "x" * 299 + "y": 2}
    asked = rnd.sample(sorted(known), 40) + ["abababab", "Éab", "x" * 301, "q"]
    expected = set()
    for w in set(asked):
        near = [(_edits(w.lower(), k.lower()), -n, k) for k, n in known.items()
                if k != w and n >= 10 * known.get(w, 0) and abs(len(k) - len(w)) <= 2 and (len(w) < 100 or len(k) > 100)]
        best = sorted(x for x in near if x[0] <= 2 and 2 * x[0] < len(w))[:5]
        expected |= {(w, i, k, d, -n) for i, (d, n, k) in enumerate(best, 1)}
    got = suggest_spellings(spark.createDataFrame([(w,) for w in {*asked, None}], "word string"),
                            spark.createDataFrame(list(known.items()), "word string, occurrences long"))
    assert {tuple(r) for r in got.collect()} == expected and expected
