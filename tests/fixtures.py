"""A hand-sized review table and price list with worked-out expected values.

All rows are made up for the tests.  Review 2 has two spaces after 'Good'
and a tab; review 5 has a no-break space.
"""

from __future__ import annotations

REVIEWS = [
    ("1", "A", "5", "good book good plot"),
    ("2", "A", "4", "Good  book,\tgood"),
    ("3", "B", "1", "bad book"),
    ("4", "B", "3", None),
    ("5", "C", "2", "bad\u00a0plot bad book"),
    ("6", "C", None, "good"),
    ("7", "D", "5", "good plot"),
    ("8", "E", "3", "book"),
    ("9", None, "4", "good book"),
    ("10", "F", "2", None),
]
REVIEW_SCHEMA = "id string, asin string, overall string, reviewText string"

PRICES = [("A", 9.99), ("B", 0.99), ("C", 4.5), ("D", None), ("F", 2.0), ("G", 7.0)]
PRICE_SCHEMA = "asin string, price double"

# vocab_size = 5 over the 8 cleaned reviews.
VOCABULARY = [
    (0, "book", 4, 4, 0.587787),
    (1, "good", 4, 3, 0.810930),
    (2, "bad", 3, 2, 1.098612),
    (3, "plot", 3, 3, 0.810930),
    (4, "Good", 1, 1, 1.504077),
]

FEATURES = {
    "1": ([0, 1, 3], [0.587787, 1.621860, 0.810930]),
    "2": ([1, 4], [0.810930, 1.504077]),
    "3": ([0, 2], [0.587787, 1.098612]),
    "4": ([], []),
    "5": ([0, 2, 3], [0.587787, 2.197225, 0.810930]),
    "7": ([1, 3], [0.810930, 0.810930]),
    "8": ([0], [0.587787]),
    "10": ([], []),
}

SENTIMENT = {"1": "positive", "2": "positive", "3": "negative", "4": "neutral", "5": "negative",
             "7": "positive", "8": "neutral", "10": "negative"}

# Points (mean length, price): A (17.5, 9.99), B (8.0, 0.99), C (10.5, 4.5).
PEARSON_R = 0.990130


def reviews(spark):
    return spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)


def prices(spark):
    return spark.createDataFrame(PRICES, PRICE_SCHEMA)
