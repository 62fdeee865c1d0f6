from pyspark.sql import functions as F

from quire.functions import decimal_text_to_double, sentiment, text_length, tokenize


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokenize_matches_python_split(spark):
    samples = ["", "   ", "Good  book,\tgood", "a\u00a0b\x1fc", "x y\u3000z\u0085w",
               "emoji \U0001F600 and e\u0301\r\nline", "zero\u200bwidth", "mongolian\u180esep",
               "\x1c\x1d\x1e\x1f", "trailing\\", "\u2028\u2029\u202f\u205f\u1680x"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["t"] for r in df.select(tokenize(F.col("v")).alias("t")).collect()]
    assert got == [s.split() for s in samples]


def test_tokenize_null_is_empty(spark):
    assert _one(spark, tokenize, None) == []


def test_text_length_counts_code_points(spark):
    assert _one(spark, text_length, "😀é") == 2
    assert _one(spark, text_length, "é") == 2
    assert _one(spark, text_length, "") == 0
    assert _one(spark, text_length, None) is None


def test_sentiment_boundaries(spark):
    cases = {"2.5": "negative", "2.51": "neutral", "3.49": "neutral", "3.5": "positive", "0": "negative",
             "6": "positive", "3": "neutral", "null": None, "NaN": None, None: None, "abc": None}
    for value, expected in cases.items():
        assert _one(spark, sentiment, value) == expected, value


def test_decimal_text(spark):
    cases = {"1": 1.0, " 2.5 ": 2.5, "2.99": 2.99, "": None, "$3.99": None, "NaN": None, "Infinity": None,
             "-1.5": -1.5, ".5": 0.5, "1e3": 1000.0}
    for value, expected in cases.items():
        assert _one(spark, decimal_text_to_double, value) == expected, value
