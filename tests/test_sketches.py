from pyspark.sql import functions as F

from quire.operators import sketches
from quire.plans import scoring


def test_frequent_terms_guarantee(spark, sf001):
    terms = scoring.tfidf_run(spark, sf001).terms
    exact = {r["term"]: r["c"] for r in terms.groupBy("term").agg(F.sum("tf").alias("c")).collect()}
    total = sum(exact.values())
    k, eps = 50, 0.001
    est = {r["term"]: r["est_count"] for r in sketches.frequent_terms(
        terms.select(F.explode(F.array_repeat("term", F.col("tf").cast("int"))).alias("term")).repartition(5), k, eps).collect()}
    counts = sorted(exact.values(), reverse=True)
    ck = counts[k - 1]
    assert len(est) <= k
    for term, e in est.items():
        assert exact[term] >= ck - eps * total
        assert abs(e - exact[term]) <= eps * total
    for term, c in exact.items():
        if c > ck + eps * total:
            assert term in est


def test_small_summary_still_bounds_error(spark):
    rows = [("t%d" % (i % 37), 1 + i % 3) for i in range(3000)]
    df = spark.createDataFrame([(t,) for t, c in rows for _ in range(c)], "term string").repartition(4)
    exact = {}
    for t, c in rows:
        exact[t] = exact.get(t, 0) + c
    total = sum(exact.values())
    est = {r["term"]: r["est_count"] for r in sketches.frequent_terms(df, 5, 0.05).collect()}
    for term, e in est.items():
        assert abs(exact[term] - e) <= 0.05 * total
