from quire.operators.tfidf import TfidfRun
from quire.sources import meta
from quire.sources.reviews import read_staged_reviews, write_staged_reviews

from tests import fixtures

# Made-up review texts that exercise the CSV dialect.
AWKWARD = ["comma, inside", 'quote " inside', "line\nbreak", "crlf\r\nend", "  outer spaces  ",
           "final backslash\\", "", None, "tab\there", " nbsp", "emoji \U0001F600", "\\N", "\\\\N", "N", "\\N\n", '""', ","]


def test_staged_extract_round_trip(spark, scratch):
    rows = [(str(i), "A" if i % 2 else None, str(i % 5), t) for i, t in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, fixtures.REVIEW_SCHEMA)
    write_staged_reviews(df, f"{scratch}/staged", max_records_per_file=3)
    back = read_staged_reviews(spark, f"{scratch}/staged").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_rerun_replaces_staging(spark, scratch):
    first = spark.createDataFrame([("1", "A", "5", "old")], fixtures.REVIEW_SCHEMA)
    second = spark.createDataFrame([("2", "B", "4", "new")], fixtures.REVIEW_SCHEMA)
    write_staged_reviews(first, f"{scratch}/s")
    write_staged_reviews(second, f"{scratch}/s")
    assert [tuple(r) for r in read_staged_reviews(spark, f"{scratch}/s").collect()] == [("2", "B", "4", "new")]


def test_prices_from_lines(spark):
    # Made-up metadata lines, including broken ones.
    lines = ['{"asin":"A","price":1}', '{"asin":"B","price":"2.5"}', '{"asin":"C","price":""}',
             '{"asin":"D"}', '{"asin":"E","price":"$3.99"}', '{"asin":"F","price":null}', '{"asin":7,"price":0.0}',
             '{"asin":"G","price":" 4 "}', "", "   ", '{"asin":"H"', "[1,2]",
             '{"asin":"I"} trailing', '{"asin":"J"}{"asin":"K"}', '{"asin":"L"},{"asin":"M"}', '{"asin":"N"}]', '{"asin":"O"}}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = sorted(((r["asin"], r["price"]) for r in meta.prices(df).collect()), key=repr)
    assert got == sorted([("A", 1.0), ("B", 2.5), ("C", None), ("D", None), ("E", None), ("F", None),
                          (None, 0.0), ("G", 4.0)], key=repr)
    status = {r["line_no"]: r["status"] for r in meta.parse_meta_lines(df).collect()}
    assert [status[i] for i in range(len(lines))] == ["ok"] * 8 + ["blank", "blank"] + ["malformed"] * 7


def test_meta_fields_text_reads_back(spark, scratch):
    lines = ['{"asin":"A","price":2.90}', '{"asin":"B","price":"2.99"}', '{"asin":"C","price":5}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    meta.write_meta_fields(meta.meta_fields(df), f"{scratch}/m")
    got = {r["asin"]: r["price"] for r in meta.staged_prices(spark, f"{scratch}/m").collect()}
    assert got == {"A": 2.9, "B": 2.99, "C": 5.0}
