"""Operators on single texts: language, toxicity, quality, secrets and main text."""

import random

import pytest
from pyspark.sql import functions as F

from quire.llm.language import identify_languages
from quire.llm.main_text import extract_main_text, main_text
from quire.llm.quality import score_quality
from quire.llm.secrets import COMMON_WORDS, common_words, find_secrets, guess_cost, redact, redact_secrets, scan_secrets
from quire.llm.toxicity import score_toxicity

WORDS = {"en": "the house of and river stone with green light walking".split(),
         "de": "das haus und fluss stein mit grünem licht gehen schön".split()}


def _prose(rnd, lang, n=40):
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in two languages; odd texts at the end, and columns whose names clash with those of results."""
    rnd = random.Random(4)
    rows = [(i, _prose(rnd, "en" if i % 2 else "de"), "en" if i % 2 else "de", 0.5, "x") for i in range(200)]
    rows += [(900, None, "en", None, None), (901, "", None, None, None), (902, "123 ?!", None, None, None), (903, "a" * 50_000, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, id string").repartition(3)


def test_languages_of_unseen_texts(corpus):
    got = {r["doc_id"]: r for r in identify_languages(corpus, F.col("doc_id") < 100, per_language=20).collect()}
    assert len(got) == 204
    assert all(got[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(100, 200))
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_language_of_many_copies_is_learned(spark):
    rnd = random.Random(9)
    copied = [_prose(rnd, "de") for _ in range(5)]
    rows = [(i, copied[0 if i < 3900 else i % 5], "de") for i in range(4000)]
    rows += [(5000 + i, _prose(rnd, "en"), "en") for i in range(100)] + [(6000 + i, _prose(rnd, "de"), None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, F.lit(True), per_language=20).groupBy(F.expr("doc_id div 1000 as part"), "lang_pred").count()
    assert {tuple(r) for r in got.where("part >= 5").collect()} == {(5, "en", 100), (6, "de", 20)}


def test_nothing_to_learn_languages_from(corpus):
    assert {r["lang_pred"] for r in identify_languages(corpus, F.lit(False)).collect()} == {"und"}
    assert identify_languages(corpus.limit(0), F.lit(True)).count() == 0


def test_toxic_texts_stand_out(spark):
    rnd = random.Random(5)
    # Made-up texts; 'grumbix' and 'snorkal' play the insults.
    rows = [(i, _prose(rnd, "en", 30) + (" " + rnd.choice(["grumbix", "snorkals"]) * 1 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, labels, F.col("doc_id") < 300).collect()}
    assert all(got[i]["toxic"] == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r["severity"] <= 3 for r in got.values()) and not got[999]["toxic"]
    assert score_toxicity(docs, labels.limit(0), F.lit(True)).where("toxic").count() == 0


def test_rare_insults_count_beside_many_common_ones(spark):
    rnd = random.Random(10)
    # Made-up texts; 700 compounds of 'grumbix' and the rare 'snorkal' play the insults.
    common = [f"grumbix{i:03}" for i in range(700)] * 8
    rnd.shuffle(common)
    rows = [(i, " ".join([_prose(rnd, "en", 20), *common[14 * i:14 * i + 14]]), 1) for i in range(400)]
    rows += [(1000 + i, _prose(rnd, "en", 20) + " snorkal", 1) for i in range(6)]
    rows += [(2000 + i, _prose(rnd, "en", 20), 0) for i in range(2000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, "the river snorkal"), (9001, "the river")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    for sampled in (4000, 20):  # also if no sampled row holds the rare one
        got = score_toxicity(docs, labels, F.lit(True), rows_per_class=sampled).where("doc_id >= 9000")
        assert {r["doc_id"]: r["toxic"] for r in got.collect()} == {9000: True, 9001: False}


def test_quality_of_unseen_texts(spark):
    rnd = random.Random(6)
    junk = lambda: " ".join(rnd.choice(WORDS["en"]).upper() + "!!" for _ in range(40))
    rows = [(i, junk() if i % 4 == 0 else _prose(rnd, "en"), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, labels, F.col("doc_id") < 300).collect()}
    assert sum(got[i]["predicted"] == int(i % 4 != 0) for i in range(300, 400)) >= 98
    assert all(0 <= r["score"] <= 1 for r in got.values()) and len(got) == 401
    assert score_quality(docs.limit(0), labels, F.lit(True)).count() == 0
    only_good = {r["doc_id"]: r["predicted"] for r in score_quality(docs, labels.where("quality = 1"), F.col("doc_id") < 300).collect()}
    assert sum(only_good[i] == int(i % 4 != 0) for i in range(300, 400)) >= 95


# Made-up credentials.
@pytest.mark.parametrize("text,spans", [
    ('api_key = "abcd1234efgh"', ["assign:0:23"]),
    ("TOKEN:short", []),
    ('secret=token="abcdefghijk"', []),           # the outer match fails and takes the inner name with it
    ("x AKIAABCDEFGHIJKL y", ["access:2:18"]),
    ("é 0123456789abcdef0123456789abcdef", ["hex:2:34"]),
    ("pwd: x9$Kq!z7Lm", ["guess:5:15"]),
    ("pwd: password1", []),
    ("password: x9$Kq!z7Lm", ["guess:10:20"]),
    ('"api_key": "x9$Kq!z7Lm"', ["guess:12:22"]),
    ("password: hunter2hunter$2abc!", ["assign:0:23", "guess:10:29"]),
    ("auth: $0123456789abcdef0123456789abcdef!", ["guess:6:40", "hex:7:39"]),
    (None, []), ("", [])])
def test_secret_spans(text, spans):
    assert [f"{s.kind}:{s.start}:{s.end}" for s in find_secrets(text)] == spans


def test_guess_cost_takes_the_cheapest_cut():
    assert guess_cost("") == 0
    assert guess_cost("password") < guess_cost("passwort") and guess_cost("qwertyui") < guess_cost("qmertzui")
    assert guess_cost("abababab") < guess_cost("abkwqtzr") and guess_cost("2012-05-14") <= 4


def test_long_values_are_found_whole():
    # Made-up credentials.
    token = "".join(random.Random(7).choices("abcdefghijkmnpqrstuvwxyz0123456789$!", k=100_000))
    assert [(s.kind, s.start, s.end) for s in find_secrets(f"auth: {token} end")] == [("guess", 6, 100_006)]
    assert redact(f"private_key={token[:200]}\n") == "private_key=<secret>\n"
    assert find_secrets("auth: " + "xy" * 20_000) == find_secrets("auth: " + "-" * 100_000) == []
    assert [s.end for s in find_secrets("pwd: " + "İ" * 3 + "x9$Kq!z7Lm")] == [18]


def test_cost_limit_changes_no_verdict():
    rnd = random.Random(8)
    for _ in range(300):
        value = "".join(rnd.choice(["password", "123", "2012-05-14", "ab", "K", "$", "zz", "x9"]) for _ in range(rnd.randrange(1, 7)))
        assert (guess_cost(value) >= 8) == (guess_cost(value, limit=8.0) >= 8)


def test_words_of_the_texts_are_no_secrets(spark):
    # Made-up notices and credentials; the copied password consists of letters only.
    texts = ["login: required before posting", "Posting is required. Auth: Unnecessary!", "It is unnecessary"] + ["pwd: kwvoqxjzmpf"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in scan_secrets(docs).collect()}
    assert [got[i] for i in range(4)] == ["", "", "", "guess:5:16"]
    assert redact_secrets(docs).where("doc_id = 0").first()["text"] == texts[0]


def test_most_frequent_words_rank_first(spark):
    texts = spark.createDataFrame([("river " * 9 + "stone " * 5 + "Moss fern",), ("stone reed",), (None,)], "text string")
    usual = len(COMMON_WORDS)
    assert list(common_words(texts))[usual:] == ["river", "stone", "fern", "moss", "reed"]
    assert list(common_words(texts, most=3))[usual:] == ["river", "stone"]  # the three rare words don't all fit
    assert len(common_words(texts.limit(0))) == usual


def test_masked_texts_hold_no_secret(spark):
    # Made-up credentials again.
    texts = ['password = "hunter2hunter2" and pwd: x9$Kq!z7Lm', "token=" + "a1" * 20_000, None, "", "nothing here"]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == 5
    assert scan_secrets(clean).where("spans != ''").count() == 0
    assert [redact(t) for t in texts[2:]] == texts[2:]
    assert redact("password: hunter2hunter$2abc! token=x9$Kq!z7Lm.") == "password: <secret> token=<secret>"


PAGE = """<html><head><title>Site</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies. Accept, please.</div><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="post"><h2>Title &amp; more</h2><p>One&nbsp;long   paragraph, with a <a href="x">link</a>, and <b>te</b>xt.
<p>Short<br>line<ul><li>First<li>Second</ul></div><div class="comments"><p>I disagree, with all of it!</p></div>
<form><p>Search.</p></form><script>if (a<b) {"</p>"}</script><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    text = "Title & more One long paragraph, with a link, and text. Short line First Second"
    assert main_text(PAGE) == text
    assert main_text("<article><h1>Hi</h1><p>Ok" + "<div>" * 3000) == "Hi Ok"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", '<p title="open>a < b')], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and len(got) == 4


LONG = "<p>" + "A long paragraph, with commas, and some more words to read. " * 12 + "</p>"


@pytest.mark.parametrize("body,kept,dropped", [
    (f'<article><h1>Title</h1><div class="body">{LONG}</div></article>', ["Title A long"], []),
    (f'<article><div class="a">{LONG}</div><section class="b"><p>Short end.</p></section></article>', ["Short end."], []),
    (f'<div role="main" class="x"><h1>Title</h1><div>{LONG}</div></div>', ["Title A long"], []),
    (f'<div class="post"><h2><a href="/1">Title</a></h2><div class="entry">{LONG}</div></div><div class="x">Log in</div>', ["Title A long"], ["Log in"]),
    (f'<div class="a">{LONG}</div><div class="b"><p>The last part of the text, which is much shorter.</p></div>', ["much shorter."], []),
    (f'<h1>Title</h1><article>{LONG}</article><div class="x"><h3>Latest</h3>Read this too, it is new, and it costs nothing.</div>',
     ["Title A long"], ["Latest", "Read this"]),
    (f'<article class="a">{LONG}</article><article class="b"><p>A second article, which is very much shorter.</p></article>', ["A second"], [])])
def test_parts_beside_the_longest_stay(body, kept, dropped):
    text = main_text(f"<html><body>{body}</body></html>")
    assert all(k in text for k in ["A long paragraph", *kept]) and not any(d in text for d in dropped)


@pytest.mark.parametrize("name", ["share-price", "social-history", "related-work", "notice-of-death", "discussion"])
def test_article_parts_stay_whatever_they_are_called(name):
    part = f'<div class="{name}"><p>This part belongs here, too.</p></div><div class="share-buttons">Share</div>'
    page = f'<body><article><p>First, a sentence.</p>{part}<div class="comments"><p>I liked it, thanks.</p></div></article></body>'
    assert main_text(page) == "First, a sentence. This part belongs here, too."


def test_end_tags_of_deep_elements_close_their_own():
    page = "<body><article><p>In.</p>" + "<div>" * 600 + "deep" + "</div>" * 600 + "<p>Last.</p></article><div>beside</div></body>"
    assert main_text(page) == "In. deep Last."
