"""Operators over whole collections, each against a brute-force version."""

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import vector_search
from quire.llm.components import components
from quire.llm.contamination import benchmark_overlap
from quire.llm.near_duplicates import near_duplicate_groups, super_minhash
from quire.llm.hashing import mix
from quire.llm.queries import BYTE_BPE, PIECES, vocabulary_file
from quire.llm.segmentation import Lattices, Pieces, Vocabulary, decoded_texts, sample_segmentations, sampled_segmentations
from quire.llm.token_store import PartEncoder, read_token_spans, write_token_shards
from quire.llm.wavelet import WaveletMatrix

LOWER = {i: i + 32 for i in range(65, 91)}


def _words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def _text(rnd, n, vocabulary=400):
    return " ".join(f"W{rnd.randrange(vocabulary)}é" for _ in range(n))


def _groups(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_match_label_spreading(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rnd.randrange(100, 200), rnd.randrange(100, 200)) for _ in range(60)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups(sorted({x for p in links for x in p}), links)
    assert all(got.get(i, i) == c for i, c in want.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_estimate_similarity():
    a, b = mix(np.arange(1, 1001, dtype=np.uint64)), mix(np.arange(201, 1201, dtype=np.uint64))
    s = super_minhash(np.concatenate([a, b, a[:3]]), np.repeat([0, 1, 2], [1000, 1000, 3]), 3)
    assert abs((s[0] == s[1]).mean() - 800 / 1200) < 0.15
    assert (s[2] < 2**32 - 1).all()  # small sets fill every position too


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(2)
    texts = {}
    for base in range(12):
        words = _text(rnd, 120).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy * 2):
                changed[rnd.randrange(len(changed))] = "new" + str(rnd.random())
            texts[100 * copy + base] = "  ".join(changed)
    texts |= {5000: None, 5001: "", 5002: " \t", 5003: "one", 5004: "ONE", 5005: texts[0], 5006: _text(rnd, 30_000)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int").repartition(4)
    sets = {}
    for i, t in texts.items():
        w = _words(t, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _groups(list(texts), links)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_overlap_matches_window_search(spark):
    rnd = random.Random(3)
    items = [(i, _text(rnd, n)) for i, n in enumerate([40, 20, 13, 5, 1, 0])] + [(7, None), (1, "W1é W2é"), (None, "lone words here")]
    texts = [_text(rnd, 60) for _ in range(30)] + [None, "", "lone, WORDS here!"]
    for i in range(0, 30, 3):
        item = items[rnd.randrange(4)][1].split()
        at = rnd.randrange(max(1, len(item) - 13))
        texts[i] += ", " + "-".join(item[at:at + rnd.choice([12, 13, 17])]) + " end"
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    got = {r["doc_id"]: r for r in benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, t in enumerate(texts):
        words, hit, found = _words(t, pattern), set(), set()
        for item, text in items:
            w = _words(text, pattern)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} if item is not None else set()
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(words), len(hit), sorted(found))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)).round(1)
    x[50:90] = x[50]  # many ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(300, None, 1), (400, [1.0, None], 1), (450, [float("nan")] * 6, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = {tuple(r) for r in vector_search.top_inner_products(vectors, F.col("vec_id") % 25 == 0, k=5).collect()}
    q = np.floor(256 * x).astype(int)
    want = set()
    for i in range(0, 300, 25):
        others = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)}
    assert got == want
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("rows", [[(1, [7e5]), (2, [8e5]), (50, [1.0])], [(1, [1e9]), (2, [2e9]), (50, [1e3])], [(1, []), (2, []), (50, [])]])
def test_vector_search_takes_components_of_any_size(spark, rows):
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 50)
    got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found.collect())
    score = lambda i: int(256 * sum(rows[i][1])) * int(256 * sum(rows[2][1]))
    assert got == ([(1, 2, score(1)), (2, 1, score(0))] if score(2) else [(1, 1, 0), (2, 2, 0)])


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(5).integers(0, 900, 3000).astype(np.uint32)
    m = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 10).to_bytes())
    assert (m.decode() == ids).all() and len(WaveletMatrix.build(ids[:0], 10).decode()) == 0
    for at in range(0, 3000, 97):
        token = int(ids[at])
        n = int((ids[:at] == token).sum())
        assert (m.access(at), m.count(token, at), m.find(token, n)) == (token, n, at)
    with pytest.raises(IndexError):
        m.find(5, m.count(5))


def test_parts_encode_like_whole_texts():
    with open(vocabulary_file(BYTE_BPE), encoding="utf-8") as f:
        encoder = PartEncoder(f.read())
    whole = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    rnd = random.Random(6)
    texts = ["".join(rnd.choice(" \n\t  ab'sé1!漢🙂\x85²ʰ.,_t") for _ in range(rnd.randrange(16))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "<|endoftext|>"]
    assert [np.frombuffer(e, "<u4").tolist() for e in encoder.encode(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_token_shards_round_trip(spark, scratch):
    whole = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    rnd = random.Random(7)
    texts = {i * 3: _text(rnd, rnd.randrange(50)) for i in range(60)} | {1: None, 2: "", 4: "long " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    write_token_shards(docs, f"{scratch}/shards", vocabulary_file(BYTE_BPE))
    got = {r["doc_id"]: tuple(r)[1:] for r in read_token_spans(spark, f"{scratch}/shards").collect()}
    at = 0
    for i in sorted(texts):
        ids = np.array([*whole.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_sampled_segmentations_decode_to_their_texts(spark):
    texts = ["the river", "Two  spaces\nand 漢字 🙂 ▁", "", None, "x", "na" * 3000, " lead and trail "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decoded_texts(sampled_segmentations(docs, vocabulary_file(PIECES), k=3), vocabulary_file(PIECES)).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") and 0 <= r["inclusion"] <= 1 for r in got)
    for i in range(len(texts)):
        own = [tuple(r["pieces"]) for r in got if r["doc_id"] == i]
        assert own and len(set(own)) == len(own)


def test_samples_follow_the_distribution_without_replacement():
    lattices = Lattices(Vocabulary(Pieces.load(vocabulary_file(PIECES))))
    n = 20_000
    found = sample_segmentations(lattices, ["then"] * n, mix(np.arange(1, n + 1, dtype=np.uint64)), 2)
    p = {tuple(ids.tolist()): np.exp(log_p) for rows in found for ids, log_p, _ in rows}
    top, second = sorted(p, key=p.get, reverse=True)[:2]
    pairs = [(tuple(a[0].tolist()), tuple(b[0].tolist())) for a, b in found]
    assert abs(np.mean([a == top for a, _ in pairs]) - p[top]) < 0.01
    assert abs(np.mean([x == (top, second) for x in pairs]) - p[top] * p[second] / (1 - p[top])) < 0.02
    # Inclusion scores weigh samples so that sums over all segmentations are estimated without bias.
    assert abs(np.mean([sum(np.exp(log_p) / inclusion for _, log_p, inclusion in rows) for rows in found]) - 1) < 0.01
