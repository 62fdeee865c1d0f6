"""Repeating stretches, repair of conversations and the partition join, each against a brute-force version."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm.conversations import repair_conversations, repair_reports
from quire.llm.hashing import mix
from quire.llm.id_filter import likely_in
from quire.llm.jaccard_join import jaccard_groups, partition_keys
from quire.llm.repeats import collapse_repeats


def _runs(words, shortest=6, repeats=4):
    """Every maximal stretch for every period, less those with a smaller period."""
    found = set()
    for q in range(1, len(words) // repeats + 1):
        same = [i >= q and words[i] == words[i - q] for i in range(len(words))] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                part = words[start - q:i]
                if len(part) >= max(shortest, repeats * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.add((start - q, len(part), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rnd = random.Random(11)
    texts = [None, "", " \n", "a", "b " * 500, "x y z w v u t"]
    for _ in range(150):
        words = []
        while len(words) < 60:
            part = [rnd.choice("aab") for _ in range(rnd.randrange(1, 7))]
            words += part * rnd.choice([1, 1, 3, 4, 5]) + [rnd.choice("abcd") for _ in range(rnd.randrange(3))]
        texts.append(rnd.choice([" ", "\t\n"]).join(words))
    # Long periods that hold a repeating stretch themselves.
    texts.append(" ".join((["a"] * 12 + [str(i) for i in range(30)]) * 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in collapse_repeats(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        want = _runs(words)
        assert [tuple(x) for x in r["runs"]] == want
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_repeats(docs.limit(0)).count() == 0


def _cheapest(rows):
    """The least (cost, edits) over all edits of up to four messages with up to three insertions in each gap."""
    best = None
    inserts = ["", *("".join(p) for n in (1, 2) for p in itertools.product("ua", repeat=n))]
    for gaps in itertools.product(inserts, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 2:
            continue
        for edits in itertools.product("DKua", repeat=len(rows)):
            cost, audit, roles = 5 * len(gaps[0]), "I" * len(gaps[0]), gaps[0]
            for (role, fault), edit, gap in zip(rows, edits, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (fault == "truncated" and edit != "D") + 5 * len(gap)
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
                roles += {"D": "", "K": role[:1] or "?"}.get(edit, edit) + gap
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_repairs_match_all_edits(spark):
    # Made-up chat turns with planted faults.
    rnd = random.Random(12)
    rows, want = [], {}
    for conv in range(120):
        messages = []
        for turn in range(rnd.randrange(1, 5)):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            messages.append((conv, rnd.choice([turn, turn, None]), role, rnd.choice(["Fine.", "Yes!", "Cut off", " ", None, f"No {turn}?"])))
        rows += messages
        messages.sort(key=lambda m: (m[1] is not None, m[1] or 0, m[2] or "", m[3] or ""))
        seen, faults = set(), []
        for _, _, role, text in messages:
            said = ((role or ""), (text or ""))
            blank = not (text or "").strip()
            faults.append((role or "", "blank" if blank else "duplicate" if said in seen else None if text[-1] in ".!?" else "truncated"))
            seen.add(said)
        want[conv] = _cheapest(faults)
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    got = {r["conv_id"]: r for r in repair_reports(edits).collect()}
    assert {c: (r["cost"], r["audit"]) for c, r in got.items()} == want
    kept = {}
    for r in edits.where("edit != 'D'").orderBy("conv_id", "step").collect():
        kept.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert all(r["repaired_sha256"] == hashlib.sha256("\n".join(kept.get(c, [])).encode()).hexdigest() for c, r in got.items())
    assert repair_reports(repair_conversations(edits.limit(0).select("conv_id", "turn", "role", "text"))).count() == 0


def test_long_conversations_are_repaired_as_a_stream(spark):
    n = 30_000  # made-up turns, one of them missing
    rows = spark.range(n).where("id != 17001").select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    r = repair_reports(repair_conversations(rows)).first()
    assert (r["gaps"], r["illegal"], r["cost"], len(r["audit"])) == (1, 1, 2, n - 1)


@pytest.mark.parametrize("percent", [85, 90])
def test_similar_sets_share_a_key(percent):
    rnd = random.Random(percent)
    sets, pairs = [], []
    for _ in range(3000):
        size = int(np.exp(rnd.uniform(0, 6)))
        a = {rnd.randrange(1 << 60) for _ in range(size)}
        b = set(a)
        for _ in range(rnd.randrange(size * (100 - percent) // percent + 2)):
            b.discard(rnd.choice(sorted(a))) if rnd.random() < 0.5 else b.add(rnd.randrange(1 << 60))
        if a != b and 100 * len(a & b) >= percent * len(a | b):
            pairs.append(len(sets))
        sets += [np.unique(mix(np.array(sorted(x), dtype=np.uint64))) for x in (a, b)]
    keys, at = partition_keys(sets, percent)
    assert len(pairs) > 500
    assert all(len(np.intersect1d(keys[at[i]:at[i + 1]], keys[at[i + 1]:at[i + 2]])) for i in pairs)


def test_jaccard_groups_match_all_pairs(spark):
    rnd = random.Random(14)
    texts = {1000: None, 1001: "", 1002: " \t", 1003: "One two", 1004: "one TWO"}
    for i in range(0, 300, 5):
        words = [f"w{rnd.randrange(900)}" for _ in range(rnd.choice([5, 9, 14, 40, 150]))]
        for k in range(5):
            texts[i + k] = " ".join(w for w in words if rnd.random() > k * 0.012)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    least = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(sorted(texts), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(6):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert {tuple(r) for r in jaccard_groups(docs).collect()} == {(i, len(sets[i]), least[i]) for i in texts}
    assert len(set(least.values())) < len(texts) - 50
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_id_filter_keeps_every_id_looked_for(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("x"))
    passed = {r["id"] for r in likely_in(rows, spark.range(5, 20_000, 100)).collect()}
    assert passed >= set(range(5, 20_000, 100)) and len(passed) < 400
    assert likely_in(rows, spark.range(0)).count() == 0
