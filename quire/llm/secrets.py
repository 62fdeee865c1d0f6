"""Secrets in texts: known credential formats, and values whose guess cost says password.

Three patterns find assignments, access keys and long hex strings.  Any value
after a credential's name (``password: ...``, ``auth = ...``) of which these
leave a part uncovered is priced by the number of guesses an informed attacker
needs: the cheapest way to cut the value into common words, dates, repeats,
keyboard walks and stretches of brute force.  Values that cost enough are
secrets too, and count as a whole.  Common are the usual words of passwords and
the most frequent words of the texts themselves, so that the prose after
``login:`` is no secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.session import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")

# A name before a value that is worth pricing; a second name is no value of the first.
NAMED = (r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|auth|bearer|credentials?|login|(?:api|private|access|client)_?key)"""
         r"""["']?\x20*[:=]""")
CONTEXT = re.compile(rf"""{NAMED}\x20*["']?(?!{NAMED})([^\s"',;<>]{{6,}})""", re.I | re.A)

# Frequent words of passwords, most frequent first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "dragon", "monkey", "letmein", "master", "hello", "secret",
    "sunshine", "princess", "football", "shadow", "superman", "michael", "iloveyou", "trustno", "baseball", "access",
    "flower", "summer", "winter", "spring", "autumn", "love", "test", "user", "root", "pass", "guest", "default",
    "changeme", "example", "sample", "demo", "temp", "system", "server", "database", "internet", "computer", "account",
    "house", "happy", "lucky", "star", "blue", "green", "black", "white", "orange", "purple", "silver", "golden",
    "the", "and", "you", "for", "not", "with", "this", "that", "your", "none", "null", "true", "false", "value")
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS)}
WORD = re.compile(r"[^\W\d_]{3,20}")
LONGEST_WORD = 20
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    value: int  # where the secret itself starts


def _walk_end(value: str, i: int) -> int:
    """End of the longest keyboard or alphabet walk from ``i``, in either direction."""
    best = i + 1
    for row in KEY_ROWS:
        for keys in (row, row[::-1]):
            at, n = keys.find(value[i]), 1
            while 0 <= at and at + n < len(keys) and i + n < len(value) and value[i + n] == keys[at + n]:
                n += 1
            best = max(best, i + n if at >= 0 else best)
    return best


def guess_cost(value: str, words: Mapping[str, int] = RANKS, limit: float = math.inf) -> float:
    """log10 of the guesses needed for ``value``: the cheapest segmentation.

    ``words`` gives the rank of each common word, 0 for the most frequent.
    ``cost[i]`` is the least cost of the first i characters.  The empty value
    costs 0.  Costs of ``limit`` or more may come out as infinite: cuts that
    reach it are not followed, which keeps long values cheap to price.
    """
    low = "".join(c.lower()[0] for c in value)  # as long as the value
    cost = [0.0] + [math.inf] * len(low)
    last = 0  # the furthest end of a cut below the limit
    for i, c in enumerate(low):
        if i > last:
            break
        if cost[i] >= limit:
            continue
        # One character of brute force: its alphabet's size.
        alphabet = 10 if c.isdigit() else 26 if c == value[i] and "a" <= c <= "z" else 52 if c.isalpha() else 95
        steps = [(i + 1, math.log10(alphabet))]
        steps += [(end, math.log10(2 * words[low[i:end]] + 2)) for end in range(i + 3, min(len(low), i + LONGEST_WORD) + 1) if low[i:end] in words]
        if (m := DATE.match(low, i)):
            steps.append((m.end(), 4.0))
        end = _walk_end(low, i)
        if end - i >= 3:
            steps.append((end, math.log10(50 * (end - i))))
        for size in range(1, (len(low) - i) // 2 + 1):
            if cost[i] + size * math.log10(36) >= limit:
                break
            unit, times = low[i:i + size], 1
            while low.startswith(unit, i + times * size):
                times += 1
            if times > 1 and times * size >= 3:
                steps.append((i + times * size, size * math.log10(36) + math.log10(times)))
        for end, price in steps:
            if cost[i] + price < limit:
                cost[end] = min(cost[end], cost[i] + price)
                last = max(last, end)
    return cost[-1]


def find_secrets(text: str | None, words: Mapping[str, int] = RANKS, min_guesses: float = 8.0) -> list[Span]:
    """All secrets of a text by start, then kind; ``min_guesses`` is the log10 from which a value counts."""
    if not text:
        return []
    spans = []
    named = ":" in text or "=" in text
    if named:
        spans += [Span(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    if named:
        base, at, covered = sorted(spans, key=lambda s: s.value), 0, 0
        for m in CONTEXT.finditer(text):
            while at < len(base) and base[at].value <= m.start(1):
                covered = max(covered, base[at].end)
                at += 1
            if covered < m.end(1) and guess_cost(m[1], words, min_guesses) >= min_guesses:
                spans.append(Span(m.start(1), "guess", m.end(1), m.start(1)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str | None, words: Mapping[str, int] = RANKS, mask: str = "<secret>") -> str | None:
    """The text with every secret value masked; names before a value stay.

    Scanning goes on until no secret is left, as masking one value can bring
    out another.
    """
    while spans := find_secrets(text, words):
        out, at = [], 0
        for s in spans:
            if s.end > at:
                out += [text[at:max(at, s.value)], mask if s.value >= at else ""]
                at = s.end
        text = "".join(out) + text[at:]
    return text


def _count_words():
    """Words of each batch with their counts.  Values after a credential's name don't count, however often they are copied."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter()
        for text in batch.column(0).to_pylist():
            if text:
                found.update(WORD.findall((CONTEXT.sub(" ", text) if ":" in text or "=" in text else text).lower()))
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
    return count


def common_words(texts: DataFrame, text_col: str = "text", most: int = 50_000) -> dict[str, int]:
    """Ranks of the usual words of passwords, then of frequent words over all texts, ``most`` of these at most.

    Words are taken by classes of similar frequency, the most frequent first,
    as long as a whole class fits; so only chosen words reach Spark's driver.
    """
    counts = materialize(map_batches(texts.select(text_col), _count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.floor(8 * F.log2(F.sum("n"))).alias("class")))
    classes = sorted(((r["class"], r["count"]) for r in counts.groupBy("class").count().collect()), reverse=True)
    fitting = [c for (c, _), total in zip(classes, accumulate(size for _, size in classes)) if total <= most]
    chosen = counts.where(F.col("class") >= fitting[-1]).collect() if fitting else []
    frequent = [r["word"] for r in sorted(chosen, key=lambda r: (-r["n"], r["word"]))]
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *frequent]))}


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: the number of secrets of each kind, all spans, and a digest of the pattern-based ones.

    A span is ``kind:start:end`` in code points, end exclusive, in order of
    start.  NULL and empty texts have none.  ``base_sha256`` covers the kinds
    assign, access and hex; ``n_guess`` counts values found by guess cost.
    """
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_col))

    def make():
        def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [find_secrets(t, words.value) for t in batch.column(1).to_pylist()]
            base = [_listed([s for s in spans if s.kind != "guess"]) for spans in found]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in found], pa.int64()) for k in KINDS]
            return pa.RecordBatch.from_arrays([
                batch.column(0), *counts, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                pa.array([_listed(spans) for spans in found], pa.string()),
            ], names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
        return scan

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, n_assign long, n_access long, n_hex long, n_guess long, "
                                   "base_sha256 string, spans string").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secret values masked in the text; all other columns and rows stay as they are."""
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_col))

    def make():
        def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([redact(t, words.value) for t in batch.column(at).to_pylist()], batch.column(at).type)
            return batch.set_column(at, text_col, texts)
        return clean

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, make, schema)
