"""Stretches of text that repeat the same words over and over, and texts without them.

A *run* is a stretch of words with smallest period q (words q apart are equal)
that is long enough and can't be extended.  In the matrix that compares a text
with itself, it is a diagonal: word i equals word i - q, for i after i.  The
length of a diagonal grows by one with each further word that has an earlier
occurrence at the same lag; a diagonal that ends long enough is a run.

A frequent word has very many earlier occurrences, nearly all on diagonals
that end at once.  So an occurrence counts only if the words before it agree
too: for lags up to 1, 2, 4, 8 ... the last 1, 2, 4, 8 ... words.  Of these
phrases only the nearest earlier occurrence can lie on the diagonal of a
smallest period, which leaves one lag per word and length.  Even a text of one
repeated word takes n log n steps, and a phrase that occurs once drops out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.hashing import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int = 6, repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in order of start and period.

    ``words`` are 64-bit hashes of the words of several texts in a row and
    ``text`` numbers each word's text.  A run has at least ``shortest`` words
    and ``repeats`` (2 or more) periods.
    """
    phrase = mix(words.view(np.uint64) ^ mix(text.astype(np.uint64) + _BASE))
    at, size, found = np.arange(len(words)), 1, []
    while len(at):
        order = at[np.argsort(phrase[at], kind="stable")]
        again = phrase[order[1:]] == phrase[order[:-1]]
        later, earlier = order[1:][again], order[:-1][again]
        near = (later - earlier <= size) & (later - earlier > size // 2)
        lag = np.zeros(len(words) + 1, dtype=np.int64)
        lag[later[near]] = later[near] - earlier[near]
        first = np.flatnonzero((lag[:-1] > 0) & (lag[:-1] != np.roll(lag, 1)[:-1]))
        last = np.flatnonzero((lag[:-1] > 0) & (lag[:-1] != lag[1:]))
        period = lag[first]
        length = last - first + size + period
        good = length >= np.maximum(shortest, repeats * period)
        found.append(np.stack([last - length + 1, length, period])[:, good])
        # A phrase of twice the length recurs only if both of its halves do.
        recurs = np.zeros(len(words), dtype=bool)
        recurs[later] = recurs[earlier] = True
        at = np.flatnonzero(recurs)
        at = at[at >= size]
        at = at[recurs[at - size] & (text[at - size] == text[at])]
        phrase[at] = mix(phrase[at - size] * _BASE + phrase[at])
        size *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6, repeats: int = 4) -> DataFrame:
    """(id, runs, collapsed): the repeating runs of every whole text, and the text with each run cut to one period.

    ``runs`` holds (start, length, period) by start, then period; they count
    words from 0.  Words are runs of anything but ASCII white space, compared
    exactly.  ``collapsed`` joins by one space all words that no run holds
    behind its first period.  NULL, empty and blank texts have no runs and an
    empty ``collapsed``.  Repeated ids are separate rows.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))

    def make():
        def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [(t or "").encode().split() for t in batch.column(0).to_pylist()]
            begin = np.cumsum([0, *map(len, texts)])
            hashes = np.fromiter((hash(w) for words in texts for w in words), dtype=np.int64, count=int(begin[-1]))
            start, length, period = find_runs(hashes, np.repeat(np.arange(len(texts)), np.diff(begin)), shortest, repeats)
            edge = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            dropped = np.cumsum(edge[:-1]) > 0
            cut = np.searchsorted(start, begin)
            collapsed = []
            for i, words in enumerate(texts):
                if cut[i] < cut[i + 1]:
                    words = [w for w, gone in zip(words, dropped[begin[i]:begin[i + 1]].tolist()) if not gone]
                collapsed.append(b" ".join(words).decode())
            start = start - np.repeat(begin[:-1], np.diff(cut))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])
            return pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), runs), pa.array(collapsed, pa.string())],
                names=["id", "runs", "collapsed"])
        return collapse

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
                       group_chars=1_000_000).withColumnRenamed("id", id_col)
