"""Benchmark passages inside documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document can
hold a window only if it holds all of its words, so one necessary word per
window, its *prefix*, is enough to find every candidate.  Words are ordered by
rarity over all documents and the rarest word is the prefix, which keeps the
candidates few.  A candidate names the place where the window would have to
lie; it counts if that place is inside the document and holds exactly the
window's words.

A bit filter of fixed size, built from the benchmark's words, tells tasks which
document words can matter; everything else meets in ordinary joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.hashing import ALPHANUMERIC, WordHasher
from quire.session import materialize

FILTER_BITS = 22  # 2**22 bits: half a megabyte, whatever the benchmark's size


def _windows_of(size: int):
    """Each item's windows as (item_id, the window's word hashes as bytes)."""
    def make():
        hasher = WordHasher(ALPHANUMERIC)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, at = hasher(batch.column(1).to_pylist())
            items, windows = [], []
            for i, item in enumerate(batch.column(0)):
                own = words[at[i]:at[i + 1]]
                for k in range(max(1, len(own) - size + 1) if len(own) else 0):
                    items.append(item.as_py())
                    windows.append(own[k:k + size].tobytes())
            return pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.binary())],
                                              names=["item_id", "window"])
        return cut
    return make


def _window_words():
    """Each window with each of its words and the word's place."""
    def explode(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = batch.column(0)
        words = [np.frombuffer(w.as_buffer(), np.int64) for w in windows]
        counts = [len(w) for w in words]
        return pa.RecordBatch.from_arrays([
            windows.take(pa.array(np.repeat(np.arange(len(words)), counts))),
            pa.array(np.concatenate(words)),
            pa.array(np.concatenate([np.arange(n) for n in counts]).astype(np.int32)),
        ], names=["window", "word", "place"])
    return explode


def _filter_bytes(words: DataFrame) -> bytes:
    """A bit per hash class of the words in use; at most 2**FILTER_BITS / 64 rows reach Spark's driver."""
    slot = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    rows = (words.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(%s & 63 as int))" % (
        f"shiftrightunsigned(word, {64 - FILTER_BITS})")).alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).collect())
    table = np.zeros(2 ** FILTER_BITS // 64, dtype=np.int64)
    for r in rows:
        table[r["at"]] = r["bits"]
    return table.tobytes()


class _Filter:
    def __init__(self, table: bytes):
        self.mask = np.unpackbits(np.frombuffer(table, np.uint8), bitorder="little").view(bool)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.mask[(words >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])


def _counter(table):
    """Occurrences of possible benchmark words, added up per batch."""
    def make():
        hasher, wanted = WordHasher(ALPHANUMERIC), _Filter(table.value)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, _ = hasher(batch.column(0).to_pylist())
            found, n = np.unique(words[wanted(words)], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])
        return count
    return make


def _candidates(table, size: int):
    """A row per document with its word count, and a row per place of a possible prefix word.

    ``around`` holds the hashes of the ``size - 1`` words before and after it.
    """
    def make():
        hasher, wanted = WordHasher(ALPHANUMERIC), _Filter(table.value)
        width = 2 * size - 1

        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, at = hasher(batch.column(1).to_pylist())
            places = wanted(words)
            owner = np.searchsorted(at, places, side="right") - 1
            padded = np.concatenate([np.zeros(size - 1, np.uint64), words, np.zeros(size - 1, np.uint64)])
            around = np.lib.stride_tricks.sliding_window_view(padded, width)[places] if len(places) else np.zeros((0, width), np.uint64)
            n = batch.num_rows
            lengths = np.diff(at)
            blob = pa.py_buffer(np.ascontiguousarray(around).tobytes())
            offsets = pa.py_buffer((np.arange(len(places) + 1, dtype=np.int32) * np.int32(8 * width)).tobytes())
            binary = pa.Array.from_buffers(pa.binary(), len(places), [None, offsets, blob])
            own = batch.column(0)
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays([own, own.take(pa.array(owner))]),
                pa.array(np.concatenate([lengths, lengths[owner]]).astype(np.int64)),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(words[places].view(np.int64))]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array((places - at[owner]).astype(np.int64))]),
                pa.concat_arrays([pa.nulls(n, pa.binary()), binary]),
            ], names=["id", "n_words", "word", "at", "around"])
        return find
    return make


def _prefixes(spark, docs: DataFrame, windows: DataFrame):
    """Each distinct window with its rarest word over all documents and that word's place."""
    words = materialize(map_batches(windows.select("window").distinct(), _window_words, "window binary, word long, place int"))
    table = spark.sparkContext.broadcast(_filter_bytes(words))
    counts = map_batches(docs.select("text"), _counter(table), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # A window with a word that no document holds occurs nowhere: the join drops nothing but such words,
    # and the count of what is left tells complete windows from others.
    known = words.join(counts, "word")
    prefix = known.groupBy("window").agg(
        F.min(F.struct("n", "word", "place")).alias("p"), F.count(F.lit(1)).alias("found")).where(
        F.col("found") * 8 == F.octet_length("window")).select("window", F.col("p.word").alias("word"), F.col("p.place").alias("place"))
    prefix = materialize(prefix)
    return prefix, spark.sparkContext.broadcast(_filter_bytes(prefix))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window_words: int = 13,
                      hit_percent: int = 5) -> DataFrame:
    """Per document, how much of it lies in benchmark passages.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased.  A window is ``window_words`` consecutive
    words of an item; a shorter item with any word is one window.  Returns id,
    n_words, n_hit (words inside any occurrence of a window), n_items and
    item_ids (the items concerned, sorted as strings) and contaminated (a hit,
    and at least ``hit_percent`` % of the words).  NULL and empty texts have no
    words.  Items without an id make hits but are not listed; repeated items
    count once per id.  Document ids are distinct.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    windows = materialize(map_batches(items, _windows_of(window_words), "item_id string, window binary").distinct())
    prefix, table = _prefixes(spark, texts, windows)
    kind = texts.schema["id"].dataType.simpleString()
    found = map_batches(texts, _candidates(table, window_words), f"id {kind}, n_words long, word long, at long, around binary")
    # Rows without a candidate get a key that spreads them and, lacking ``around``, matches nothing.
    found = found.withColumn("word", F.coalesce("word", F.xxhash64("id", "n_words")))
    start = F.col("at") - F.col("place")
    size = F.octet_length("window") / 8
    inside = ((F.substring("around", 8 * (window_words - 1 - F.col("place")) + 1, F.octet_length("window")) == F.col("window"))
              & (start >= 0) & (start + size <= F.col("n_words")))
    hits = found.join(prefix, "word", "left").select(
        "id", "n_words", F.when(inside, F.struct(start.alias("lo"), (start + size).cast("long").alias("hi"))).alias("span"),
        F.when(inside, F.col("window")).alias("window"))
    # The items behind each window, one row per window; a window without a listed item has an empty list.
    owners = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    named = hits.withColumn("window", F.coalesce("window", F.xxhash64("id", "n_words").cast("string").cast("binary"))).join(
        owners, "window", "left")
    per_doc = named.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["hi"] - F.greatest(s["lo"], a["end"]))).cast("long").alias("n"),
        F.greatest(s["hi"], a["end"]).alias("end")))["n"]
    out = per_doc.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"),
                         F.size("item_ids").cast("long").alias("n_items"), "item_ids")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= hit_percent * F.col("n_words")))
