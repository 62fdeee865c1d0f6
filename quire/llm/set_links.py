"""Groups of similar sets of word shingles, found through buckets that similar sets share.

How sets come to their buckets is left to the caller.  This module collapses
equal sets, compares the members of each bucket on their full sets and joins
what links reach.  Pairs are never all emitted: first, every bucket is
compared with one *pivot*.  Buckets that are one group then are done.  The
texts of the others are compared in blocks of bounded size, each by one matrix
product, which returns no more than one row per text: first by sketches, which
rule out most pairs, then what is left by full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.components import components
from quire.llm.hashing import SPACED, WordHasher, shingles
from quire.llm.id_filter import likely_in
from quire.session import materialize, scratch_path

BLOCK_TEXTS = 512
BLOCK_SHINGLES = 2_000_000  # 16 MB
SKETCH_BITS = 11            # a sketch has 2**11 bits


def shingle_sets(hasher: WordHasher, texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    words, at = hasher(texts)
    return [np.unique(shingles(words[at[i]:at[i + 1]], size)) for i in range(len(texts))]


def _signer(size: int, buckets_of: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]):
    def make():
        hasher = WordHasher(SPACED)

        def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(hasher, batch.column(1).to_pylist(), size)
            buckets, at = buckets_of(sets)
            return pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(at.astype(np.int32), buckets.view(np.int64)),
            ], names=["id", "n_shingles", "set_key", "buckets"])
        return sign
    return make


def _set_writer(size: int):
    def make():
        hasher = WordHasher(SPACED)

        def write(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(hasher, batch.column(1).to_pylist(), size)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                                               pa.array([_sketch(s) for s in sets], pa.binary())], names=["id", "shingles", "sketch"])
        return write
    return make


def _linker(percent: int):
    def make():
        def link(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
        return link
    return make


def _merge(linked: np.ndarray, table: pa.Table) -> pa.Table:
    """How the groups of a block's texts merge, given which texts are linked: each group with the smallest that it reaches."""
    names, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
    label = np.arange(len(names))
    while True:
        near = np.where(linked, label[group], len(names)).min(axis=1)
        least = label.copy()
        np.minimum.at(least, group, near)
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(names[label] != names)
    return pa.table({"a": names[moved], "b": names[label[moved]]})


def _block_linker(percent: int):
    """Compares all texts of a block with each other on their full sets."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles").chunk(0)]
        sizes = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = np.repeat(np.arange(len(sets)), sizes)[order], column[order]
        common = np.zeros((len(sets), len(sets)))
        for start in range(0, int(column[-1]) + 1, 4096):  # so many shingles at a time
            part = slice(*np.searchsorted(column, [start, start + 4096]))
            held = np.zeros((len(sets), 4096), dtype=np.float32)
            held[owner[part], column[part] - start] = 1
            common += held @ held.T
        return _merge(100 * common >= percent * (sizes[:, None] + sizes - common), table)
    return link


def _sketch(shingles: np.ndarray) -> bytes:
    """Per class of shingles, whether the set holds an odd number: two sets differ in at least as many shingles as bits."""
    return np.packbits(np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS) & 1).tobytes()


def _block_sifter(percent: int):
    """Finds which texts of a block may be similar, by sketches; the result links at least all similar texts of other groups."""
    def sift(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bits = np.stack([np.unpackbits(np.frombuffer(s.as_buffer(), np.uint8)) for s in table.column("sketch").chunk(0)]).astype(np.float32)
        held, n, group = bits.sum(axis=1), table.column("n").to_numpy(), table.column("group").to_numpy()
        differ = held[:, None] + held - 2 * (bits @ bits.T)
        near = ((100 + percent) * differ <= (100 - percent) * (n[:, None] + n)) & (group[:, None] != group)
        return _merge(near, table.select(["id"]).rename_columns(["group"]))
    return sift


def _blocks(members: DataFrame, key: str) -> DataFrame:
    """Deals the members of each ``key`` with several groups to blocks in which any two of them meet."""
    slots = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)
    several = members.groupBy(key).agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.ceil(slots).cast("int").alias("slots")).where(
        "lo < hi").select(key, "slots")
    slot, other = F.pmod(F.xxhash64("id"), F.col("slots")).cast("int"), F.col("other")
    placed = members.join(several, key).withColumn("slot", slot).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))).where(
        (other != F.col("slot")) | (F.col("slots") == 1))
    return placed.select(key, F.least("slot", "other").alias("lo"), F.greatest("slot", "other").alias("hi"), "id", "n", "group")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all near-duplicates among the bucket ``members``.

    ``members`` has bucket, id, n (set size) and pull (how many texts its
    buckets hold).  An original shares more buckets with its altered copies
    than they do with each other, so the text with the most pull is the pivot.
    """
    chosen = members.groupBy("bucket").agg(F.max_by(F.struct("id", "n"), F.struct("pull", -F.col("id"))).alias("p")).select(
        "bucket", F.col("p.id").alias("b"), F.col("p.n").alias("bn"))
    pairs = (members.join(chosen, "bucket")
             .where((F.col("id") != F.col("b")) & (100 * F.least("n", "bn") >= percent * F.greatest("n", "bn")))
             .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct())
    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    groups = components(map_batches(full, _linker(percent), "a long, b long"))

    rest = (members.join(chosen.select("bucket", F.col("b").alias("id")), ["bucket", "id"], "left_anti")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("bucket", "id", "n", F.coalesce("component", "id").alias("group")))
    # Two texts may share very many buckets.  Sketches are small enough to travel to all of them, full sets go once to their cluster.
    sifted = _blocks(rest, "bucket").join(sets.select("id", "sketch"), "id").groupBy("bucket", "lo", "hi").applyInArrow(
        _block_sifter(percent), "a long, b long")
    clusters = components(sifted).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    close = clusters.join(rest.select("id", "n", "group").distinct(), "id")
    merged = _blocks(close, "cluster").join(sets.select("id", "shingles"), "id").groupBy("cluster", "lo", "hi").applyInArrow(
        _block_linker(percent), "a long, b long")
    return components(merged.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def similar_groups(docs: DataFrame, buckets_of: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]], id_col: str, text_col: str,
                   shingle_words: int, percent: int) -> DataFrame:
    """(id, n_shingles, component_id): the smallest id that links of at least ``percent`` % similarity reach.

    ``buckets_of`` takes a list of sets and returns the buckets of all of them
    in a row, and the index at which each set's begin (one more than sets).
    Links between different sets are found if they share a bucket.  A text
    without words is linked with nothing, and a row without an id is a group
    of its own with a NULL component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "signatures")
    map_batches(texts, _signer(shingle_words, buckets_of), "id long, n_shingles long, set_key binary, buckets array<long>").write.parquet(path)
    signed = spark.read.parquet(path)
    with_set = signed.where("set_key is not null and id is not null")
    classes = with_set.groupBy("set_key").agg(F.min("id").alias("first"))
    first = with_set.select("id", "buckets").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    members = first.select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    pull = members.join(shared, "bucket").groupBy("id").agg(F.sum("size").alias("pull"), F.collect_list("bucket").alias("buckets"))
    members = materialize(pull.join(with_set.select("id", F.col("n_shingles").alias("n")), "id").select(
        F.explode("buckets").alias("bucket"), "id", "n", "pull"))
    sets_path = scratch_path(spark, "shingle-sets")
    map_batches(likely_in(texts, members), _set_writer(shingle_words),
                "id long, shingles binary, sketch binary").write.parquet(sets_path)
    groups = _links(members, spark.read.parquet(sets_path), percent)
    class_group = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    # Sets without a partner (NULL keys included) take part in the join under no key at all.
    joined = signed.select("id", "n_shingles", F.coalesce("set_key", F.col("id").cast("string").cast("binary")).alias("set_key")).join(
        class_group, "set_key", "left")
    return joined.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
