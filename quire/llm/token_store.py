"""Texts as token ids in a table of compressed shards, ordered by document id.

A shard is one wavelet matrix over the ids of consecutive documents, with their
ids and lengths beside it.  Shards are rows of a Parquet table, so Spark's
writer commits them and a lost task leaves nothing half-written.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.wavelet import WaveletMatrix

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


# A single space between two other characters always starts a new pre-token of
# a byte-level BPE, so the parts between such spaces can be encoded apart.
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c != " "]
_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")
_KEPT_PARTS = 2_000_000
_KEPT_CHARS = 64


def _parts(text: str) -> list[str]:
    """The parts of a text; all but the first follow a space, which is left out."""
    near = any(c in text and (c + " " in text or " " + c in text) for c in _OTHER_SPACES)
    if near or "  " in text or text[:1] == " " or text[-1:] == " ":
        return _PLAIN_SPACE.split(text)
    return text.split(" ")


class PartEncoder:
    """Encodes whole texts with a byte-level BPE, each distinct part once.

    The ids of parts stay known while a worker lives, up to ``_KEPT_PARTS``.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # for parts; texts that name one go through ``whole``
        self.whole = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Adds the ids of parts that follow a space.

        Letters alone are one pre-token, and ASCII punctuation after them is
        another, so the two are encoded apart: words then meet again whatever
        stands behind them.  Anything else goes through the whole tokenizer.
        """
        model, letters, known, other = self.tokenizer.model, self.letters, self.known, []
        for part in parts:
            stem = part.rstrip(PUNCTUATION)
            if not stem.isalpha():
                other.append(part)
                continue
            if (ids := known.get(stem)) is None:
                tokens = model.tokenize((" " + stem).encode().decode("latin-1").translate(letters))
                ids = known[stem] = array("I", [t.id for t in tokens]).tobytes()
            if len(stem) < len(part):
                tail = part[len(stem):]
                if tail not in self.tails:
                    self.tails[tail] = self._ids([tail])[0]
                known[part] = ids + self.tails[tail]
        known.update(zip(other, self._ids([" " + part for part in other])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; nothing for NULL and ''."""
        split = [_parts(t or "") for t in texts]
        first = self._ids([parts[0] for parts in split])
        if len(self.known) > _KEPT_PARTS:
            self.known.clear()
            self.tails.clear()
        known = self.known
        new = set().union(*(parts[1:] for parts in split)).difference(known)
        self._learn(list(new))
        out = [head + b"".join([known[p] for p in parts[1:]]) for head, parts in zip(first, split)]
        for i, text in enumerate(texts):
            if text and any(name in text for name in self.special):
                out[i] = array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        for part in new:
            if len(part) > _KEPT_CHARS:
                known.pop(part, None)
                known.pop(part.rstrip(PUNCTUATION), None)
        return out


_encoders: dict[int, PartEncoder] = {}


def _encoder(definition: str) -> PartEncoder:
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = PartEncoder(definition)
    return _encoders[key]


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encodes every text, appends ``end_id`` and writes the ids as shards in ascending order of document id.

    ``tokenizer_file`` (a byte-level BPE of the tokenizers library) is read
    once and sent to the tasks.  NULL texts are empty: only the end id.  A row
    without an id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        encoder, part, number = _encoder(sent.value), TaskContext.get().partitionId(), iter(range(1 << 31))
        end = array("I", [end_id]).tobytes()
        planes = int(max(encoder.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length()

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [e + end for e in encoder.encode(batch.column(1).to_pylist())]
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), np.uint32), planes)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([next(number)], pa.int32()), pa.array([matrix.length], pa.int64()),
                pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([[len(i) // 4 for i in ids]], pa.list_(pa.int64())),
                pa.array([matrix.to_bytes()], pa.binary()),
            ], names=["part", "number", "n_tokens", "ids", "lengths", "tokens"])
        return encode

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).orderBy("id")
    map_batches(rows, make, "part int, number int, n_tokens long, ids array<long>, lengths array<long>, tokens binary").write.option(
        "compression", "uncompressed").parquet(path)


def read_token_spans(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every stored document, read from its shard.

    ``start`` is the number of ids of all documents before it.
    """
    def make():
        def read(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts = []
            for part, number, ids, lengths, tokens in zip(*batch.columns):
                raw = memoryview(WaveletMatrix.from_bytes(tokens.as_py()).decode().tobytes())
                n = np.array(lengths.as_py(), dtype=np.int64)
                ends = np.cumsum(n)
                parts.append(pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n), part.as_py(), np.int32)), pa.array(np.full(len(n), number.as_py(), np.int32)),
                    ids.values, pa.array(ends - n), pa.array(n),
                    pa.array([zlib.crc32(raw[4 * (e - k):4 * e]) for e, k in zip(ends.tolist(), n.tolist())], pa.int64()),
                ], names=["part", "number", "id", "at", "n_tokens", "ids_crc32"]))
            return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        return read

    shards = spark.read.parquet(path)
    found = map_batches(shards.select("part", "number", "ids", "lengths", "tokens"), make,
                        "part int, number int, id long, at long, n_tokens long, ids_crc32 long")
    # Running totals: over the parts (one row each), then over the shards inside each part.
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = shards.select("part", "number", F.col("n_tokens").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("earlier"))
    offsets = sizes.withColumn("inside", before(Window.partitionBy("part").orderBy("number"))).join(parts, "part").select(
        "part", "number", (F.col("inside") + F.col("earlier")).alias("offset"))
    return found.join(offsets, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
