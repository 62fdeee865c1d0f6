"""Running Arrow-batch functions on executors, and the learning fold of a document."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import ship_package

# Bytes of text handled at once inside a task; a longer single text is a group of its own.
GROUP_CHARS = 4_000_000


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
                group_chars: int = GROUP_CHARS) -> DataFrame:
    """Applies a function to every Arrow batch of ``df``.

    ``make`` runs once per task and returns the function, so tables that the
    function needs are prepared once.
    """
    ship_package(df.sparkSession)
    release_memory()  # what fitting a model left behind

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            yield from _slices(batch, apply, group_chars)
        del apply
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Gives freed memory back: workers live on between jobs, and would add it to what the next one needs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def _slices(batch: pa.RecordBatch, apply, group_chars: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that no slice holds more than ``group_chars`` bytes of text, unless in one row."""
    texts = next((c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_large_string(c.type)), None)
    if texts is None or batch.num_rows == 0:
        if batch.num_rows:
            yield apply(batch)
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > group_chars:
            yield apply(batch.slice(start, i - start))
            start, total = i, 0
        total += int(size)
    yield apply(batch.slice(start))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: crc32 of its id as text leaves no remainder modulo 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
