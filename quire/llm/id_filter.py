"""Picking the rows of a large table whose ids are in another one, without shuffling the large one.

The ids set bits in a filter of fixed size, which is sent to all tasks.  Rows
that pass are all rows looked for and a few more, so an exact join can follow
on far fewer rows.  The filter doesn't grow with the data; very many ids only
let more other rows pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # 2**25 bits are 4 MB


def likely_in(rows: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """All rows of ``rows`` whose ``id_col`` occurs in ``ids``, and few others; NULL ids may pass or not."""
    slot = F.shiftrightunsigned(F.xxhash64(id_col), 64 - BITS)
    parts = ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()  # 1,024 rows of 4 KB at most
    bits = np.zeros((1 << BITS - 15, 4096), dtype=np.uint8)
    for part, part_bits in parts:
        bits[part - 1] = np.frombuffer(part_bits, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))

    return rows.withColumn("filter_slot", slot).mapInArrow(run, rows.schema)
