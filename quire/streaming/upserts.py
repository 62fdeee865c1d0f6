"""An append-only upsert log written from ``foreachBatch``.

Batch ``b`` writes its rows to ``<path>/batch_id=<b>`` in overwrite mode, so
replaying a batch after a failure replaces its own folder and nothing else.
Readers keep, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.storage import path_exists


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The newest row of every key; an empty table before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col("v")[c].alias(c) for c in values])
