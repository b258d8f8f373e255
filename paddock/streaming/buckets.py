"""A table kept in buckets, of which every batch of a stream rewrites only those it touches.

Batch N writes the whole new contents of its buckets to ``batch_id=N/bucket=K`` and then a
list of all buckets with the batch that wrote each one last. That list is one small file, so
it appears at once or not at all: a reader always sees the state after some batch, and a batch
that is run again after a crash starts from the state before it and ends with the same table.
The work of a batch depends on the buckets it touches, not on the batches before it. Contents
that were replaced stay on disk for running readers and are the table owner's to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.warehouse import table_exists


class BucketTable:
    """Rows of ``schema`` under ``path``, in buckets numbered by an expression of their columns."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, bucket: Column):
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket.cast("long")

    def _written_by(self, before: int | None) -> dict[int, int]:
        """The batch that wrote each bucket last, after all batches or those below ``before``."""
        lists = f"{self.path}/lists"
        if not table_exists(self.spark, lists):
            return {}
        known = self.spark.read.schema("bucket long, written_by long, batch_id long").parquet(lists)
        if before is not None:
            known = known.filter(F.col("batch_id") < before)
        newest = known.agg(F.max("batch_id")).first()[0]
        return {r.bucket: r.written_by for r in known.filter(F.col("batch_id") == newest).collect()} if newest is not None else {}

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that these rows belong to."""
        return [r.b for r in rows.select(self.bucket.alias("b")).distinct().collect()]

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of some buckets or all, after all batches or those below ``before``."""
        written = self._written_by(before)
        chosen = written if buckets is None else {b: written[b] for b in buckets if b in written}
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/batch_id={n}/bucket={b}" for b, n in chosen.items()])

    def replace(self, batch_id: int, buckets: list[int], rows: DataFrame) -> None:
        """Make ``rows`` the whole contents of these buckets; a bucket without rows is dropped."""
        target = f"{self.path}/batch_id={batch_id}"
        rows.withColumn("bucket", self.bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        filled = [r.bucket for r in self.spark.read.schema("bucket long").parquet(target).distinct().collect()]
        state = {b: n for b, n in self._written_by(batch_id).items() if b not in buckets} | dict.fromkeys(filled, batch_id)
        listed = self.spark.createDataFrame(list(state.items()), "bucket long, written_by long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/batch_id={batch_id}")
