"""History of a stream, stored so that a batch reads only what belongs to the keys it touches.

Each batch writes one segment, ``segment=FIRST-LAST``, with its rows in folders by hash of their key.
Whenever 8 segments of one size follow each other, they are merged into one that replaces them, so
that a stream of n batches is read from a few segments only. Nothing is deleted: a segment counts once
Spark has finished it, and a merged one hides those it covers, whatever happens in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.sources import list_names

BUCKETS = 64
MERGED = 8


class KeyedHistory:
    """Rows of all batches below ``path``, found by the hash of the column ``key``.

    ``merge`` cleans the rows of several batches when their segments are merged, for example by
    dropping repeats; readers must get the same result with and without it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.merge, self.buckets = spark, path.rstrip("/"), key, merge, buckets
        self.schema = StructType(schema.fields).add("batch_id", "long")

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of some rows."""
        return sorted(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch; a repeated batch replaces its own segment only."""
        self._write(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, batch_id)

    def read(self, buckets: list[int] | None = None, upto: int | None = None) -> DataFrame:
        """All rows in the given buckets (default: all) of the batches up to ``upto``; other files are not opened."""
        wanted = None if buckets is None else {f"bucket={b}" for b in buckets}
        paths = [f"{segment}/{name}" for segment in self._segments(upto) for name in list_names(self.spark, segment)
                 if name.startswith("bucket=") and (wanted is None or name in wanted)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def compact(self, batch_id: int) -> None:
        """Merge the last segments if the batch completes 8, 64, 512... of them."""
        span = 1
        while (batch_id + 1) % (span * MERGED) == 0:
            span *= MERGED
        if span > 1:
            first = batch_id + 1 - span
            rows = self.read(upto=batch_id).where(F.col("batch_id") >= first)
            self._write(self.merge(rows), first, batch_id)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        # rebalance: one file per bucket where little came, several where a key is large
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").sortWithinPartitions("bucket", self.key)
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/segment={first}-{last}"))

    def _segments(self, upto: int | None) -> list[str]:
        """The finished segments that no larger one covers, up to a batch."""
        spans = [tuple(map(int, name[8:].split("-"))) for name in list_names(self.spark, self.path) if name.startswith("segment=")]
        chosen, done = [], -1
        for first, last in sorted((s for s in spans if upto is None or s[1] <= upto), key=lambda s: (s[0], -s[1])):
            segment = f"{self.path}/segment={first}-{last}"
            if last > done and "_SUCCESS" in list_names(self.spark, segment):
                chosen.append(segment)
                done = last
        return chosen
