"""Leave out producer retries, remembering each partition's last message between micro-batches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costforest.operators.sequence import previous_row
from costforest.streaming.sinks import BatchFolders

KEPT = "kept"
LAST = "last_messages"
PARTITION = ["topic", "partition"]


class RetryFilter:
    """The ``foreachBatch`` callback that writes the messages of a batch that are not retries.

    A retry has the payload of the message before it in its partition and comes
    0 to ``window_ms`` milliseconds later.  Messages must arrive in the order of
    their offsets.  A batch ends by writing the last message of every partition
    seen so far, one row each, under its batch id; the next batch starts from
    there.  A repeated batch therefore finds the state that it first began with.
    """

    def __init__(self, out_root: str, window_ms: int):
        self.out = BatchFolders(out_root)
        self.window_ms = window_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*PARTITION, "offset", "timestamp", F.sha2("value", 256).alias("digest"), F.lit(True).alias("is_new"))
        if batch_id > 0:
            last = batch.sparkSession.read.parquet(f"{self.out.path(LAST)}/batch_id={batch_id - 1}")
            arrived = arrived.unionByName(last.withColumn("is_new", F.lit(False)))
        arrived = arrived.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pairs = previous_row(arrived, PARTITION, "offset", ["timestamp", "digest"])
            gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
            retry = (F.col("digest") == F.col("prev_digest")) & gap.between(0, self.window_ms * 1000)
            kept = pairs.filter(F.col("is_new") & ~F.coalesce(retry, F.lit(False)))
            self.out.write(KEPT, kept.select(*PARTITION, "offset", "timestamp"), batch_id)
            newest = arrived.groupBy(*PARTITION).agg(F.max_by(F.struct("offset", "timestamp", "digest"), "offset").alias("m"))
            self.out.write(LAST, newest.select(*PARTITION, "m.*"), batch_id)
        finally:
            arrived.unpersist()
