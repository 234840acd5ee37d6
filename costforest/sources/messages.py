"""Message topics: publishing, and reading as a stream.

In production the topic is Kafka: ``kafka_stream`` subscribes with the
built-in source and ``publish`` writes with the built-in sink; both need
the Kafka connector on the classpath (``--packages``).  Offline, a topic is
a folder of Parquet files with the Kafka source's columns (``key, value,
topic, partition, offset, timestamp, timestampType``), read with the file
stream source.  A message table is such a topic already; where the order of
delivery matters, ``portions_in_order`` lets it arrive by offset.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (requires the Kafka connector).

    A first start takes new messages only, unless ``starting_offsets`` says
    otherwise; a restart goes on from its checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def folder_stream(spark: SparkSession, folder: str, schema: str = MESSAGE_SCHEMA,
                  **limits: int | str) -> DataFrame:
    """Read message Parquet files as a stream, oldest file first.

    ``folder`` may be a pattern.  ``limits`` are options of the file source that
    bound a micro-batch, such as ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``;
    without one, a micro-batch takes all new files.
    """
    return spark.readStream.schema(schema).options(**limits).parquet(folder)


def portions_in_order(messages: DataFrame, folder: str, portions: int = 4) -> Iterator[None]:
    """Let a message table arrive in a topic folder, a range of offsets at a time.

    Yields after each portion, so that the caller can take it up before the
    next one comes: no message then precedes one already delivered from its
    partition.  Each portion is one parallel write.
    """
    shares = [i / portions for i in range(1, portions)]
    cuts = messages.agg(F.percentile_approx("offset", shares).alias("cuts")).first()["cuts"]
    edges = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(edges, edges[1:]):
        part = messages if low is None else messages.filter(F.col("offset") > low)
        if high is not None:
            part = part.filter((F.col("offset") <= high) | F.col("offset").isNull())
        part.write.mode("append").parquet(folder)
        yield


def publish(df: DataFrame, target: str, fmt: str = "parquet", topic: str | None = None,
            options: dict | None = None) -> int:
    """Write one message per row of ``df`` (``key`` and ``value``); return the count.

    The count is observed on the write itself (no second pass) and is
    returned only after the write has succeeded.  ``fmt="kafka"`` writes to
    a broker named in ``options``; otherwise ``target`` is a topic folder
    whose rows get the publish time as ``timestamp``.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in df.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    if fmt != "kafka":
        cols.append(F.current_timestamp().alias("timestamp"))
    obs = Observation("published")
    observed = df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "kafka":
        writer = observed.write.format("kafka").options(**(options or {}))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
    else:
        observed.write.mode("append").format(fmt).save(target)
    return int(obs.get["rows"])
