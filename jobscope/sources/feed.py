"""The live topic: a Kafka subscription, or a folder of record files with the same shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.schemas import FEED_SCHEMA
from jobscope.sources.fs import is_file

_GLOB_CHARS = set("*?[]{}")
FILE_TOPIC = "postings"
FILE_PARTITIONS = 8


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob matching only it."""
    if any(ch in _GLOB_CHARS for ch in path) or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                     "topic", "partition", "offset", "timestamp")


def read_feed(spark: SparkSession, source: str, fmt: str = "parquet", starting_offsets: str = "earliest",
              max_files_per_trigger: int | None = None, options: dict | None = None,
              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame of (key, value, topic, partition, offset, timestamp).

    With ``fmt='kafka'``, ``source`` is the topic and ``options`` carry the
    ``kafka.bootstrap.servers`` setting; ``max_offsets_per_trigger`` bounds a
    micro-batch, which bounds the keys one refresh of the live views touches.
    Otherwise ``source`` is a folder, glob or file of records in the table
    shape, read with the fixed feed schema, ``max_files_per_trigger`` files at a time.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", starting_offsets).option("failOnDataLoss", "true"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _kafka_records(reader.options(**(options or {})).load())
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, source)).select(*FEED_SCHEMA.fieldNames())


def replay_feed_table(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """The whole feed from its earliest offsets as a batch table of records."""
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                  .options(**(options or {})))
        return _kafka_records(reader.load())
    return spark.read.schema(FEED_SCHEMA).format(fmt).options(**(options or {})).load(source)


def write_feed(messages: DataFrame, sink: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send (key, value) messages to a Kafka topic, or write them as feed records to a new folder.

    The files get what a broker would add: the topic, a partition chosen by
    the key, an offset unique within it and the time of writing.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").option("topic", sink)
         .options(**(options or {})).save())
    else:
        records = messages.select("key", "value", F.lit(FILE_TOPIC).alias("topic"),
                                  F.pmod(F.xxhash64("key"), F.lit(FILE_PARTITIONS)).cast("int").alias("partition"),
                                  F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
        records.write.mode("errorifexists").format(fmt).save(sink)
