"""Topic transports: where ride messages are read from and published to.

A message has the record layout of a Kafka topic: ``key`` and ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  Two transports share one interface:

* :class:`KafkaTopics` uses Spark's Kafka source and sink (the connector jar
  must be on the classpath);
* :class:`FolderTopics` keeps each topic as a folder of Parquet files with
  the same columns; streams read it with the file source and write it with
  the file sink, both exactly-once with a checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")


def _as_message(df: DataFrame, topic: str) -> DataFrame:
    return df.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


@dataclass
class KafkaTopics:
    """Topics on a Kafka cluster."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def _opts(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read_stream(self, spark: SparkSession, topics: list[str],
                    max_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._opts())
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return (reader.option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest").load())

    def read(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return (spark.read.format("kafka").options(**self._opts())
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest").load())

    def publish(self, df: DataFrame, topic: str) -> None:
        (_as_message(df, topic).drop("topic").write.format("kafka").options(**self._opts())
         .option("topic", topic).save())

    def stream_writer(self, df: DataFrame, topic: str) -> DataStreamWriter:
        return (_as_message(df, topic).drop("topic").writeStream.format("kafka")
                .options(**self._opts()).option("topic", topic))


@dataclass
class FolderTopics:
    """Topics kept as Parquet folders.

    ``source`` is a path or glob holding existing messages (any topics, told
    apart by the ``topic`` column); ``root`` holds one folder per topic that
    this transport publishes to, and is read as well.
    """

    root: str
    source: str | None = None

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"

    def read_stream(self, spark: SparkSession, topics: list[str],
                    max_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(self._read_path(topics)).where(F.col("topic").isin(topics))

    def _read_path(self, topics: list[str]) -> str:
        """The source glob, or a glob over the requested topics' folders."""
        if self.source:
            return self.source
        if len(topics) == 1:
            return self.topic_path(topics[0])
        return f"{self.root.rstrip('/')}/{{{','.join(topics)}}}"

    def read(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return (spark.read.schema(MESSAGE_SCHEMA).parquet(self._read_path(topics))
                .where(F.col("topic").isin(topics)))

    def read_published(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.topic_path(topic))

    def publish(self, df: DataFrame, topic: str) -> None:
        """Append messages to a topic folder (a batch publish)."""
        (_as_message(df, topic)
         .withColumn("timestamp", F.current_timestamp())
         .write.mode("append").parquet(self.topic_path(topic)))

    def stream_writer(self, df: DataFrame, topic: str) -> DataStreamWriter:
        return (_as_message(df, topic).withColumn("timestamp", F.current_timestamp())
                .writeStream.format("parquet").option("path", self.topic_path(topic)))


def file_glob(path: str) -> str:
    """A glob that matches exactly one file.

    The streaming file source lists a directory or a glob; wrapping the last
    character of the name in a character class turns a single file into a
    glob that matches only itself.
    """
    return f"{path[:-1]}[{path[-1]}]"
