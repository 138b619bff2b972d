"""Structured Streaming jobs over the ride topics.

Every job reads its topics from the earliest offset, keeps one checkpoint
folder per query, and restarts from that checkpoint without losing or
repeating messages:

* :func:`start_merge_republish`  decode green and for-hire rides, merge,
  re-encode keyed by pickup zone and append to ``rides_all``;
* :func:`start_running_count`    rides per pickup location since the start;
* :func:`start_top_pickup`       the pickup location with most rides so far;
* :func:`start_sliding_count`    rides per location in sliding event-time
  windows, printed in full every few seconds by default;
* :func:`start_windowed_publish` watermarked window counts published to a
  topic in append mode, so state for closed windows is dropped;
* :class:`NamedStreamTable`      a stream exposed as a named table that SQL
  templates can query;
* :func:`start_decode_json`      JSON rides decoded and appended to a folder;
* :func:`start_capture`          raw messages of any topics appended to a folder;
* :func:`start_clean_rides`      each ride once, with its pickup zone, appended to a
  table, and malformed messages set aside.

Without a watermark (the default for the counts) state grows with the number
of keys and windows; give ``watermark`` to bound it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridelake.functions.timestamps import instant_as_wall_time, wall_time_as_instant
from ridelake.operators.joins import attach_role, bounded_broadcast
from ridelake.streaming.codecs import (
    DELIMITED_FIELDS,
    MESSAGE_ID,
    decode_delimited,
    decode_ride_json,
    delimited_fault,
    encode_delimited,
)
from ridelake.streaming.topics import FolderTopics, KafkaTopics

Transport = FolderTopics | KafkaTopics
BatchSink = Callable[[DataFrame, int], None]

RIDE_TOPICS = ["rides_green", "rides_fhv"]
JSON_TOPIC = "rides_json"
MERGED_TOPIC = "rides_all"
WINDOWED_TOPIC = "pickup_location_windowed"
EVENT_TIME = "tpep_pickup_datetime"


def _start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None,
           name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def decoded_rides(spark: SparkSession, transport: Transport, topics: list[str] = RIDE_TOPICS,
                  **read_options) -> DataFrame:
    """Green and for-hire delimited rides from both topics, decoded and merged."""
    return decode_delimited(transport.read_stream(spark, topics, **read_options))


def overwrite_folder(path: str) -> BatchSink:
    """Batch sink for complete-mode results: each batch replaces the folder.

    Replaying a batch after a restart writes the same full result again, so
    the folder always holds the latest complete state.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_merge_republish(spark: SparkSession, transport: Transport, checkpoint: str,
                          out_topic: str = MERGED_TOPIC, trigger: dict | None = None,
                          **read_options) -> StreamingQuery:
    rides = decoded_rides(spark, transport, **read_options)
    encoded = encode_delimited(rides, "PUlocationID").select("key", "value")
    return _start(transport.stream_writer(encoded, out_topic), checkpoint, trigger)


def running_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy("PUlocationID").count()


def start_running_count(spark: SparkSession, transport: Transport, checkpoint: str,
                        sink: BatchSink, trigger: dict | None = None,
                        **read_options) -> StreamingQuery:
    counts = running_counts(decoded_rides(spark, transport, **read_options))
    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    return _start(writer, checkpoint, trigger)


def start_top_pickup(spark: SparkSession, transport: Transport, checkpoint: str,
                     sink: BatchSink, trigger: dict | None = None,
                     **read_options) -> StreamingQuery:
    """The non-NULL pickup location with most rides, ties to the smallest id.

    The state is the per-location count (one row per location); the ranking
    runs on that small result in each batch.
    """
    counts = running_counts(decoded_rides(spark, transport, **read_options))

    def top_one(batch: DataFrame, epoch_id: int) -> None:
        best = (batch.where(F.col("PUlocationID").isNotNull())
                     .orderBy(F.col("count").desc(), F.col("PUlocationID").asc()).limit(1))
        sink(best, epoch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(top_one)
    return _start(writer, checkpoint, trigger)


def sliding_counts(rides: DataFrame, size: str = "1 hour", slide: str = "10 minutes",
                   watermark: str | None = None) -> DataFrame:
    """Rides per (event-time window, pickup location).

    Windows start at every multiple of ``slide``; a ride falls in each window
    with start <= time < end.  Rides without a time fall in none.  With a
    watermark the event time is handled as a UTC instant, and windows older
    than the watermark are closed and dropped from state.
    """
    if watermark is None:
        grouped = rides.groupBy(F.window(EVENT_TIME, size, slide).alias("w"), "PUlocationID")
        counts = grouped.count()
        return counts.select(F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "PUlocationID", "count")
    timed = (rides.withColumn("__event", wall_time_as_instant(EVENT_TIME))
                  .withWatermark("__event", watermark))
    counts = timed.groupBy(F.window("__event", size, slide).alias("w"), "PUlocationID").count()
    return counts.select(instant_as_wall_time("w.start").alias("window_start"),
                         instant_as_wall_time("w.end").alias("window_end"),
                         "PUlocationID", "count")


def start_sliding_count(spark: SparkSession, transport: Transport, checkpoint: str,
                        sink: BatchSink | None = None, size: str = "1 hour",
                        slide: str = "10 minutes", watermark: str | None = None,
                        trigger: dict | None = None, **read_options) -> StreamingQuery:
    """Sliding window counts in complete mode.

    Without a sink the full result is printed, untruncated, every 5 seconds.
    """
    counts = sliding_counts(decoded_rides(spark, transport, **read_options), size, slide,
                            watermark)
    writer = counts.writeStream.outputMode("complete")
    if sink is None:
        writer = writer.format("console").option("truncate", "false")
        trigger = trigger or {"processingTime": "5 seconds"}
    else:
        writer = writer.foreachBatch(sink)
    return _start(writer, checkpoint, trigger)


def start_windowed_publish(spark: SparkSession, transport: Transport, checkpoint: str,
                           out_topic: str = WINDOWED_TOPIC, size: str = "10 minutes",
                           slide: str = "5 minutes", watermark: str = "10 minutes",
                           trigger: dict | None = None, **read_options) -> StreamingQuery:
    """Watermarked window counts appended to a topic once each window closes.

    The message key is the pickup location; the value holds window start,
    window end, location and count joined by ', '.
    """
    counts = sliding_counts(decoded_rides(spark, transport, **read_options), size, slide,
                            watermark)
    value = F.concat_ws(", ",
                        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
                        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
                        F.coalesce(F.col("PUlocationID").cast("string"), F.lit("")),
                        F.col("count").cast("string"))
    messages = counts.select(F.col("PUlocationID").cast("string").alias("key"),
                             value.alias("value"))
    writer = transport.stream_writer(messages, out_topic).outputMode("append")
    return _start(writer, checkpoint, trigger)


class NamedStreamTable:
    """A stream appended to a Parquet folder and queried by name.

    The rows stay on shared storage instead of the driver's memory.  Each
    query re-registers the name over the folder, so SQL sees every row the
    stream has committed so far (the file sink's log lists only committed
    files).
    """

    def __init__(self, stream: DataFrame, name: str, folder: str, checkpoint: str,
                 trigger: dict | None = None):
        self.spark = stream.sparkSession
        self.name = name
        self.folder = folder
        self.schema = stream.schema
        self.query = _start(stream.writeStream.format("parquet").option("path", folder),
                            checkpoint, trigger)

    def table(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        df.createOrReplaceTempView(self.name)
        return df

    def sql(self, template: str) -> DataFrame:
        """Run a caller's SQL template with ``{table}`` replaced by the table name."""
        self.table()
        return self.spark.sql(template.format(table=self.name))


def start_capture(spark: SparkSession, transport: Transport, topics: list[str], folder: str,
                  checkpoint: str, trigger: dict | None = None, **read_options) -> StreamingQuery:
    """Subscribe to topics from the earliest message and append them, as they
    are, to a Parquet folder (exactly once through the checkpoint)."""
    messages = transport.read_stream(spark, topics, **read_options)
    writer = messages.writeStream.format("parquet").option("path", folder)
    return _start(writer, checkpoint, trigger)


def start_decode_json(spark: SparkSession, transport: Transport, folder: str, checkpoint: str,
                      trigger: dict | None = None, **read_options) -> StreamingQuery:
    rides = decode_ride_json(transport.read_stream(spark, [JSON_TOPIC], **read_options))
    writer = rides.writeStream.format("parquet").option("path", folder)
    return _start(writer, checkpoint, trigger)


def clean_rides(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each ride of sound delimited messages once, with the borough and zone of its pickup.

    Messages that are equal in topic, key and value are deliveries of one ride, however far
    apart they arrive, so a stream keeps every ride's message in its state for good (on disk
    with RocksDB).  A ride whose pickup zone isn't in the lookup stays, without names.
    """
    once = messages.where(delimited_fault().isNull()).dropDuplicates(["topic", "key", "value"])
    rides = decode_delimited(once).select("topic", *[name for name, _ in DELIMITED_FIELDS])
    zones = bounded_broadcast(lookup.select(F.col("LocationID").cast("int").alias("LocationID"), "Borough", "Zone"),
                              name="zone lookup")
    return attach_role(rides, zones, "PUlocationID", "LocationID",
                       {"Borough": "pickup_borough", "Zone": "pickup_zone"}, "left")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that hold no readable ride, as they came, with the reason."""
    return (messages.withColumn("reason", delimited_fault()).where("reason IS NOT NULL")
            .select(*MESSAGE_ID, "key", "value", "timestamp", "reason"))


def start_clean_rides(spark: SparkSession, transport: Transport, lookup: DataFrame, folder: str,
                      checkpoint: str, trigger: dict | None = None, **read_options) -> list[StreamingQuery]:
    """Append clean rides to ``folder``/rides and malformed messages to ``folder``/quarantine.

    Two queries, each with a checkpoint of its own and exactly-once output: a restart goes
    on where each one stopped.  The zone lookup is the one at the start.
    """
    outputs = {"rides": lambda messages: clean_rides(messages, lookup), "quarantine": malformed_messages}
    return [_start(output(transport.read_stream(spark, RIDE_TOPICS, **read_options)).writeStream
                   .format("parquet").option("path", f"{folder}/{name}"), f"{checkpoint}/{name}", trigger)
            for name, output in outputs.items()]
