"""Streaming jobs: results equal batch computation, also across stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from ridelake import tables
from ridelake.streaming import jobs, rides
from ridelake.streaming.codecs import decode_ride_json, delimited_fault, encode_delimited
from ridelake.streaming.topics import FolderTopics

AVAILABLE_NOW = {"availableNow": True}


def _split_messages(spark, tables_dir, folder, parts):
    """Write the message table as ``parts`` files, in offset order, into ``folder``."""
    msgs = tables.read_table(spark, tables_dir, tables.MESSAGES)
    ordered = msgs.withColumn("__b", F.ntile(parts).over(
        Window.orderBy("topic", "partition", "offset")))
    paths = []
    for b in range(1, parts + 1):
        path = f"{folder}/part{b:02d}"
        ordered.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, upto, source):
    """Expose the first ``upto`` message files in the stream's source folder."""
    import os
    import shutil

    local = source[len("file:"):] if source.startswith("file:") else source
    os.makedirs(local, exist_ok=True)
    for p in paths[:upto]:
        src = p[len("file:"):] if p.startswith("file:") else p
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                target = os.path.join(local, f"{os.path.basename(src)}-{f}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(src, f), target)


def test_merge_republish_survives_restart(spark, small_dir, scratch):
    paths = _split_messages(spark, small_dir, f"{scratch}/split", 4)
    source = f"{scratch}/source"
    topics = FolderTopics(root=f"{scratch}/topics", source=source)
    ckpt = f"{scratch}/ckpt"
    for upto in (1, 3, 4, 4):
        _stage(spark, paths, upto, source)
        jobs.start_merge_republish(spark, topics, ckpt, trigger=AVAILABLE_NOW,
                                   max_per_trigger=1).awaitTermination()
    got = topics.read_published(spark, jobs.MERGED_TOPIC).select(
        F.col("key").cast("string"), F.col("value").cast("string"))
    expected = encode_delimited(rides.decode_delimited_rides(spark, small_dir)).select("key", "value")
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_running_count_and_top_survive_restart(spark, small_dir, scratch):
    paths = _split_messages(spark, small_dir, f"{scratch}/split", 3)
    source = f"{scratch}/source"
    topics = FolderTopics(root=f"{scratch}/topics", source=source)
    for upto in (1, 2, 3):
        _stage(spark, paths, upto, source)
        jobs.start_running_count(spark, topics, f"{scratch}/ckpt-count",
                                 jobs.overwrite_folder(f"{scratch}/count"),
                                 trigger=AVAILABLE_NOW).awaitTermination()
        jobs.start_top_pickup(spark, topics, f"{scratch}/ckpt-top",
                              jobs.overwrite_folder(f"{scratch}/top"),
                              trigger=AVAILABLE_NOW).awaitTermination()
    assert_same(spark.read.parquet(f"{scratch}/count"), small_dir, rides.STREAM_RUNNING_COUNT_SQL)
    assert_same(spark.read.parquet(f"{scratch}/top"), small_dir, rides.STREAM_TOP_PICKUP_SQL)


def test_sliding_count_counts_late_rows_without_watermark(spark, small_dir, scratch):
    paths = _split_messages(spark, small_dir, f"{scratch}/split", 3)
    source = f"{scratch}/source"
    topics = FolderTopics(root=f"{scratch}/topics", source=source)
    for upto in (2, 3):
        _stage(spark, paths, upto, source)
        jobs.start_sliding_count(spark, topics, f"{scratch}/ckpt",
                                 jobs.overwrite_folder(f"{scratch}/out"),
                                 trigger=AVAILABLE_NOW).awaitTermination()
    assert_same(spark.read.parquet(f"{scratch}/out"), small_dir, rides.STREAM_SLIDING_COUNT_SQL)


def test_window_edges(spark):
    import datetime as dt

    # Made-up rides: one exactly on a window boundary, one without a time.
    t = dt.datetime(2019, 1, 1, 1, 0, 0)
    df = spark.createDataFrame([(t, 7), (None, 7)], "tpep_pickup_datetime timestamp_ntz, PUlocationID int")
    out = jobs.sliding_counts(df).collect()
    starts = sorted(r.window_start for r in out)
    assert len(out) == 6
    assert starts[0] == dt.datetime(2019, 1, 1, 0, 10) and starts[-1] == t


def test_windowed_publish_only_closed_windows(spark, small_dir, scratch):
    topics = FolderTopics(root=f"{scratch}/topics",
                          source=f"{small_dir}/ride_message[s].parquet")
    jobs.start_windowed_publish(spark, topics, f"{scratch}/ckpt",
                                trigger=AVAILABLE_NOW).awaitTermination()
    published = topics.read_published(spark, jobs.WINDOWED_TOPIC).select(
        F.col("value").cast("string").alias("v"))
    parts = published.select(F.split("v", ", ").alias("p"))
    counts = parts.select(F.col("p")[0].alias("start"), F.col("p")[2].alias("loc"),
                          F.col("p")[3].cast("long").alias("n"))
    assert counts.count() > 0
    assert counts.where("n < 1").count() == 0
    assert counts.groupBy("start", "loc").count().where("count > 1").count() == 0


def test_decode_json_stream_survives_restart(spark, small_dir, scratch):
    paths = _split_messages(spark, small_dir, f"{scratch}/split", 3)
    source = f"{scratch}/source"
    topics = FolderTopics(root=f"{scratch}/topics", source=source)
    for upto in (1, 3, 3):
        _stage(spark, paths, upto, source)
        jobs.start_decode_json(spark, topics, f"{scratch}/out", f"{scratch}/ckpt",
                               trigger=AVAILABLE_NOW).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    msgs = tables.read_table(spark, small_dir, tables.MESSAGES).where("topic = 'rides_json'")
    assert rows_of(got.collect()) == rows_of(decode_ride_json(msgs).collect())


def test_named_table_sql(spark, small_dir):
    out = rides.stream_memory_sql(spark, small_dir,
                                  "SELECT count(*) AS n FROM {table}", "rides_named_test")
    expected = rides.decode_delimited_rides(spark, small_dir).count()
    assert out.first().n == expected


def test_publish_rides_keys_and_count(spark, small_dir):
    out = rides.publish_rides(spark, small_dir)
    green = tables.read_table(spark, small_dir, tables.GREEN).where(
        F.col("source_file") == rides.DEFAULT_PUBLISH_FILE)
    assert out.count() == green.count()
    decoded = decode_ride_json(out.withColumn("value", F.col("value").cast("binary")))
    assert decoded.where(F.col("tpep_pickup_datetime").isNull()).count() == 0
    pairs = out.select("key", F.from_json("value", "pu_location_id int").alias("j"))
    mismatched = pairs.where(~F.col("key").eqNullSafe(F.col("j.pu_location_id").cast("string")))
    assert mismatched.count() == 0


def _ride_batch(spark, folder, rides, offset0):
    """Write made-up delimited ride messages (time, zone) as one message file."""
    rows = [(str(z).encode(), f"1, {t}, {t}, 1, 1.0, 1, {z}, 5.0".encode(), "rides_green", 0,
             offset0 + i) for i, (t, z) in enumerate(rides)]
    (spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
     .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
     .coalesce(1).write.mode("append").parquet(folder))


def test_late_rides_with_and_without_watermark(spark, scratch):
    source = f"{scratch}/source"
    topics = FolderTopics(root=f"{scratch}/topics", source=source)
    first = [("2019-01-01 10:00:00", 7), ("2019-01-01 10:40:00", 7), ("2019-01-01 11:30:00", 8)]
    late = [("2019-01-01 10:02:00", 7), ("2019-01-01 11:25:00", 8)]

    def run_both():
        jobs.start_sliding_count(spark, topics, f"{scratch}/ckpt-plain",
                                 jobs.overwrite_folder(f"{scratch}/plain"), size="10 minutes",
                                 slide="10 minutes", trigger=AVAILABLE_NOW).awaitTermination()
        jobs.start_windowed_publish(spark, topics, f"{scratch}/ckpt-wm", size="10 minutes",
                                    slide="10 minutes", watermark="10 minutes",
                                    trigger=AVAILABLE_NOW).awaitTermination()

    _ride_batch(spark, source, first, 0)
    run_both()
    _ride_batch(spark, source, late, 100)
    run_both()
    plain = {(str(r.window_start), r.PUlocationID): r["count"]
             for r in spark.read.parquet(f"{scratch}/plain").collect()}
    # Without a watermark the late 10:02 ride still counts in its window.
    assert plain[("2019-01-01 10:00:00", 7)] == 2
    assert plain[("2019-01-01 11:20:00", 8)] == 1
    published = [r.value for r in topics.read_published(spark, jobs.WINDOWED_TOPIC)
                 .select(F.col("value").cast("string").alias("value")).collect()]
    windows = {tuple(v.split(", ")[:3]): int(v.split(", ")[3]) for v in published}
    # With the watermark (11:30 - 10 min = 11:20) the 10:00 window closed before
    # the late ride came: it was published once, with the on-time ride only.
    assert windows[("2019-01-01 10:00:00", "2019-01-01 10:10:00", "7")] == 1
    assert windows[("2019-01-01 10:40:00", "2019-01-01 10:50:00", "7")] == 1
    # The 11:20 and 11:30 windows are still open, so nothing is published for them yet.
    assert not any(k[0] >= "2019-01-01 11:20:00" for k in windows)


def test_publish_rides_matches_sql(spark, odd_dir):
    assert_same(rides.publish_rides(spark, odd_dir), odd_dir, rides.PUBLISH_RIDES_SQL)


def test_windowed_publish_matches_sql(spark, odd_dir):
    assert_same(rides.stream_windowed_publish(spark, odd_dir), odd_dir,
                rides.STREAM_WINDOWED_PUBLISH_SQL)


def test_named_table_default_template_matches_sql(spark, odd_dir):
    assert_same(rides.stream_memory_sql(spark, odd_dir), odd_dir, rides.STREAM_MEMORY_SQL_SQL)


def test_sliding_count_prints_to_console(spark, small_dir, scratch, capfd):
    topics = FolderTopics(root=f"{scratch}/topics", source=f"{small_dir}/ride_message[s].parquet")
    query = jobs.start_sliding_count(spark, topics, f"{scratch}/ckpt", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    assert query.lastProgress is not None
    assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming.ConsoleTable")


def test_stream_source_captures_every_message(spark, odd_dir):
    assert_same(rides.stream_source(spark, odd_dir), odd_dir, rides.STREAM_SOURCE_SQL)


def test_kafka_transport_asks_for_the_kafka_source(spark):
    from ridelake.streaming.topics import KafkaTopics

    topics = KafkaTopics("localhost:9092", {"kafka.security.protocol": "PLAINTEXT"})
    try:
        df = topics.read_stream(spark, jobs.RIDE_TOPICS, max_per_trigger=1000)
    except Exception as error:
        # Without the connector jar on the classpath Spark cannot find the source.
        assert "kafka" in str(error).lower()
    else:
        assert df.isStreaming


def test_folder_topics_publish_and_stream_several_topics(spark, scratch):
    topics = FolderTopics(root=f"{scratch}/topics")
    # Made-up messages on two topics.
    a = spark.createDataFrame([("1", "1, 2019-01-01 00:10:00")], "key string, value string")
    b = spark.createDataFrame([("2", "2, 2019-01-01 00:20:00"), ("3", "x")], "key string, value string")
    topics.publish(a, "rides_green")
    topics.publish(b, "rides_fhv")
    assert topics.read(spark, ["rides_green", "rides_fhv"]).count() == 3
    folder = f"{scratch}/captured"
    jobs.start_capture(spark, topics, ["rides_green", "rides_fhv"], folder, f"{scratch}/ckpt",
                       trigger=AVAILABLE_NOW).awaitTermination()
    got = sorted(r.key.decode() for r in spark.read.parquet(folder).select("key").collect())
    assert got == ["1", "2", "3"]


@pytest.mark.parametrize("stops", [(4,), (1, 2, 4, 4)])
def test_clean_rides_are_the_same_for_any_batches_and_restarts(spark, small_dir, scratch, stops):
    """Redeliveries that arrive in later batches, or after a restart, are dropped too."""
    paths = _split_messages(spark, small_dir, f"{scratch}/split", 4)
    topics = FolderTopics(root=scratch, source=f"{scratch}/source")
    lookup = tables.read_table(spark, small_dir, tables.ZONES)
    for upto in stops:
        _stage(spark, paths, upto, topics.source)
        for query in jobs.start_clean_rides(spark, topics, lookup, f"{scratch}/out", f"{scratch}/ckpt",
                                            trigger=AVAILABLE_NOW, max_per_trigger=1 if len(stops) > 1 else None):
            query.awaitTermination()
    found = spark.read.parquet(f"{scratch}/out/rides")
    assert_same(found, small_dir, rides.STREAM_CLEAN_RIDES_SQL)
    messages = topics.read(spark, jobs.RIDE_TOPICS)
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    sound = messages.join(quarantine, ["topic", "partition", "offset"], "left_anti")
    assert 0 < quarantine.count() == messages.count() - sound.count()
    assert sound.select("topic", "key", "value").distinct().count() == found.count()


def test_reasons_of_malformed_messages(spark):
    """The messages are made up: sound ones, and each kind of fault."""
    sound = "1, 2019-01-01 10:00:00, 2019-01-01 10:10:00, 2, 1.5, 1, 161, 9.8"
    cases = {sound: None, ", , , , , , , ": None, sound + ", ": "9 fields instead of 8", "1, 2": "2 fields instead of 8",
             "": "1 fields instead of 8", None: "no value", sound.replace("161", "x"): "unreadable: PUlocationID",
             sound.replace("10:10:00", "10:1").replace(" 2,", "  ,"): "unreadable: tpep_dropoff_datetime, passenger_count"}
    frame = spark.createDataFrame([(value and value.encode(),) if value != "" else (b"",) for value in cases], "value binary")
    assert [row[0] for row in frame.select(delimited_fault()).collect()] == list(cases.values())
