"""How late rides arrive, to choose a stream's watermark delay.

A watermark follows the latest pickup seen so far.  A ride that lies further behind it
than the delay is lost, so the share of rides with a larger lateness is what a delay costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions.timestamps import instant_as_wall_time, wall_epoch_micros
from ridelake.session import written
from ridelake.streaming.codecs import MESSAGE_ID, decode_delimited, decode_ride_json
from ridelake.streaming.jobs import EVENT_TIME, JSON_TOPIC, RIDE_TOPICS
from ridelake.streaming.rides import DECODE_DELIMITED_RIDES_SQL, DECODE_RIDE_JSON_SQL

# Messages of one partition that one task puts in order.
BLOCK_OFFSETS = 1_000_000


def pickups(messages: DataFrame) -> DataFrame:
    """Topic, partition, offset and pickup (microseconds) of every message that could have been sent.

    Messages without a readable pickup, or with one later than their own arrival, are left out.
    """
    if dict(messages.dtypes)["timestamp"] == "timestamp":
        messages = messages.withColumn("timestamp", instant_as_wall_time("timestamp"))
    keep = [*MESSAGE_ID, "timestamp"]
    kept = [*keep, EVENT_TIME]
    rides = (decode_delimited(messages.where(F.col("topic").isin(RIDE_TOPICS)), keep=keep).select(*kept)
             .unionByName(decode_ride_json(messages.where(F.col("topic") == JSON_TOPIC), keep=keep).select(*kept)))
    return (rides.where(F.col(EVENT_TIME) <= F.col("timestamp"))
            .select(*MESSAGE_ID, wall_epoch_micros(EVENT_TIME).alias("pickup")))


def lateness(rides: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Add ``late``: microseconds that a ride lies behind the latest pickup at smaller offsets.

    Each partition is cut into blocks of offsets.  The latest pickup of all earlier blocks
    comes from one row per block, so tasks only put single blocks in order, however long
    the partition is.
    """
    log = ["topic", "partition"]
    rides = rides.withColumn("block", F.floor(F.col("offset") / block_offsets))
    earlier_blocks = Window.partitionBy(*log).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rides.groupBy(*log, "block").agg(F.max("pickup").alias("latest"))
              .withColumn("latest_before", F.max("latest").over(earlier_blocks)).drop("latest"))
    in_block = Window.partitionBy(*log, "block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("pickup").over(in_block), "latest_before")
    return (rides.join(blocks, [*log, "block"]).withColumn("latest", latest)
            .withColumn("late", F.greatest(F.coalesce(F.col("latest") - F.col("pickup"), F.lit(0)), F.lit(0)))
            .drop("block", "latest", "latest_before"))


def lateness_report(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Rides per topic and whole minutes of lateness, and the share that is later still."""
    late = lateness(written(pickups(messages), "pickups"), block_offsets)
    counts = (late.groupBy("topic", F.expr("late div 60000000").alias("minutes_late"))
              .agg(F.count(F.lit(1)).alias("rides")))
    topic = Window.partitionBy("topic")
    later = topic.orderBy(F.col("minutes_late").desc()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("rides").over(later), F.lit(0)) / F.sum("rides").over(topic)
    return counts.withColumn("later_share", share)


def ride_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides of each topic arrive how many minutes behind the latest pickup."""
    return lateness_report(tables.read_table(spark, tables_dir, tables.MESSAGES))


RIDE_LATENESS_SQL = f"""
WITH rides AS (
  SELECT r.topic, r.partition, r."offset", r.tpep_pickup_datetime AS pickup
  FROM (SELECT topic, partition, "offset", tpep_pickup_datetime FROM ({DECODE_DELIMITED_RIDES_SQL})
        UNION ALL SELECT topic, partition, "offset", tpep_pickup_datetime FROM ({DECODE_RIDE_JSON_SQL})) r
  JOIN ride_messages m ON (r.topic, r.partition, r."offset") = (m.topic, m.partition, m."offset")
  WHERE r.tpep_pickup_datetime <= m.timestamp),
late AS (
  SELECT topic, greatest(0, coalesce(epoch_us(max(pickup) OVER (PARTITION BY topic, partition ORDER BY "offset"
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(pickup), 0)) // 60000000 AS minutes_late
  FROM rides)
SELECT topic, minutes_late, count(*) AS rides,
  coalesce(sum(count(*)) OVER (PARTITION BY topic ORDER BY minutes_late DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    / sum(count(*)) OVER (PARTITION BY topic) AS later_share
FROM late GROUP BY topic, minutes_late"""
