"""Ride-message jobs over a folder of raw tables.

Batch jobs decode and encode the messages of the ``ride_messages`` table;
streaming jobs read the same table as a topic source (from the earliest
message), run to the end of the available messages, and return what their
sink holds.  Checkpoints and sinks live under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.session import work_dir
from ridelake.streaming import jobs
from ridelake.streaming.codecs import (
    DELIMITED_FIELDS,
    RIDE_FIELDS,
    code_text,
    decode_delimited,
    decode_ride_json as decode_json,
    encode_delimited,
    encode_ride_json,
)
from ridelake.streaming.topics import FolderTopics, file_glob

AVAILABLE_NOW = {"availableNow": True}
DEFAULT_PUBLISH_FILE = "green_tripdata_2019-01.csv.gz"
DEFAULT_SQL_TEMPLATE = ("SELECT PUlocationID, count(*) AS rides, "
                        "min(tpep_pickup_datetime) AS first_pickup, "
                        "max(tpep_pickup_datetime) AS last_pickup "
                        "FROM {table} GROUP BY PUlocationID")


def _messages(spark: SparkSession, tables_dir: str, topics: list[str]) -> DataFrame:
    msgs = tables.read_table(spark, tables_dir, tables.MESSAGES)
    return msgs.where(F.col("topic").isin(topics))


def message_topics(spark: SparkSession, tables_dir: str, name: str) -> FolderTopics:
    """Topics backed by the ``ride_messages`` table, publishing into a new folder."""
    return FolderTopics(root=work_dir(spark, name),
                        source=file_glob(tables.table_path(tables_dir, tables.MESSAGES)))


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- batch

def decode_delimited_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and for-hire delimited messages split into eight typed fields."""
    return decode_delimited(_messages(spark, tables_dir, jobs.RIDE_TOPICS))


def encode_keyed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded delimited rides encoded again as keyed delimited messages."""
    return encode_delimited(decode_delimited_rides(spark, tables_dir), "PUlocationID")


def decode_ride_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON ride messages decoded into typed rides, redeliveries included."""
    return decode_json(_messages(spark, tables_dir, [jobs.JSON_TOPIC]))


def green_rides(green: DataFrame) -> DataFrame:
    """Green trip rows as ride records (the tpep_ names carry the lpep_ times)."""
    renames = {"vendor_id": "VendorID", "tpep_pickup_datetime": "lpep_pickup_datetime",
               "tpep_dropoff_datetime": "lpep_dropoff_datetime", "rate_code_id": "RatecodeID",
               "pu_location_id": "PULocationID", "do_location_id": "DOLocationID"}
    cols = []
    for name, type_name in RIDE_FIELDS:
        src = F.col(renames.get(name, name))
        if name in ("vendor_id", "payment_type"):
            cols.append(code_text(src.cast("string")).alias(name))
        else:
            cols.append(src.cast(type_name).alias(name))
    return green.select(*cols)


def publish_rides(spark: SparkSession, tables_dir: str,
                  source_file: str = DEFAULT_PUBLISH_FILE,
                  topics: FolderTopics | None = None) -> DataFrame:
    """Publish one monthly file of green rides as JSON keyed by pickup zone.

    Messages go to topic ``rides_json`` of ``topics`` (by default a new topic
    folder under the shared folder); the published messages are returned.
    """
    green = tables.read_table(spark, tables_dir, tables.GREEN)
    rides = green_rides(green.where(F.col("source_file") == source_file))
    topics = topics or FolderTopics(root=work_dir(spark, "topics"))
    topics.publish(encode_ride_json(rides), jobs.JSON_TOPIC)
    return _as_text(topics.read_published(spark, jobs.JSON_TOPIC))


# ---------------------------------------------------------------- streaming

def stream_merge_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of ``rides_all`` after merging and republishing both ride topics."""
    topics = message_topics(spark, tables_dir, "merge-republish")
    query = jobs.start_merge_republish(spark, topics, f"{topics.root}/_checkpoint",
                                       trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return _as_text(topics.read_published(spark, jobs.MERGED_TOPIC))


def _complete_result(spark: SparkSession, tables_dir: str, name: str, starter, **kw) -> DataFrame:
    topics = message_topics(spark, tables_dir, name)
    out = f"{topics.root}/result"
    query = starter(spark, topics, f"{topics.root}/_checkpoint", jobs.overwrite_folder(out),
                    trigger=AVAILABLE_NOW, **kw)
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup location since the start, as kept in streaming state."""
    return _complete_result(spark, tables_dir, "running-count", jobs.start_running_count)


def stream_top_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup location with the most rides so far, with its count."""
    return _complete_result(spark, tables_dir, "top-pickup", jobs.start_top_pickup)


def stream_sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per location in one-hour windows sliding every ten minutes, no watermark."""
    return _complete_result(spark, tables_dir, "sliding-count", jobs.start_sliding_count)


def stream_windowed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked ten-minute window counts published to ``pickup_location_windowed``."""
    topics = message_topics(spark, tables_dir, "windowed-publish")
    query = jobs.start_windowed_publish(spark, topics, f"{topics.root}/_checkpoint",
                                        trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return _as_text(topics.read_published(spark, jobs.WINDOWED_TOPIC))


def stream_memory_sql(spark: SparkSession, tables_dir: str,
                      template: str = DEFAULT_SQL_TEMPLATE,
                      table: str = "rides_stream") -> DataFrame:
    """Expose the decoded ride stream as a named table and run a SQL template on it."""
    topics = message_topics(spark, tables_dir, "named-table")
    rides = jobs.decoded_rides(spark, topics)
    named = jobs.NamedStreamTable(rides, table, f"{topics.root}/{table}",
                                  f"{topics.root}/_checkpoint", trigger=AVAILABLE_NOW)
    named.query.awaitTermination()
    return named.sql(template)


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the three ride topics, read as a stream from the earliest."""
    topics = message_topics(spark, tables_dir, "capture")
    folder = f"{topics.root}/messages"
    query = jobs.start_capture(spark, topics, [*jobs.RIDE_TOPICS, jobs.JSON_TOPIC], folder,
                               f"{topics.root}/_checkpoint", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(folder)


def stream_clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ride table: each ride once, with its pickup zone, without malformed messages."""
    topics = message_topics(spark, tables_dir, "clean-rides")
    lookup = tables.read_table(spark, tables_dir, tables.ZONES)
    for query in jobs.start_clean_rides(spark, topics, lookup, topics.root, f"{topics.root}/_checkpoint",
                                        trigger=AVAILABLE_NOW):
        query.awaitTermination()
    return spark.read.parquet(f"{topics.root}/rides")


def stream_decode_json_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON rides decoded by a streaming job and appended to a folder."""
    topics = message_topics(spark, tables_dir, "decode-json")
    folder = f"{topics.root}/rides"
    query = jobs.start_decode_json(spark, topics, folder, f"{topics.root}/_checkpoint",
                                   trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(folder)


# Expected-result SQL (DuckDB) for the delimited decoder and the stream results.

_WHOLE = ("CASE WHEN regexp_full_match(trim(t[{i}]), '[+-]?[0-9]+(\\.0+)?') "
          "THEN TRY_CAST(regexp_extract(trim(t[{i}]), '^([+-]?[0-9]+)', 1) AS INTEGER) END")
_FLOAT = ("CASE WHEN regexp_full_match(trim(t[{i}]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST(trim(t[{i}]) AS FLOAT) END")
_TIME = ("CASE WHEN regexp_full_match(t[{i}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         "THEN TRY_CAST(t[{i}] AS TIMESTAMP) END")

DECODE_DELIMITED_RIDES_SQL = f"""
SELECT topic, partition, "offset",
  {_WHOLE.format(i=1)} AS vendor_id,
  {_TIME.format(i=2)} AS tpep_pickup_datetime,
  {_TIME.format(i=3)} AS tpep_dropoff_datetime,
  {_WHOLE.format(i=4)} AS passenger_count,
  {_FLOAT.format(i=5)} AS trip_distance,
  {_WHOLE.format(i=6)} AS payment_type,
  {_WHOLE.format(i=7)} AS PUlocationID,
  {_FLOAT.format(i=8)} AS total_amount
FROM (SELECT topic, partition, "offset", string_split(decode(value), ', ') AS t
      FROM ride_messages WHERE topic IN ('rides_green', 'rides_fhv'))"""

STREAM_RUNNING_COUNT_SQL = f"""
SELECT PUlocationID, count(*) AS count FROM ({DECODE_DELIMITED_RIDES_SQL}) GROUP BY PUlocationID"""

STREAM_TOP_PICKUP_SQL = f"""
SELECT PUlocationID, count(*) AS count FROM ({DECODE_DELIMITED_RIDES_SQL})
WHERE PUlocationID IS NOT NULL GROUP BY PUlocationID
ORDER BY count DESC, PUlocationID ASC LIMIT 1"""

STREAM_SLIDING_COUNT_SQL = f"""
WITH rides AS ({DECODE_DELIMITED_RIDES_SQL}),
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, tpep_pickup_datetime) - to_minutes(10 * i) AS window_start,
             PUlocationID
      FROM rides, range(6) r(i) WHERE tpep_pickup_datetime IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, PUlocationID, count(*) AS count
FROM w GROUP BY window_start, PUlocationID"""


def _json_text(field: str) -> str:
    return f"json_extract_string(j, '$.\"{field}\"')"


def _json_time_sql(field: str) -> str:
    raw = (f"CASE WHEN json_type(j, '$.\"{field}\"') = 'ARRAY' THEN "
           f"CASE WHEN json_array_length(j, '$.\"{field}\"') = 1 "
           f"THEN json_extract_string(j, '$.\"{field}\"[0]') END "
           f"ELSE {_json_text(field)} END")
    return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({raw} AS TIMESTAMP) END")


def _json_int_sql(field: str) -> str:
    t = f"trim({_json_text(field)})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _json_decimal_sql(field: str) -> str:
    t = f"trim({_json_text(field)})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(38,9)) END")


def _json_code_sql(field: str) -> str:
    t = f"trim({_json_text(field)})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN CAST(TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) AS VARCHAR) "
            f"WHEN {t} <> '' THEN {t} END")


def _json_ride_sql() -> str:
    cols = []
    for name, type_name in RIDE_FIELDS:
        if type_name == "timestamp_ntz":
            cols.append(f"{_json_time_sql(name)} AS {name}")
        elif name in ("vendor_id", "payment_type"):
            cols.append(f"{_json_code_sql(name)} AS {name}")
        elif type_name == "int":
            cols.append(f"{_json_int_sql(name)} AS {name}")
        elif type_name.startswith("decimal"):
            cols.append(f"{_json_decimal_sql(name)} AS {name}")
        else:
            cols.append(f"CASE WHEN trim({_json_text(name)}) <> '' THEN {_json_text(name)} END AS {name}")
    return f"""
SELECT topic, partition, "offset", {", ".join(cols)}
FROM (SELECT topic, partition, "offset",
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN CAST(decode(value) AS JSON) END AS j
      FROM ride_messages WHERE topic = 'rides_json')"""


DECODE_RIDE_JSON_SQL = _json_ride_sql()
STREAM_DECODE_JSON_RIDES_SQL = DECODE_RIDE_JSON_SQL


def _token_sql(name: str, type_name: str) -> str:
    if type_name == "timestamp_ntz":
        return f"coalesce(strftime({name}, '%Y-%m-%d %H:%M:%S'), '')"
    return f"coalesce(CAST({name} AS VARCHAR), '')"


ENCODE_KEYED_RIDES_SQL = f"""
SELECT topic, partition, "offset", CAST(PUlocationID AS VARCHAR) AS key,
  concat_ws(', ', {", ".join(_token_sql(n, t) for n, t in DELIMITED_FIELDS)}) AS value
FROM ({DECODE_DELIMITED_RIDES_SQL})"""

STREAM_MERGE_REPUBLISH_SQL = f"SELECT key, value FROM ({ENCODE_KEYED_RIDES_SQL})"



def _json_value_sql(name: str, type_name: str) -> str:
    if type_name == "timestamp_ntz":
        return (f"CASE WHEN {name} IS NULL THEN 'null' "
                f"ELSE '[\"' || strftime({name}, '%Y-%m-%d %H:%M:%S') || '\"]' END")
    if type_name.startswith("decimal"):
        text = (f"regexp_replace(regexp_replace(CAST({name} AS VARCHAR), "
                f"'(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')")
        return f"CASE WHEN {name} IS NULL THEN 'null' ELSE '\"' || {text} || '\"' END"
    if type_name == "string":
        return f"CASE WHEN {name} IS NULL THEN 'null' ELSE '\"' || {name} || '\"' END"
    return f"coalesce(CAST({name} AS VARCHAR), 'null')"


def ride_json_sql(rides_sql: str) -> str:
    """Expected-result SQL (DuckDB) of the JSON encoder over a query that yields rides."""
    parts = " || ',' || ".join(f"'\"{n}\":' || {_json_value_sql(n, t)}" for n, t in RIDE_FIELDS)
    return f"""
SELECT CAST(pu_location_id AS VARCHAR) AS key, '{{' || {parts} || '}}' AS value
FROM ({rides_sql})"""


def _code_sql(c: str) -> str:
    return (f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({c} AS VARCHAR) END")


PUBLISH_RIDES_SQL = ride_json_sql(f"""
SELECT {_code_sql('VendorID')} AS vendor_id, lpep_pickup_datetime AS tpep_pickup_datetime,
  lpep_dropoff_datetime AS tpep_dropoff_datetime, CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, CAST(RatecodeID AS INTEGER) AS rate_code_id,
  store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pu_location_id,
  CAST(DOLocationID AS INTEGER) AS do_location_id, {_code_sql('payment_type')} AS payment_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
  CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM green_trips WHERE source_file = '{DEFAULT_PUBLISH_FILE}'""")


# With all messages in one micro-batch nothing is late yet; the closing batch
# then emits every window that ends at or before the watermark (the latest
# event time minus the ten-minute delay).
STREAM_WINDOWED_PUBLISH_SQL = f"""
WITH rides AS (SELECT tpep_pickup_datetime AS t, PUlocationID
               FROM ({DECODE_DELIMITED_RIDES_SQL}) WHERE tpep_pickup_datetime IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, t) - to_minutes(5 * i) AS window_start, PUlocationID
      FROM rides, range(2) r(i)),
counts AS (SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, PUlocationID,
                  count(*) AS n FROM w GROUP BY window_start, PUlocationID)
SELECT CAST(PUlocationID AS VARCHAR) AS key,
  concat_ws(', ', strftime(window_start, '%Y-%m-%d %H:%M:%S'), strftime(window_end, '%Y-%m-%d %H:%M:%S'),
            coalesce(CAST(PUlocationID AS VARCHAR), ''), CAST(n AS VARCHAR)) AS value
FROM counts
WHERE window_end <= (SELECT max(t) FROM rides) - INTERVAL 10 MINUTE"""


STREAM_MEMORY_SQL_SQL = f"""
SELECT PUlocationID, count(*) AS rides, min(tpep_pickup_datetime) AS first_pickup,
  max(tpep_pickup_datetime) AS last_pickup
FROM ({DECODE_DELIMITED_RIDES_SQL}) GROUP BY PUlocationID"""


_TOKENS = [_TIME if kind == "timestamp_ntz" else _FLOAT if kind == "float" else _WHOLE for _, kind in DELIMITED_FIELDS]

STREAM_CLEAN_RIDES_SQL = f"""
SELECT topic, {", ".join(f"{sql.format(i=i)} AS {name}" for i, (sql, (name, _)) in enumerate(zip(_TOKENS, DELIMITED_FIELDS), 1))},
  Borough AS pickup_borough, Zone AS pickup_zone
FROM (SELECT DISTINCT topic, key, value, string_split(decode(value), ', ') AS t
      FROM ride_messages WHERE topic IN ('rides_green', 'rides_fhv'))
LEFT JOIN zone_lookup ON LocationID = {_WHOLE.format(i=7)}
WHERE len(t) = 8 AND {" AND ".join(f"(t[{i}] = '' OR {sql.format(i=i)} IS NOT NULL)" for i, sql in enumerate(_TOKENS, 1))}"""


STREAM_SOURCE_SQL = "SELECT * FROM ride_messages WHERE topic IN ('rides_green', 'rides_fhv', 'rides_json')"
