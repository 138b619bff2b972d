"""Ride message codecs: typed ride rows <-> message key and value.

Two message layouts travel on the ride topics:

* delimited: eight fields joined by ``", "`` (vendor, pickup time, drop-off
  time, passengers, distance, payment type, pickup zone id, total amount);
* JSON: an object with the eighteen ride fields, decimals as strings and the
  two times as one-element lists (or, on some producers, plain strings).

Every codec is a plain column expression, so it works the same on batch and
streaming DataFrames and stays inside whole-stage code generation.  Decoders
never fail: a missing, empty or unreadable field becomes NULL on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import parse_time_text, whole_number

MONEY = "decimal(38,9)"
DELIMITER = ", "

# The eight delimited fields, in message order, with their types.
DELIMITED_FIELDS = [
    ("vendor_id", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
    ("payment_type", "int"),
    ("PUlocationID", "int"),
    ("total_amount", "float"),
]

# The eighteen JSON ride fields, in record order, with their types.
RIDE_FIELDS = [
    ("vendor_id", "string"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", MONEY),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "string"),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("congestion_surcharge", MONEY),
]
RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]
CODE_TEXT_FIELDS = {"vendor_id", "payment_type"}

MESSAGE_ID = ["topic", "partition", "offset"]

# Numeric text accepted for float fields (no NaN or Infinity words).
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_text(text: Column, type_name: str) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast(type_name))


def code_text(text: Column) -> Column:
    """Code text normalised: whole numbers without a '.0' tail, empty -> NULL."""
    whole = whole_number(text)
    t = F.trim(text)
    return F.when(whole.isNotNull(), whole.cast("string")).when(t != F.lit(""), t)


def typed_from_text(text: Column, type_name: str) -> Column:
    """Convert one text token to a field type; bad or empty text gives NULL."""
    if type_name == "timestamp_ntz":
        return parse_time_text(text)
    if type_name in ("int", "bigint"):
        return whole_number(text, type_name)
    if type_name in ("float", "double") or type_name.startswith("decimal"):
        return numeric_text(text, type_name)
    t = F.trim(text)
    return F.when(t != F.lit(""), text)


def message_text(value: Column | str = "value") -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


# ---------------------------------------------------------------- delimited

def decode_delimited(messages: DataFrame, value: str = "value", keep: list[str] = MESSAGE_ID) -> DataFrame:
    """Split each message on ', ' and type token i as field i.

    Short messages give NULL for the missing fields, extra tokens are
    ignored, and an empty or unreadable token only nulls its own field.  Columns to
    ``keep`` come first, where the messages have them.
    """
    tokens = F.split(message_text(value), DELIMITER)
    typed = [typed_from_text(F.get(tokens, i), t).alias(name)
             for i, (name, t) in enumerate(DELIMITED_FIELDS)]
    return messages.select(*[c for c in keep if c in messages.columns], *typed)


def delimited_fault(value: str = "value") -> Column:
    """Why a delimited message is malformed, or NULL if it is sound.

    A sound message has exactly eight tokens (empty ones count), and each one that isn't
    empty can be read as its field's type.
    """
    tokens = F.split(message_text(value), DELIMITER)
    count = F.coalesce(F.size(tokens), F.lit(0))
    unreadable = F.concat_ws(", ", *[
        F.when((F.get(tokens, i) != "") & typed_from_text(F.get(tokens, i), t).isNull(), F.lit(name))
        for i, (name, t) in enumerate(DELIMITED_FIELDS)])
    expected = len(DELIMITED_FIELDS)
    return (F.when(F.col(value).isNull(), "no value")
            .when(count != expected, F.concat(count, F.lit(f" fields instead of {expected}")))
            .when(unreadable != "", F.concat(F.lit("unreadable: "), unreadable)))


def _token(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def encode_delimited(rides: DataFrame, key_column: str | None = "PUlocationID") -> DataFrame:
    """Join the eight fields with ', ' into ``value``; ``key`` is the key column's text.

    A NULL field becomes an empty token so later fields keep their places;
    times are written ``yyyy-MM-dd HH:mm:ss``; floats as their shortest
    text that reads back to the same float.  Without a key column, or for a
    NULL key, the key is NULL.
    """
    fields = []
    for name, type_name in DELIMITED_FIELDS:
        c = F.col(name)
        if type_name == "timestamp_ntz":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fields.append(_token(c))
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    keep = [c for c in MESSAGE_ID if c in rides.columns]
    return rides.select(*keep, key.alias("key"), F.concat_ws(DELIMITER, *fields).alias("value"))


# ---------------------------------------------------------------- JSON

def _json_time(raw: Column) -> Column:
    """A time given as a one-element JSON list or as a plain string."""
    as_list = F.from_json(raw, "array<string>")
    inner = F.when(F.trim(raw).startswith("["),
                   F.when(F.size(as_list) == 1, F.get(as_list, 0))).otherwise(raw)
    return parse_time_text(inner)


def decode_ride_json(messages: DataFrame, value: str = "value", keep: list[str] = MESSAGE_ID) -> DataFrame:
    """Decode JSON ride objects into the eighteen typed ride fields.

    The object is read with every field as text (a nested value keeps its
    JSON text), then each field is typed on its own: broken JSON, a missing
    key, JSON null or a value of the wrong type gives NULL for that field.
    A text may be a JSON string or number, but no list, object or boolean.
    """
    def read(kinds: str) -> Column:
        # As the only element of a list, text behind the object makes the JSON invalid.
        listed = F.from_json(F.concat(F.lit("["), message_text(value), F.lit("]")),
                             f"array<struct<{kinds}>>", {"allowSingleQuotes": "false"})
        return F.when(F.size(listed) == 1, F.get(listed, 0))

    parsed = messages.withColumns({
        "__ride": read(", ".join(f"`{name}`: string" for name in RIDE_COLUMNS)),
        "__kinds": read(", ".join(f"`{name}`: variant" for name, kind in RIDE_FIELDS if kind == "string"))})
    out = []
    for name, type_name in RIDE_FIELDS:
        raw = F.col(f"__ride.{name}")
        if type_name == "string":
            kind = F.schema_of_variant(F.col(f"__kinds.{name}"))
            raw = F.when(~kind.rlike("^(ARRAY|OBJECT|BOOLEAN)"), raw)
        if type_name == "timestamp_ntz":
            c = _json_time(raw)
        elif name in CODE_TEXT_FIELDS:
            c = code_text(raw)
        else:
            c = typed_from_text(raw, type_name)
        out.append(c.alias(name))
    return parsed.select(*[c for c in keep if c in messages.columns], *out)


def _decimal_text(c: Column) -> Column:
    """Exact decimal text without trailing zeros ('0.910000000' -> '0.91')."""
    s = c.cast("string")
    return F.when(F.contains(s, F.lit(".")), F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))).otherwise(s)


def encode_ride_json(rides: DataFrame, times_as_lists: bool = True,
                     key_column: str = "pu_location_id") -> DataFrame:
    """Encode rides as JSON messages keyed by pickup location.

    Decimals travel as strings of their exact value, integers as numbers,
    codes as strings, times as ``yyyy-MM-dd HH:mm:ss`` text inside a
    one-element list (or as plain strings), and NULL as JSON null.
    """
    fields = []
    for name, type_name in RIDE_FIELDS:
        c = F.col(name)
        if type_name == "timestamp_ntz":
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            c = F.when(c.isNotNull(), F.array(text)) if times_as_lists else text
        elif type_name.startswith("decimal"):
            c = _decimal_text(c)
        fields.append(c.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rides.select(F.col(key_column).cast("string").alias("key"), value.alias("value"))


def rides_from_text_columns(raw: DataFrame) -> DataFrame:
    """Type the first eighteen text columns of a trip file, by position, as rides.

    Codes keep their text ('1', never '1.0'); counts and ids take whole-number
    text; amounts are exact decimals of the text; empty text is NULL.
    """
    cols = raw.columns[:len(RIDE_FIELDS)]
    out = []
    for src, (name, type_name) in zip(cols, RIDE_FIELDS):
        c = F.col(f"`{src}`")
        if name in CODE_TEXT_FIELDS:
            out.append(code_text(c).alias(name))
        else:
            out.append(typed_from_text(c, type_name).alias(name))
    return raw.select(*out)
