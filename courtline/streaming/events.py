"""Event envelope: publishing records as versioned messages and decoding them back.

Both directions are stateless column expressions, so they run unchanged on a
batch DataFrame or on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions import iso_instant, iso_midnight_utc, json_object, numbers_as_text, utc_date, whole_number
from courtline.schemas import (
    EVENT_TYPE,
    PRODUCER_NAME,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    REQUIRED_RECORD_FIELDS,
    SCHEMA_VERSION,
)

# Invalid-message reasons, in the order they are checked (first failure wins).
REASONS = ["malformed_json", "event_type", "schema_version", "payload_not_object", "missing_key",
           "unknown_key", "bad_date"]

_ENVELOPE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
])
_TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def publish_events(normalized: DataFrame, seq: Column, run_id: str, event_id: Column | None = None,
                   ingested_at: Column | None = None) -> DataFrame:
    """One message per record: ``seq``, key ``game:team`` and the JSON envelope as value.

    ``seq`` is the record's position in source order; it is also the trace's
    source line. Event ids and the ingest time default to a random UUID and now.
    """
    event_id = F.expr("uuid()") if event_id is None else event_id
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    key = F.concat_ws(":", F.col("source_game_id"), F.col("source_team_id").cast("string"))
    payload = F.struct(*[
        (iso_midnight_utc(F.col(f)) if f == "game_date" else F.col(f)).alias(f) for f in RECORD_FIELDS
    ])
    envelope = F.struct(
        event_id.alias("event_id"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        key.alias("partition_key"),
        F.date_format(ingested_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ingested_at_utc"),
        F.struct(
            F.lit(PRODUCER_NAME).alias("producer_name"), F.lit(run_id).alias("producer_run_id"),
            F.col("source_file").alias("source_file"), seq.alias("source_line"),
        ).alias("trace"),
        payload.alias("payload"),
    )
    return normalized.select(
        seq.cast("bigint").alias("seq"), key.alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def classify_messages(log: DataFrame) -> DataFrame:
    """Each message with its envelope parsed and the first reason it is invalid (null if valid).

    A message is valid when its value is a JSON object of type
    'player_game_record', version '1.0.0', with an object payload holding all
    required record keys, no key outside the record, and a null or ISO date.
    """
    env = json_object(F.col("value"), _ENVELOPE)
    top = json_object(F.col("value"), _TEXT_MAP)
    text = log.select(
        "partition", "offset", "timestamp", F.explode(F.array(numbers_as_text(F.col("value")))).alias("value"))
    parsed = text.select(
        "partition", "offset", "timestamp",
        F.inline(F.array(F.struct(env.alias("_env"), top.isNotNull().alias("_is_object")))),
    )
    p = F.col("_env.payload")
    keys = F.map_keys(p)
    date_text = p["game_date"]
    reason = (
        F.when(~F.col("_is_object"), "malformed_json")
        .when(F.coalesce(F.col("_env.event_type"), F.lit("")) != EVENT_TYPE, "event_type")
        .when(F.coalesce(F.col("_env.schema_version"), F.lit("")) != SCHEMA_VERSION, "schema_version")
        .when(p.isNull(), "payload_not_object")
        .when(F.size(F.array_except(F.array(*[F.lit(k) for k in REQUIRED_RECORD_FIELDS]), keys)) > 0,
              "missing_key")
        .when(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in RECORD_FIELDS]))) > 0, "unknown_key")
        .when(date_text.isNotNull() & iso_instant(date_text).isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def _field(text: Column, name: str, dtype: T.DataType) -> Column:
    if name == "game_date":
        return utc_date(iso_instant(text))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return whole_number(text, dtype.simpleString())
    return text.try_cast(dtype)


def decoded_messages(classified: DataFrame) -> DataFrame:
    """Every message with its reason, event id and 42 fields; those of invalid messages mean nothing.

    The texts are taken out of the payload once and typed as one struct. As 42 columns
    of one projection they would make a method too long for the JVM to compile.
    """
    p = F.col("_env.payload")

    def typed(texts: Column) -> Column:
        return F.struct(*[
            _field(texts[f.name], f.name, f.dataType).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields
        ])

    return classified.select(
        "partition", "offset", "timestamp", "reason", F.col("_env.event_id").alias("event_id"),
        F.inline(F.transform(F.array(F.struct(*[p[name].alias(name) for name in RECORD_FIELDS])), typed)),
    )


def decoded_records(classified: DataFrame) -> DataFrame:
    """Valid messages restored as records: partition, offset, arrival time, event id, 42 fields."""
    return decoded_messages(classified.filter(F.col("reason").isNull())).drop("reason")


def rejects(classified: DataFrame) -> DataFrame:
    """Invalid messages with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")


def arrival_order() -> Column:
    """Arrival order of a log message: offset within a partition; across, time then partition."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
