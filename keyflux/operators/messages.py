"""Decoding, validation, rendering and filtering of feed messages.

The message frame every keyed operator uses has the columns

    topic, src_partition, src_offset, pos, ts, id, quantity

where (topic, src_partition, src_offset) names the delivered record and `pos`
is the message's index in the record's payload array. A key's messages are
ordered by MESSAGE_ORDER, which is repeatable however the source was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyflux.functions import payload as P

RECORD_KEY = ["topic", "src_partition", "src_offset"]
MESSAGE_KEY = [*RECORD_KEY, "pos"]
MESSAGE_ORDER = ["ts", "topic", "src_partition", "src_offset", "pos"]
MESSAGE_COLUMNS = ["topic", "src_partition", "src_offset", "pos", "ts", "id", "quantity"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, src_partition, src_offset).

    Replayed ranges deliver the same record twice; rows equal in those three
    columns are equal in every column, so any copy is kept. The map-side
    partial aggregate drops copies that share a task before the shuffle.
    Producer retries carry new offsets and are kept. Spark sorts the rows for this; with the
    offset first, it compares numbers and hardly ever topics.
    """
    return records.dropDuplicates(["src_offset", "src_partition", "topic"])


def decode_records(records: DataFrame) -> DataFrame:
    """Add `reason` (null when accepted) and `elements` (the messages of an accepted payload, else null).

    One pattern tells most accepted payloads. Only the others are checked field by field.
    """
    value, plain = F.col("value"), F.col("_plain")
    checked = records.withColumn("_plain", F.coalesce(value.rlike(P.PLAIN_PAYLOAD), F.lit(False)))
    checked = checked.withColumn("_fields", F.when(~plain, P.payload_elements(value)))
    checked = checked.withColumn("reason", F.when(~plain, P.rejection_reason(value, F.col("_fields"))))
    elements = F.when(plain, P.plain_messages(value)).when(F.col("reason").isNull(), P.checked_messages(F.col("_fields")))
    return checked.withColumn("elements", elements).drop("_plain", "_fields")


def explode_messages(decoded: DataFrame, *keep: str) -> DataFrame:
    """Accepted records' elements as typed message rows, in array order, with the columns `keep` of the record."""
    return decoded_rows(decoded, *keep).where("pos IS NOT NULL")


def decoded_rows(decoded: DataFrame, *keep: str) -> DataFrame:
    """As `explode_messages`, with one more row, whose `pos` is null, for each record that gives no message.

    Nothing filters by `reason` before the elements are rows, because Spark would move such a filter
    below the decoding and parse each payload again for every condition in it.
    """
    rows = decoded.select(*RECORD_KEY, "ts", *keep, F.posexplode_outer("elements").alias("pos", "element"))
    return rows.select(
        *RECORD_KEY,
        F.col("pos").cast("int").alias("pos"),
        "ts",
        "element.id",
        "element.quantity",
        *keep,
    )


def parse_messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode topic records into the message frame; a record delivered twice counts once."""
    if dedupe:
        records = dedupe_records(records)
    return explode_messages(decode_records(records))


def rejected_payloads(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct record that `parse_messages` rejects, unchanged, with its reason."""
    if dedupe:
        records = dedupe_records(records)
    decoded = decode_records(records)
    return decoded.where(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "ts", "key", "value", "reason"
    )


def replay_rejected(rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode rejected records again, with field names in any case and other fields ignored.

    Returns the report (each record's `old_reason`, `new_reason`, null if it now passes, and how
    many `messages` it gives) and the recovered messages.
    """
    decoded = rejected.withColumn("elements", P.lenient_elements(F.col("value")))
    decoded = decoded.withColumn("new_reason", P.lenient_reason(F.col("value"), F.col("elements")))
    passes = F.col("new_reason").isNull()
    report = decoded.select(
        *RECORD_KEY,
        "ts",
        F.col("reason").alias("old_reason"),
        "new_reason",
        F.when(passes, F.size("elements")).otherwise(0).cast("long").alias("messages"),
    )
    rows = decoded.where(passes).select(*RECORD_KEY, F.posexplode("elements").alias("pos", "element"), "ts")
    recovered = rows.select(
        *MESSAGE_KEY,
        "ts",
        P.lenient_value(F.col("element"), "ids").alias("id"),
        P.lenient_value(F.col("element"), "quantities").alias("quantity"),
    )
    return report, recovered


def record_status(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each distinct record with `status` (accepted or a reason) and `messages`, its row count."""
    if dedupe:
        records = dedupe_records(records)
    decoded = decode_records(records)
    return decoded.select(
        *RECORD_KEY,
        "ts",
        "key",
        F.coalesce(F.col("reason"), F.lit(P.ACCEPTED)).alias("status"),
        F.when(F.col("reason").isNull(), F.size("elements")).otherwise(0).cast("long").alias("messages"),
    )


def payload_field_profile(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per topic and list of field names: how many objects have it, in how many records, and since when.

    Each record's objects are counted where the record is, so only one row per record and list is
    aggregated, and that partly before the shuffle.
    """
    if dedupe:
        records = dedupe_records(records)
    lists = records.select("topic", "ts", P.field_names(F.col("value")).alias("lists"))
    counted = F.transform(
        F.array_distinct("lists"), lambda x: F.struct(x.alias("fields"), F.size(F.filter("lists", lambda y: y == x)).alias("n"))
    )
    rows = lists.select("topic", "ts", F.inline(counted))
    return rows.groupBy("topic", "fields").agg(
        F.sum("n").alias("objects"), F.count("*").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def format_messages(messages: DataFrame, key: str = "id", value: str = "quantity") -> DataFrame:
    """Render each message as a one-element payload string, keyed by its position columns."""
    return messages.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        *MESSAGE_KEY, P.format_payload(F.col(key), F.col(value)).alias("value")
    )


def filter_quantity(messages: DataFrame, threshold: int = 500, value: str = "quantity") -> DataFrame:
    """Keep messages whose value is strictly above `threshold`."""
    return messages.where(F.col(value) > F.lit(threshold))


def observe_messages(messages: DataFrame, observation: Observation | str = "messages") -> DataFrame:
    """Pass rows through unchanged while Spark collects their count and quantity sum.

    The metrics are gathered by the executors as the rows flow and reported once
    the action (or, in a stream, each micro-batch) finishes; no extra job runs.
    """
    return messages.observe(
        observation,
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("quantity").cast("long")).alias("quantity_sum"),
    )


def message_metrics(messages: DataFrame, by: str = "topic") -> DataFrame:
    """Per topic: how many messages passed and their 64-bit quantity sum."""
    return messages.groupBy(by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("quantity").cast("long")).alias("quantity_sum"),
    )


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def events_as_messages(events: DataFrame) -> DataFrame:
    """Adapt the shared events table to the message frame.

    Rows equal in every column count once; rows without a user, time or value,
    or with a user id outside 32 bits, give no message. quantity is the value in
    hundredths, rounded half up, modulo 1000 with the dividend's sign; times are
    UTC truncated to milliseconds; `seq` is the event id. `view` is a START
    marker and `purchase` an END marker.
    """
    clean = events.distinct().where(
        F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("value").isNotNull()
        & F.col("user_id").between(INT_MIN, INT_MAX)
    )
    hundredths = F.floor(F.col("value") * F.lit(100.0) + F.lit(0.5))
    return clean.select(
        F.col("event_id").alias("seq"),
        F.col("user_id").cast("int").alias("id"),
        (hundredths % F.lit(1000)).cast("int").alias("quantity"),
        F.date_trunc("millisecond", F.col("ts")).alias("ts"),
        "event_type",
        "value",
        F.when(F.col("event_type") == "view", F.lit("START"))
        .when(F.col("event_type") == "purchase", F.lit("END"))
        .alias("marker"),
    )


EVENT_ORDER = ["ts", "seq", "value", "event_type"]


def epoch_ms(col: str | Column) -> Column:
    """A timestamp as epoch milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)
