"""Reports over the landed topic records: decoding, validation and feed health.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import lateness as L
from keyflux.operators import messages as M
from keyflux.operators import offsets as O
from keyflux.operators import windows as W
from keyflux.plans.common import DECODED_RECORDS_SQL, day_sql, messages, records
from keyflux.sources.tables import read_written
from keyflux.streaming.runner import new_run


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed (id, quantity) rows of every accepted record, with position and time."""
    return messages(spark, root).select(*M.MESSAGE_COLUMNS)


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record whose payload is rejected, with the reason."""
    return M.rejected_payloads(records(spark, root), dedupe=False)


def format_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted message rendered as a one-element payload string."""
    return M.format_messages(messages(spark, root))


def observe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per-topic message count and quantity sum of the decoded messages."""
    return M.message_metrics(messages(spark, root))


def filter_quantity(spark: SparkSession, root: str, threshold: int = 500) -> DataFrame:
    """Messages with quantity strictly above `threshold`."""
    return M.filter_quantity(messages(spark, root), threshold).select(*M.MESSAGE_COLUMNS)


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed records with replayed copies removed, written as a table."""
    path = new_run(spark, "dedupe_records").output("records")
    distinct = records(spark, root).select("topic", "src_partition", "src_offset", "ts", "ts_type", "key", "value")
    distinct.write.parquet(path)
    return read_written(spark, path, distinct.schema)


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, which lists of field names the payloads' objects have, how often and since when."""
    return M.payload_field_profile(records(spark, root), dedupe=False)


def retried_sends(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: one row per group of identical sends under different offsets."""
    return O.retried_sends(records(spark, root))


def payload_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, UTC day and status: distinct records and the messages they hold."""
    status = M.record_status(records(spark, root), dedupe=False)
    return (
        status.withColumn("day", F.to_date("ts"))
        .groupBy("topic", "day", "status")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("messages").alias("messages"))
    )


def key_partition_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose records are spread over several partitions of a topic."""
    return O.key_partition_affinity(records(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing between each partition's first and last landed offset."""
    return O.offset_gaps(records(spark, root))


def late_rows(spark: SparkSession, root: str, gap_ms: int = 5, lateness_ms: int = 5) -> DataFrame:
    """Each record labelled on_time, late or dropped against its partition's watermark at arrival."""
    labelled = L.label_late_rows(
        records(spark, root).select("topic", "src_partition", "src_offset", "ts"),
        ["topic", "src_partition"],
        ["src_offset"],
        gap_ms=gap_ms,
        lateness_ms=lateness_ms,
    )
    return labelled.select("topic", "src_partition", "src_offset", "ts", "wm", "status")


def late_row_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and status: record count and the worst lateness in milliseconds."""
    return L.late_row_summary(late_rows(spark, root), ["topic", "src_partition"])


def approx_active_keys_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: exact message count and approximate distinct active ids."""
    return W.approx_active_keys_per_window(messages(spark, root))


def top_keys_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC day, the `k` ids with the most messages and their share of the day."""
    return W.top_keys_by_volume(messages(spark, root), k=k)


# Reference SQL (DuckDB) for the reports above, checked against them by the tests.
_W = "WITH " + DECODED_RECORDS_SQL

PARSE_MESSAGES_SQL = _W + """
SELECT topic, src_partition, src_offset, pos, ts, id, quantity FROM messages"""

REJECTED_PAYLOADS_SQL = _W + """
SELECT topic, src_partition, src_offset, ts, key, value, reason FROM decoded WHERE reason IS NOT NULL"""

FORMAT_MESSAGES_SQL = _W + """
SELECT topic, src_partition, src_offset, pos,
       '[{"Id": "' || id || '","Quantity": "' || quantity || '"}]' AS value
FROM messages"""

OBSERVE_MESSAGES_SQL = _W + """
SELECT topic, count(*) AS messages, CAST(sum(quantity) AS BIGINT) AS quantity_sum FROM messages GROUP BY topic"""

FILTER_QUANTITY_SQL = _W + """
SELECT topic, src_partition, src_offset, pos, ts, id, quantity FROM messages WHERE quantity > 500"""

DEDUPE_RECORDS_SQL = _W + """
SELECT topic, src_partition, src_offset, ts, ts_type, key, value FROM records"""

RETRIED_SENDS_SQL = _W + """
, grouped AS (
  SELECT topic, key, value, ts, src_partition, src_offset,
         count(*) OVER g AS copies,
         row_number() OVER (PARTITION BY topic, key, value, ts ORDER BY src_partition, src_offset) AS rn
  FROM records WHERE value IS NOT NULL
  WINDOW g AS (PARTITION BY topic, key, value, ts)
)
SELECT topic, key, ts, copies, src_partition AS first_partition, src_offset AS first_offset, value
FROM grouped WHERE rn = 1 AND copies >= 2"""

PAYLOAD_VALIDATION_SUMMARY_SQL = _W + f"""
SELECT topic, {day_sql('ts')} AS day, coalesce(reason, 'accepted') AS status, count(*) AS records,
       CAST(sum(CASE WHEN reason IS NULL THEN len(els) ELSE 0 END) AS BIGINT) AS messages
FROM decoded GROUP BY ALL"""

KEY_PARTITION_AFFINITY_SQL = _W + """
SELECT topic, key, count(DISTINCT src_partition) AS partitions, count(*) AS records
FROM records WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT src_partition) >= 2"""

OFFSET_GAPS_SQL = _W + """
, nexts AS (
  SELECT topic, src_partition, src_offset,
         lead(src_offset) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS nxt
  FROM records
)
SELECT topic, src_partition, src_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - src_offset - 1 AS missing
FROM nexts WHERE nxt - src_offset > 1"""

LATE_ROWS_SQL = _W + """
, marks AS (
  SELECT topic, src_partition, src_offset, ts,
         max(ts) OVER (PARTITION BY topic, src_partition ORDER BY src_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM records
)
SELECT topic, src_partition, src_offset, ts, wm,
       CASE WHEN wm IS NULL OR epoch_ms(ts) + 4 > epoch_ms(wm) THEN 'on_time'
            WHEN epoch_ms(ts) + 4 + 5 > epoch_ms(wm) THEN 'late'
            ELSE 'dropped' END AS status
FROM marks"""

LATE_ROW_SUMMARY_SQL = "WITH late AS (" + LATE_ROWS_SQL + """)
SELECT topic, src_partition, status, count(*) AS records, max(epoch_ms(wm) - epoch_ms(ts)) AS max_behind_ms
FROM late GROUP BY ALL"""

TOP_KEYS_BY_VOLUME_SQL = _W + f"""
, per_id AS (
  SELECT {day_sql('ts')} AS day, id, count(*) AS messages, CAST(sum(quantity) AS BIGINT) AS quantity_sum
  FROM messages GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, id) AS INTEGER) AS rank,
         messages / sum(messages) OVER (PARTITION BY day) AS share
  FROM per_id
)
SELECT day, rank, id, messages, quantity_sum, CAST(share AS DOUBLE) AS share FROM ranked WHERE rank <= 10"""
