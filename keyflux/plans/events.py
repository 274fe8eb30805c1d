"""The keyed operators over the shared `events` table.

`events_as_messages` maps each distinct event to the message frame (user as
key, value in hundredths modulo 1000 as quantity, event id as `seq`). Each
report returns times as epoch milliseconds. A user's messages are ordered by
(ts, seq, value, event_type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions import payload as P
from keyflux.operators import lateness as L
from keyflux.operators import markers as MK
from keyflux.operators import messages as M
from keyflux.operators import sessions as S
from keyflux.operators import totals as T
from keyflux.operators import windows as W
from keyflux.plans.common import table

SIX_HOURS_MS = 6 * 3_600_000
ORDER = M.EVENT_ORDER


def _ms(c: str):
    return F.unix_millis(F.col(c))


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.events_as_messages(table(spark, root, "events"))


def events_as_messages(spark: SparkSession, root: str) -> DataFrame:
    """The events table in the message frame, with START/END markers."""
    return event_messages(spark, root).select(
        "seq", "id", "quantity", _ms("ts").alias("ts_ms"), "event_type", "marker"
    )


def events_window_sum(spark: SparkSession, root: str, size_ms: int = W.DAY_MS) -> DataFrame:
    """Events rendered as wire payloads, decoded again, and summed per user per window.

    The round trip exercises the producer format and the strict decoder on
    every message: a message the decoder rejected would be missing here.
    """
    msgs = event_messages(spark, root)
    wire = msgs.select("ts", P.format_payload(F.col("id"), F.col("quantity")).alias("value"))
    wire = wire.withColumn("elements", P.payload_elements(F.col("value")))
    accepted = wire.where(P.rejection_reason(F.col("value"), F.col("elements")).isNull())
    decoded = accepted.select("ts", F.explode("elements").alias("element")).select(
        "ts", P.element_id(F.col("element")).alias("id"), P.element_quantity(F.col("element")).alias("quantity")
    )
    sums = W.tumbling_sum(decoded, size_ms=size_ms)
    return sums.select(
        "id", _ms("window_start").alias("window_start_ms"), _ms("window_end").alias("window_end_ms"), "total"
    )


def events_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-user running quantity total, one row per message."""
    totals = T.running_total(event_messages(spark, root), order=ORDER)
    return totals.select("seq", "id", _ms("ts").alias("ts_ms"), "quantity", "total")


def events_filter_quantity(spark: SparkSession, root: str, threshold: int = 500) -> DataFrame:
    """Event messages with quantity strictly above `threshold`."""
    kept = M.filter_quantity(event_messages(spark, root), threshold)
    return kept.select("seq", "id", _ms("ts").alias("ts_ms"), "quantity")


def events_start_end_durations(spark: SparkSession, root: str, timeout_ms: int = MK.FOUR_HOURS_MS) -> DataFrame:
    """Durations from a user's view to the following purchase, views expiring after the timeout."""
    pairs = MK.start_end_durations(
        event_messages(spark, root), key="id", marker="marker", timeout_ms=timeout_ms, order=ORDER
    )
    return pairs.select("id", _ms("start_ts").alias("start_ms"), _ms("end_ts").alias("end_ms"), "duration_ms")


def events_late_rows(
    spark: SparkSession, root: str, gap_ms: int = 3_600_000, lateness_ms: int = 3_600_000
) -> DataFrame:
    """Late-data audit of events replayed with a fixed delay into eight arrival partitions.

    A message arrives in partition `user_id mod 8` at ts + (event_id mod 7)
    hours, in (arrival time, seq, value) order within the partition.
    """
    msgs = event_messages(spark, root).withColumn("arrival_partition", (F.col("id") % 8).cast("int"))
    arrival_ms = _ms("ts") + (F.col("seq") % 7) * F.lit(3_600_000)
    msgs = msgs.withColumn("arrival", F.timestamp_millis(arrival_ms))
    labelled = L.label_late_rows(
        msgs,
        ["arrival_partition"],
        ["arrival", "seq", "value"],
        gap_ms=gap_ms,
        lateness_ms=lateness_ms,
    )
    return labelled.select("seq", "arrival_partition", _ms("ts").alias("ts_ms"), "status")


def events_terminated_sessions(spark: SparkSession, root: str, timeout_ms: int = SIX_HOURS_MS) -> DataFrame:
    """User sessions ended by a purchase or error event, or by inactivity."""
    sessions = S.terminated_sessions(
        event_messages(spark, root),
        key="id",
        event="event_type",
        timeout_ms=timeout_ms,
        end_events=("purchase", "error"),
        order=ORDER,
    )
    return sessions.select(
        "id",
        _ms("session_start").alias("session_start_ms"),
        _ms("session_end").alias("session_end_ms"),
        "events",
        "reason",
    )


def events_session_windows(spark: SparkSession, root: str, gap_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Event-time sessions per user with a fixed inactivity gap."""
    sessions = S.session_windows(event_messages(spark, root), gap_ms=gap_ms, order=ORDER)
    return sessions.select(
        "id",
        _ms("session_start").alias("session_start_ms"),
        _ms("session_end").alias("session_end_ms"),
        "messages",
        "total",
        "last_quantity",
    )


def events_idle_sums(spark: SparkSession, root: str, gap_ms: int = SIX_HOURS_MS) -> DataFrame:
    """A user's lifetime quantity sum each time the user falls silent."""
    fired = T.sum_on_idle(event_messages(spark, root), gap_ms=gap_ms, order=ORDER)
    return fired.select("id", _ms("fired_at").alias("fired_at_ms"), "total")


def events_count_on_idle(spark: SparkSession, root: str, gap_ms: int = SIX_HOURS_MS) -> DataFrame:
    """A user's lifetime message count each time the user falls silent."""
    fired = T.count_on_idle(event_messages(spark, root), gap_ms=gap_ms, order=ORDER)
    return fired.select("id", _ms("fired_at").alias("fired_at_ms"), "messages")


# Reference SQL (DuckDB) for the reports above, checked against them by the tests.
EVENT_MESSAGES_CTE = """
WITH rows AS (SELECT DISTINCT * FROM events),
msgs AS (
  SELECT event_id AS seq, CAST(user_id AS INTEGER) AS id,
         CAST(CAST(floor(value * 100 + 0.5) AS BIGINT) % 1000 AS INTEGER) AS quantity,
         CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ts_ms, event_type, value,
         CASE event_type WHEN 'view' THEN 'START' WHEN 'purchase' THEN 'END' END AS marker
  FROM rows
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647
)"""
_ORD = "ts_ms, seq, value, event_type"

EVENTS_AS_MESSAGES_SQL = EVENT_MESSAGES_CTE + """
SELECT seq, id, quantity, ts_ms, event_type, marker FROM msgs"""

EVENTS_WINDOW_SUM_SQL = EVENT_MESSAGES_CTE + """
SELECT id, CAST(floor(ts_ms / 86400000.0) AS BIGINT) * 86400000 AS window_start_ms,
       CAST(floor(ts_ms / 86400000.0) AS BIGINT) * 86400000 + 86400000 AS window_end_ms,
       CAST(sum(quantity) AS BIGINT) AS total
FROM msgs GROUP BY ALL"""

EVENTS_RUNNING_TOTALS_SQL = EVENT_MESSAGES_CTE + f"""
SELECT seq, id, ts_ms, quantity,
       CAST(sum(quantity) OVER (PARTITION BY id ORDER BY {_ORD} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM msgs"""

EVENTS_FILTER_QUANTITY_SQL = EVENT_MESSAGES_CTE + """
SELECT seq, id, ts_ms, quantity FROM msgs WHERE quantity > 500"""

EVENTS_START_END_DURATIONS_SQL = EVENT_MESSAGES_CTE + f"""
, pairs AS (
  SELECT *, lag(marker) OVER w AS prev_marker, lag(ts_ms) OVER w AS prev_ms
  FROM msgs WHERE marker IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY {_ORD})
)
SELECT id, prev_ms AS start_ms, ts_ms AS end_ms, ts_ms - prev_ms AS duration_ms
FROM pairs WHERE marker = 'END' AND prev_marker = 'START' AND ts_ms - prev_ms <= 14400000"""

EVENTS_LATE_ROWS_SQL = EVENT_MESSAGES_CTE + """
, arrived AS (
  SELECT seq, CAST(id % 8 AS INTEGER) AS arrival_partition, ts_ms,
         max(ts_ms) OVER (PARTITION BY id % 8 ORDER BY ts_ms + (seq % 7) * 3600000, seq, value
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM msgs
)
SELECT seq, arrival_partition, ts_ms,
       CASE WHEN wm IS NULL OR ts_ms + 3599999 > wm THEN 'on_time'
            WHEN ts_ms + 3599999 + 3600000 > wm THEN 'late' ELSE 'dropped' END AS status
FROM arrived"""

EVENTS_TERMINATED_SESSIONS_SQL = EVENT_MESSAGES_CTE + f"""
, flagged AS (SELECT *, coalesce(event_type IN ('purchase', 'error'), false) AS is_end FROM msgs),
stepped AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR lag(is_end) OVER w
                   OR ts_ms - lag(ts_ms) OVER w > 21600000 THEN 1 ELSE 0 END AS starts
  FROM flagged WINDOW w AS (PARTITION BY id ORDER BY {_ORD})
), sessioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY {_ORD} ROWS UNBOUNDED PRECEDING) AS session FROM stepped
), sessions AS (
  SELECT id, session, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS events,
         last(is_end ORDER BY {_ORD}) AS ended
  FROM sessioned GROUP BY id, session
)
SELECT id, start_ms AS session_start_ms,
       CASE WHEN ended THEN last_ms ELSE last_ms + 21600000 END AS session_end_ms, events,
       CASE WHEN ended THEN 'end_event' ELSE 'timeout' END AS reason
FROM sessions"""

EVENTS_SESSION_WINDOWS_SQL = EVENT_MESSAGES_CTE + f"""
, stepped AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 21600000 THEN 1 ELSE 0 END AS starts
  FROM msgs WINDOW w AS (PARTITION BY id ORDER BY {_ORD})
), sessioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY {_ORD} ROWS UNBOUNDED PRECEDING) AS session FROM stepped
)
SELECT id, min(ts_ms) AS session_start_ms, max(ts_ms) + 21600000 AS session_end_ms, count(*) AS messages,
       CAST(sum(quantity) AS BIGINT) AS total, last(quantity ORDER BY {_ORD}) AS last_quantity
FROM sessioned GROUP BY id, session"""


def _events_idle_sql(amount: str, out: str) -> str:
    return EVENT_MESSAGES_CTE + f"""
, scanned AS (
  SELECT id, ts_ms, lead(ts_ms) OVER w AS nxt,
         CAST(sum({amount}) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS {out}
  FROM msgs WINDOW w AS (PARTITION BY id ORDER BY {_ORD})
)
SELECT id, ts_ms + 21600000 AS fired_at_ms, {out} FROM scanned WHERE nxt IS NULL OR nxt > ts_ms + 21600000"""


EVENTS_IDLE_SUMS_SQL = _events_idle_sql("quantity", "total")
EVENTS_COUNT_ON_IDLE_SQL = _events_idle_sql("1", "messages")
