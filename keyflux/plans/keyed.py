"""Keyed aggregates of the decoded messages: totals, windows, idle reports and sessions.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; defaults are the feed jobs' intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.payload import format_payload
from keyflux.operators import sessions as S
from keyflux.operators import totals as T
from keyflux.operators import windows as W
from keyflux.operators.messages import parse_messages
from keyflux.operators.offsets import first_sends
from keyflux.plans.common import DECODED_RECORDS_SQL, day_sql, messages, shown, table, ts_from_ms_sql
from keyflux.session import materialize

POSITIONED = ["topic", "src_partition", "src_offset", "pos", "id", "ts", "quantity"]


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative quantity per id, one row per message."""
    return T.running_total(messages(spark, root)).select(*POSITIONED, "total")


def tumbling_sum(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Quantity sum per id per tumbling window."""
    return W.tumbling_sum(messages(spark, root), size_ms=size_ms).select("id", "window_start", "window_end", "total")


def cumulative_window_sum(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Per id and window, all the id's quantity up to the window's end."""
    return W.cumulative_window_sum(messages(spark, root), size_ms=size_ms).select(
        "id", "window_start", "window_end", "total"
    )


def closed_window_sums(spark: SparkSession, root: str, size_ms: int = 30_000, delay_ms: int = 0) -> DataFrame:
    """Window sums of the windows the watermark has closed, also printed to the console as payloads."""
    closed = W.closed_window_sums(messages(spark, root), size_ms=size_ms, delay_ms=delay_ms)
    return shown(
        closed.select("id", "window_start", "window_end", "total"),
        lambda rows: rows.select(format_payload(F.col("id"), F.col("total")).alias("value")),
    )


def sum_on_idle(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """An id's lifetime quantity sum each time it falls silent."""
    return T.sum_on_idle(messages(spark, root), gap_ms=gap_ms)


def count_on_idle(spark: SparkSession, root: str, gap_ms: int = 30_000) -> DataFrame:
    """An id's lifetime message count each time it falls silent, also printed to the console."""
    return shown(T.count_on_idle(messages(spark, root), gap_ms=gap_ms))


def capped_running_total(spark: SparkSession, root: str, gap_ms: int = 10_000, cap: int = 10) -> DataFrame:
    """Running total whose carried sum is capped after a silence, also printed to the console."""
    return shown(T.capped_running_total(messages(spark, root), gap_ms=gap_ms, cap=cap).select(*POSITIONED, "total"))


def count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every depot count of an id against its previous count and the moves between, to find missing stock.

    A message that was sent twice counts once.
    """
    sends = first_sends(table(spark, root, "topic_records").where(F.col("topic").isin("depot-counts", "stock-moves")))
    return T.count_reconciliation(parse_messages(sends, dedupe=False))


def session_windows(spark: SparkSession, root: str, gap_ms: int = 5) -> DataFrame:
    """Event-time sessions per id with count, sum and last quantity."""
    return S.session_windows(messages(spark, root), gap_ms=gap_ms)


def session_length_distribution(
    spark: SparkSession, root: str, gaps: Sequence[int] = (5, 10_000, 30_000)
) -> DataFrame:
    """Per session gap and day, quantiles of session length and of messages per session.

    Shows how long state is held for each gap, to size the gap and the state retention of
    session jobs. A quantile is a value that occurs; a session counts on the day it starts.
    """
    decoded = materialize(messages(spark, root))
    sessions = reduce(
        DataFrame.union, (S.session_windows(decoded, gap_ms=gap).withColumn("gap_ms", F.lit(gap).cast("long")) for gap in gaps)
    )
    length = F.unix_millis("session_end") - F.unix_millis("session_start")
    rows = sessions.select("gap_ms", F.to_date("session_start").alias("day"), length.alias("length_ms"), "messages")
    quantiles = [
        F.expr(f"CAST(percentile_disc({p / 100}) WITHIN GROUP (ORDER BY {name}) AS BIGINT)").alias(f"{name}_p{p}")
        for name in ("length_ms", "messages")
        for p in (50, 90, 99)
    ]
    tops = [F.max(name).cast("long").alias(f"{name}_max") for name in ("length_ms", "messages")]
    columns = [*quantiles[:3], tops[0], *quantiles[3:], tops[1]]
    return rows.groupBy("gap_ms", "day").agg(F.count("*").alias("sessions"), *columns)


def session_updates(spark: SparkSession, root: str, gap_ms: int = 5, lateness_ms: int = 5) -> DataFrame:
    """Update, final and closed emissions of the session job."""
    return S.session_updates(messages(spark, root), gap_ms=gap_ms, lateness_ms=lateness_ms)


def emit_on_change(spark: SparkSession, root: str, initial: int = 0) -> DataFrame:
    """The session job's update and final values, passed on only when they change."""
    return S.emit_on_change(S.session_updates(messages(spark, root), keep_pieces=True), initial=initial)


# Reference SQL (DuckDB) for the reports above, checked against them by the tests.
_W = "WITH " + DECODED_RECORDS_SQL
_ORDER = "ts, topic, src_partition, src_offset, pos"


def _window_sql(size_ms: int) -> str:
    return f"""
, windowed AS (
  SELECT id, quantity, CAST(floor(epoch_ms(ts) / {size_ms}.0) AS BIGINT) * {size_ms} AS start_ms FROM messages
), sums AS (
  SELECT id, start_ms, CAST(sum(quantity) AS BIGINT) AS total FROM windowed GROUP BY id, start_ms
)"""


RUNNING_TOTAL_SQL = _W + f"""
SELECT topic, src_partition, src_offset, pos, id, ts, quantity,
       CAST(sum(quantity) OVER (PARTITION BY id ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM messages"""

TUMBLING_SUM_SQL = _W + _window_sql(60_000) + f"""
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 60000')} AS window_end, total
FROM sums"""

CUMULATIVE_WINDOW_SUM_SQL = _W + _window_sql(60_000) + f"""
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 60000')} AS window_end,
       CAST(sum(total) OVER (PARTITION BY id ORDER BY start_ms ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM sums"""

CLOSED_WINDOW_SUMS_SQL = _W + _window_sql(30_000) + f"""
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 30000')} AS window_end, total
FROM sums WHERE start_ms + 30000 <= (SELECT max(epoch_ms(ts)) FROM messages)"""


def _idle_sql(gap_ms: int, amount: str, out: str) -> str:
    return _W + f"""
, scanned AS (
  SELECT id, ts, lead(ts) OVER w AS nxt,
         CAST(sum({amount}) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS {out}
  FROM messages WINDOW w AS (PARTITION BY id ORDER BY {_ORDER})
)
SELECT id, {ts_from_ms_sql(f'epoch_ms(ts) + {gap_ms}')} AS fired_at, {out}
FROM scanned WHERE nxt IS NULL OR epoch_ms(nxt) > epoch_ms(ts) + {gap_ms}"""


SUM_ON_IDLE_SQL = _idle_sql(10_000, "quantity", "total")
COUNT_ON_IDLE_SQL = _idle_sql(30_000, "1", "messages")

# The capped total as a plain sequential fold per id (recursive CTE).
CAPPED_RUNNING_TOTAL_SQL = "WITH RECURSIVE " + DECODED_RECORDS_SQL + f"""
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS n,
         epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY id ORDER BY {_ORDER})) AS step
  FROM messages
), fold AS (
  SELECT id, n, CAST(quantity AS BIGINT) AS s FROM numbered WHERE n = 1
  UNION ALL
  SELECT m.id, m.n,
         CASE WHEN m.step > 10000 THEN least(f.s, 10) ELSE f.s END + m.quantity
  FROM fold f JOIN numbered m ON m.id = f.id AND m.n = f.n + 1
)
SELECT topic, src_partition, src_offset, pos, m.id, ts, quantity, f.s AS total
FROM numbered m JOIN fold f ON f.id = m.id AND f.n = m.n"""

_SESSIONS_SQL = _W + f"""
, stepped AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 5 THEN 1 ELSE 0 END AS starts
  FROM messages WINDOW w AS (PARTITION BY id ORDER BY {_ORDER})
), sessioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS session
  FROM stepped
), sessions AS (
  SELECT id, session, min(ts) AS session_start, max(ts) AS last_ts, count(*) AS messages,
         CAST(sum(quantity) AS BIGINT) AS total, last(quantity ORDER BY {_ORDER}) AS last_quantity
  FROM sessioned GROUP BY id, session
)"""

SESSION_WINDOWS_SQL = _SESSIONS_SQL + f"""
SELECT id, session_start, {ts_from_ms_sql('epoch_ms(last_ts) + 5')} AS session_end, messages, total, last_quantity
FROM sessions"""

SESSION_LENGTH_DISTRIBUTION_SQL = "WITH " + DECODED_RECORDS_SQL + f"""
, spaced AS (
  SELECT gap_ms, id, epoch_ms(ts) AS ms,
         epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY gap_ms, id ORDER BY ts) AS silence
  FROM messages, (SELECT unnest([5, 10000, 30000]) AS gap_ms)
), numbered AS (
  SELECT *, sum(CASE WHEN silence <= gap_ms THEN 0 ELSE 1 END)
            OVER (PARTITION BY gap_ms, id ORDER BY ms, silence DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
  FROM spaced
), sessions AS (
  SELECT gap_ms, {day_sql(ts_from_ms_sql('min(ms)'))} AS day, max(ms) + gap_ms - min(ms) AS length_ms, count(*) AS messages
  FROM numbered GROUP BY gap_ms, id, session
), ranked AS (
  SELECT *, cume_dist() OVER (PARTITION BY gap_ms, day ORDER BY length_ms) AS l,
         cume_dist() OVER (PARTITION BY gap_ms, day ORDER BY messages) AS m
  FROM sessions
)
SELECT CAST(gap_ms AS BIGINT) AS gap_ms, day, count(*) AS sessions,
       min(length_ms) FILTER (l >= 0.5) AS length_ms_p50, min(length_ms) FILTER (l >= 0.9) AS length_ms_p90,
       min(length_ms) FILTER (l >= 0.99) AS length_ms_p99, max(length_ms) AS length_ms_max,
       min(messages) FILTER (m >= 0.5) AS messages_p50, min(messages) FILTER (m >= 0.9) AS messages_p90,
       min(messages) FILTER (m >= 0.99) AS messages_p99, max(messages) AS messages_max
FROM ranked GROUP BY gap_ms, day"""

SESSION_UPDATES_SQL = _SESSIONS_SQL + f"""
, emitted AS (
  SELECT m.id, s.session_start, 'update' AS kind, m.ts AS emitted_at, m.quantity AS value,
         m.topic, m.src_partition, m.src_offset, m.pos
  FROM sessioned m JOIN sessions s ON s.id = m.id AND s.session = m.session
  UNION ALL
  SELECT id, session_start, 'final', {ts_from_ms_sql('epoch_ms(last_ts) + 4')}, last_quantity,
         NULL, NULL, NULL, NULL FROM sessions
  UNION ALL
  SELECT id, session_start, 'closed', {ts_from_ms_sql('epoch_ms(last_ts) + 9')}, NULL,
         NULL, NULL, NULL, NULL FROM sessions
)
SELECT id, session_start, kind, emitted_at, CAST(value AS INTEGER) AS value, topic,
       CAST(src_partition AS INTEGER) AS src_partition, CAST(src_offset AS BIGINT) AS src_offset,
       CAST(pos AS INTEGER) AS pos
FROM emitted"""

EMIT_ON_CHANGE_SQL = "WITH updates AS (" + SESSION_UPDATES_SQL + """
), ordered AS (
  SELECT *, lag(value) OVER (PARTITION BY id ORDER BY emitted_at, CASE kind WHEN 'update' THEN 0 ELSE 1 END,
                                                      topic, src_partition, src_offset, pos) AS prev
  FROM updates WHERE kind IN ('update', 'final')
)
SELECT id, emitted_at, kind, value, topic, src_partition, src_offset, pos
FROM ordered WHERE value IS DISTINCT FROM coalesce(prev, 0)"""


COUNT_RECONCILIATION_SQL = _W + """
, sends AS (
  SELECT topic, src_partition, src_offset FROM records WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key, value, ts ORDER BY src_partition, src_offset) = 1
), kept AS (
  SELECT m.*, m.topic = 'depot-counts' AS is_count FROM messages m JOIN sends USING (topic, src_partition, src_offset)
  WHERE m.topic IN ('depot-counts', 'stock-moves')
), summed AS (
  SELECT *, coalesce(sum(quantity) FILTER (NOT is_count) OVER w, 0) AS moved, count(*) FILTER (NOT is_count) OVER w AS moves
  FROM kept WINDOW w AS (PARTITION BY id ORDER BY ts, topic, src_partition, src_offset, pos ROWS UNBOUNDED PRECEDING)
), paired AS (
  SELECT *, lag(quantity) OVER w AS previous, coalesce(lag(moved) OVER w, 0) AS moved_before, coalesce(lag(moves) OVER w, 0) AS moves_before
  FROM summed WHERE is_count WINDOW w AS (PARTITION BY id ORDER BY ts, topic, src_partition, src_offset, pos)
)
SELECT src_partition, src_offset, pos, id, ts, quantity AS counted, previous AS previous_counted, moves - moves_before AS moves,
       CAST(moved - moved_before AS BIGINT) AS moved, CAST(quantity - previous - (moved - moved_before) AS BIGINT) AS difference
FROM paired"""
