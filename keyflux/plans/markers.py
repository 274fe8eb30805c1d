"""Reports over unit markers and player events: START/END durations, pairing
audit and playback sessions. Rows that repeat a `seq` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflux.operators import markers as MK
from keyflux.operators import sessions as S
from keyflux.plans.common import table, ts_from_ms_sql


def marker_rows(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "marker_events").dropDuplicates(["seq"])


def playback_rows(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "playback_events").dropDuplicates(["seq"])


def start_end_durations(spark: SparkSession, root: str, timeout_ms: int = MK.FOUR_HOURS_MS) -> DataFrame:
    """Elapsed milliseconds from each key's pending START to the END that matches it."""
    return MK.start_end_durations(marker_rows(spark, root), timeout_ms=timeout_ms)


def marker_pairing_audit(spark: SparkSession, root: str, timeout_ms: int = MK.FOUR_HOURS_MS) -> DataFrame:
    """Every marker row labelled matched, replaced, expired, unmatched or ignored."""
    return MK.marker_pairing_audit(marker_rows(spark, root), timeout_ms=timeout_ms)


def open_units_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, how many units were between START and END at the same time, and for how long in sum."""
    return MK.open_units_per_hour(start_end_durations(spark, root))


def terminated_sessions(spark: SparkSession, root: str, timeout_ms: int = 5_000) -> DataFrame:
    """Playback sessions per device, ended by an end event or by inactivity."""
    return S.terminated_sessions(playback_rows(spark, root), timeout_ms=timeout_ms)


def playback_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per playback session, how long the device was playing, paused or buffering, to find poor connections."""
    return S.playback_quality(playback_rows(spark, root))


# Reference SQL (DuckDB) for the reports above, checked against them by the tests.
_PAIRS_SQL = """
WITH rows AS (SELECT DISTINCT ON (seq) seq, key, marker, ts FROM marker_events),
pairs AS (
  SELECT *, lag(marker) OVER w AS prev_marker, lag(ts) OVER w AS prev_ts,
         lead(marker) OVER w AS next_marker, lead(ts) OVER w AS next_ts
  FROM rows WHERE key IS NOT NULL AND marker IN ('START', 'END')
  WINDOW w AS (PARTITION BY key ORDER BY ts, seq)
)"""

START_END_DURATIONS_SQL = _PAIRS_SQL + """
SELECT key, prev_ts AS start_ts, ts AS end_ts, epoch_ms(ts) - epoch_ms(prev_ts) AS duration_ms
FROM pairs
WHERE marker = 'END' AND prev_marker = 'START' AND epoch_ms(ts) - epoch_ms(prev_ts) <= 14400000"""

OPEN_UNITS_PER_HOUR_SQL = f"""
WITH spans AS (
  SELECT epoch_ms(start_ts) AS s, epoch_ms(end_ts) AS e FROM ({START_END_DURATIONS_SQL}) WHERE duration_ms > 0
), hours AS (
  SELECT s, e, 3600000 * unnest(range(CAST(floor(s / 3600000.0) AS BIGINT),
                                      CAST(floor((e - 1) / 3600000.0) AS BIGINT) + 1)) AS h
  FROM spans
), clipped AS (SELECT h, greatest(s, h) AS s, least(e, h + 3600000) AS e FROM hours),
changes AS (SELECT h, s AS moment, 1 AS n FROM clipped UNION ALL SELECT h, e, -1 FROM clipped),
running AS (SELECT h, sum(n) OVER (PARTITION BY h ORDER BY moment) AS units FROM changes),
peaks AS (SELECT h, max(units) AS peak FROM running GROUP BY h)
SELECT {ts_from_ms_sql('h')} AS hour_start, CAST(any_value(peak) AS BIGINT) AS peak_open,
       CAST(sum(e - s) AS BIGINT) AS open_ms
FROM clipped JOIN peaks USING (h) GROUP BY h"""

MARKER_PAIRING_AUDIT_SQL = _PAIRS_SQL + """
SELECT seq, key, marker, ts,
       CASE WHEN marker = 'START' THEN
              CASE WHEN next_marker = 'END' AND epoch_ms(next_ts) - epoch_ms(ts) <= 14400000 THEN 'matched'
                   WHEN next_marker = 'START' AND epoch_ms(next_ts) - epoch_ms(ts) <= 14400000 THEN 'replaced'
                   ELSE 'expired' END
            WHEN prev_marker = 'START' AND epoch_ms(ts) - epoch_ms(prev_ts) <= 14400000 THEN 'matched'
            ELSE 'unmatched' END AS status
FROM pairs
UNION ALL
SELECT seq, key, marker, ts, 'ignored' FROM rows
WHERE key IS NULL OR marker IS NULL OR marker NOT IN ('START', 'END')"""

_PLAYBACK_SQL = """
WITH rows AS (SELECT DISTINCT ON (seq) seq, device_id, event, ts FROM playback_events),
flagged AS (
  SELECT *, coalesce(event IN ('Playback.Aborted', 'Playback.Completed', 'Playback.Error',
                               'Playback.StartAirplay', 'Playback.StartCasting'), false) AS is_end
  FROM rows
), stepped AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR lag(is_end) OVER w
                   OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 5000 THEN 1 ELSE 0 END AS starts
  FROM flagged WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
), sessioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session
  FROM stepped
)"""

TERMINATED_SESSIONS_SQL = _PLAYBACK_SQL + f"""
, sessions AS (
  SELECT device_id, session, min(ts) AS session_start, max(ts) AS last_ts, count(*) AS events,
         last(is_end ORDER BY ts, seq) AS ended
  FROM sessioned GROUP BY device_id, session
)
SELECT device_id, session_start,
       CASE WHEN ended THEN last_ts ELSE {ts_from_ms_sql('epoch_ms(last_ts) + 5000')} END AS session_end,
       events, CASE WHEN ended THEN 'end_event' ELSE 'timeout' END AS reason
FROM sessions"""


PLAYBACK_QUALITY_SQL = _PLAYBACK_SQL + """
, placed AS (
  SELECT *, CASE event WHEN 'Play' THEN 'playing' WHEN 'Resume' THEN 'playing' WHEN 'Pause' THEN 'paused'
                       WHEN 'Buffering' THEN 'buffering' END AS sets,
         epoch_ms(lead(ts) OVER (PARTITION BY device_id, session ORDER BY ts, seq)) - epoch_ms(ts) AS lasts
  FROM sessioned
), stated AS (
  SELECT *, coalesce(last_value(sets IGNORE NULLS) OVER (PARTITION BY device_id, session ORDER BY ts, seq
                                                        ROWS UNBOUNDED PRECEDING), 'unknown') AS state
  FROM placed
), changed AS (
  SELECT *, state = 'buffering' AND lag(state, 1, 'unknown') OVER (PARTITION BY device_id, session ORDER BY ts, seq) <> 'buffering' AS stall
  FROM stated
)
SELECT device_id, min(ts) AS session_start, max(event) FILTER (is_end) AS ended_by,
       CAST(coalesce(sum(lasts) FILTER (state = 'playing'), 0) AS BIGINT) AS playing_ms,
       CAST(coalesce(sum(lasts) FILTER (state = 'paused'), 0) AS BIGINT) AS paused_ms,
       CAST(coalesce(sum(lasts) FILTER (state = 'buffering'), 0) AS BIGINT) AS buffering_ms,
       CAST(coalesce(sum(lasts) FILTER (state = 'unknown'), 0) AS BIGINT) AS unknown_ms,
       count(*) FILTER (stall) AS stalls
FROM changed GROUP BY device_id, session"""
