"""Jobs with sinks: ingestion, relays, serving maps and stream jobs over the landed topic records.

Each function runs its job in a fresh run folder under the session's
checkpoint folder and returns what the job's sink holds afterwards, read back
as a DataFrame. The stream jobs read the `topic_records` files of `root` as a
stream; starting the same job again with the same run folder resumes it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import lateness as LT
from keyflux.operators import messages as M
from keyflux.operators import serving as SV
from keyflux.operators import windows as W
from keyflux.plans import feed, keyed, markers
from keyflux.plans import common
from keyflux.plans.common import DECODED_RECORDS_SQL, messages, records, ts_from_ms_sql
from keyflux.sources.keyed_table import KeyedTable
from keyflux.sources.topics import read_published, to_console, write_topic
from keyflux.streaming import jobs as J
from keyflux.streaming import totals as ST
from keyflux.streaming.runner import new_run

TOPIC_FILES = "topic_records.parquet"
log = logging.getLogger(__name__)


def ingest_validated_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest job: typed messages table plus a quarantine of rejected records, by UTC date."""
    return J.ingest_validated_messages(spark, root, new_run(spark, "ingest_validated_messages"), glob=TOPIC_FILES)


def filter_relay(spark: SparkSession, root: str, threshold: int = 500) -> DataFrame:
    """Relay job: messages above `threshold`, re-encoded and published to an output topic."""
    run = new_run(spark, "filter_relay")
    target = run.output("published")
    write_topic(J.relay_filtered(records(spark, root), threshold), target)
    return read_published(spark, target).select(*M.MESSAGE_KEY, "value")


def windowed_sum_relay(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Window job: per id and 60-second window, the sum published as a payload string.

    The payload omits the window bounds, which stay columns of the published
    records. The published records also go to the console.
    """
    run = new_run(spark, "windowed_sum_relay")
    target = run.output("published")
    sums = W.tumbling_sum(messages(spark, root), size_ms=size_ms)
    published = J.publish_payloads(sums, "id", "total").select("id", "window_start", "window_end", "value")
    write_topic(published, target)
    out = read_published(spark, target).select("id", "window_start", "window_end", "value")
    to_console(out)
    return out


def late_window_corrections(
    spark: SparkSession, root: str, size_ms: int = 60_000, delay_ms: int = 0
) -> DataFrame:
    """Correction job: windows summed before late messages arrived, published again with the complete sum."""
    target = new_run(spark, "late_window_corrections").output("published")
    corrections = LT.late_window_corrections(records(spark, root), size_ms, delay_ms)
    published = J.publish_payloads(corrections, "id", "corrected_total")
    write_topic(published, target)
    return read_published(spark, target, published.schema).drop("value")


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay job: quarantined records decoded again with names in any case and other fields ignored.

    The quarantine is the table that an ingest of the landed records leaves.
    """
    ingest = new_run(spark, "quarantine_replay_ingest")
    J.ingest_validated_messages(spark, root, ingest, glob=TOPIC_FILES)
    return J.replay_quarantine(spark, J.read_ingested(spark, ingest, "quarantine"), new_run(spark, "quarantine_replay"))


def totals_to_map(spark: SparkSession, root: str) -> DataFrame:
    """Serving job: each id's latest running total, one row per id."""
    return ST.totals_to_map(spark, root, new_run(spark, "totals_to_map"), glob=TOPIC_FILES)


def window_sums_to_map(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Serving job: per id, the sum of its latest non-empty window, earlier windows overwritten."""
    run = new_run(spark, "window_sums_to_map")
    table = KeyedTable(spark, run.output("table"), "id int, window_start timestamp, total long", ["id"])
    tap = Observation("window_sums_to_map")
    msgs = M.observe_messages(messages(spark, root), tap)
    sums = W.tumbling_sum(msgs, size_ms=size_ms)
    latest = SV.latest_per_key(sums, "id", "window_start", ["window_start", "total"])
    table.upsert(latest, 0)
    served = table.read()
    log.info("window_sums_to_map holds %d entries of %s", served.count(), tap.get)
    return served


def map_lookup(spark: SparkSession, root: str, map_name: str = "totals", keys=None) -> DataFrame:
    """Entries of a serving-map snapshot, all or for the given keys."""
    return SV.map_lookup(common.table(spark, root, "kv_snapshot"), map_name, keys)


def merge_totals_into_map(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the per-id totals of the landed feed into the snapshot's totals map, and write the result."""
    totals = messages(spark, root).groupBy("id").agg(F.sum(F.col("quantity").cast("long")).alias("total"))
    entries = SV.map_lookup(common.table(spark, root, "kv_snapshot"), "totals")
    merged = SV.merge_into_map(entries, totals)
    run = new_run(spark, "merge_totals_into_map")
    merged.write.mode("overwrite").parquet(run.output("map"))
    return spark.read.parquet(run.output("map"))


def stream_filter_relay(spark: SparkSession, root: str) -> DataFrame:
    """Streaming relay of messages above 500, published per micro-batch."""
    return J.stream_filter_relay(spark, root, new_run(spark, "stream_filter_relay"), glob=TOPIC_FILES)


def stream_tumbling_sums(spark: SparkSession, root: str) -> DataFrame:
    """Streaming 60-second sums per id with a 3-hour watermark, drained at the end of input."""
    return J.stream_tumbling_sums(spark, root, new_run(spark, "stream_tumbling_sums"), glob=TOPIC_FILES)


def stream_closed_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Streaming 30-second sums per id, only for windows the final watermark has closed."""
    return ST.stream_closed_window_sums(spark, root, new_run(spark, "stream_closed_window_sums"), glob=TOPIC_FILES)


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Streaming event-time sessions per id (5 ms gap, 3-hour watermark), drained at the end."""
    return J.stream_session_windows(spark, root, new_run(spark, "stream_session_windows"), glob=TOPIC_FILES)


def stream_window_sums_to_map(spark: SparkSession, root: str) -> DataFrame:
    """Streaming serving table of each id's latest 60-second window sum."""
    return J.stream_window_sums_to_map(spark, root, new_run(spark, "stream_window_sums_to_map"), glob=TOPIC_FILES)


def stream_dropped_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The messages that a window job and an idle report with a 3-hour delay drop as late, with the job's name."""
    runs = {job: new_run(spark, f"stream_dropped_late_rows_{job}") for job in ("windows", "idle")}
    return ST.dropped_late_messages(spark, root, runs, glob=TOPIC_FILES)


def stream_arrival_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Streaming relay of sums per id and 60 seconds of arrival time, in which no message is late."""
    return ST.stream_arrival_window_sums(spark, root, new_run(spark, "stream_arrival_window_sums"), glob=TOPIC_FILES)


def stream_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming alerts for ids whose 60-second sum closes far above their own recent level."""
    return ST.stream_spike_alerts(spark, root, new_run(spark, "stream_spike_alerts"), glob=TOPIC_FILES)


def stream_cumulative_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Streaming sums per id carried across 60-second windows, each appended once it has closed."""
    return ST.stream_cumulative_window_sum(spark, root, new_run(spark, "stream_cumulative_window_sum"), glob=TOPIC_FILES)


def stream_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-message running totals per id."""
    return ST.stream_running_totals(spark, root, new_run(spark, "stream_running_totals"), glob=TOPIC_FILES)


def checkpointed_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stateful job publishing per-message running totals as payload strings."""
    return ST.checkpointed_running_totals(spark, root, new_run(spark, "checkpointed_running_totals"), glob=TOPIC_FILES)


def stream_capped_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming running totals capped at 10 after more than 10 seconds of silence."""
    return ST.stream_capped_totals(spark, root, new_run(spark, "stream_capped_totals"), glob=TOPIC_FILES)


def stream_idle_sums(spark: SparkSession, root: str) -> DataFrame:
    """Streaming idle report: lifetime quantity sum after 10 seconds of silence."""
    return ST.stream_idle_reports(spark, root, new_run(spark, "stream_idle_sums"), 10_000, count=False, glob=TOPIC_FILES)


def stream_idle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming idle report: lifetime message count after 30 seconds of silence."""
    return ST.stream_idle_reports(spark, root, new_run(spark, "stream_idle_counts"), 30_000, count=True, glob=TOPIC_FILES)


def stream_start_end_durations(spark: SparkSession, root: str) -> DataFrame:
    """Streaming START/END matching with a four-hour expiry."""
    return J.stream_start_end_durations(
        spark, root, new_run(spark, "stream_start_end_durations"), glob="marker_events.parquet"
    )


def stream_terminated_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming playback sessions closed by end events or 5 seconds of inactivity."""
    return J.stream_terminated_sessions(
        spark, root, new_run(spark, "stream_terminated_sessions"), glob="playback_events.parquet"
    )


# Reference SQL (DuckDB) for the jobs above, checked against them by the tests.
# A stream that reads the whole table as one micro-batch drops nothing, so its
# result equals the batch report's.
_W = "WITH " + DECODED_RECORDS_SQL

INGEST_VALIDATED_MESSAGES_SQL = feed.PARSE_MESSAGES_SQL
FILTER_RELAY_SQL = _W + """
SELECT topic, src_partition, src_offset, pos,
       '[{"Id": "' || id || '","Quantity": "' || quantity || '"}]' AS value
FROM messages WHERE quantity > 500"""
STREAM_FILTER_RELAY_SQL = FILTER_RELAY_SQL

WINDOWED_SUM_RELAY_SQL = _W + keyed._window_sql(60_000) + f"""
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 60000')} AS window_end,
       '[{{"Id": "' || id || '","Quantity": "' || total || '"}}]' AS value
FROM sums"""

LATE_WINDOW_CORRECTIONS_SQL = _W + f"""
, seen AS (
  SELECT topic, src_partition, src_offset,
         max(epoch_ms(ts)) OVER (PARTITION BY topic, src_partition ORDER BY src_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM records
), placed AS (
  SELECT id, quantity, start_ms, coalesce(start_ms + 60000 <= wm, false) AS late
  FROM (SELECT *, 60000 * CAST(floor(epoch_ms(ts) / 60000.0) AS BIGINT) AS start_ms FROM messages)
  JOIN seen USING (topic, src_partition, src_offset)
)
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 60000')} AS window_end,
       CAST(sum(quantity) FILTER (NOT late) AS BIGINT) AS published_total,
       count(*) FILTER (late) AS late_messages, CAST(sum(quantity) AS BIGINT) AS corrected_total
FROM placed GROUP BY id, start_ms HAVING count(*) FILTER (late) > 0"""

TOTALS_TO_MAP_SQL = _W + """
SELECT id, CAST(sum(quantity) AS BIGINT) AS total FROM messages GROUP BY id"""

WINDOW_SUMS_TO_MAP_SQL = _W + keyed._window_sql(60_000) + f"""
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, total FROM sums
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_ms DESC) = 1"""
STREAM_WINDOW_SUMS_TO_MAP_SQL = WINDOW_SUMS_TO_MAP_SQL

MAP_LOOKUP_SQL = """
SELECT entry_key, entry_value, written_at FROM kv_snapshot WHERE map_name = 'totals'"""

MERGE_TOTALS_INTO_MAP_SQL = _W + """
, totals AS (SELECT id, CAST(sum(quantity) AS BIGINT) AS total FROM messages GROUP BY id),
entries AS (SELECT entry_key, entry_value FROM kv_snapshot WHERE map_name = 'totals')
SELECT coalesce(e.entry_key, t.id) AS entry_key, coalesce(t.total, e.entry_value) AS entry_value,
       CASE WHEN t.total IS NOT NULL THEN 'feed' ELSE 'snapshot' END AS source
FROM entries e FULL OUTER JOIN totals t ON t.id = e.entry_key"""

CHECKPOINTED_RUNNING_TOTALS_SQL = "WITH totals AS (" + keyed.RUNNING_TOTAL_SQL + """)
SELECT topic, src_partition, src_offset, pos,
       '[{"Id": "' || id || '","Quantity": "' || total || '"}]' AS value
FROM totals"""

STREAM_SPIKE_ALERTS_SQL = _W + keyed._window_sql(60_000) + f"""
, judged AS (
  SELECT *, list_sort(list(total) OVER (PARTITION BY id ORDER BY start_ms ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)) AS nine
  FROM sums
)
SELECT id, {ts_from_ms_sql('start_ms')} AS window_start, {ts_from_ms_sql('start_ms + 60000')} AS window_end, total,
       greatest(nine[5], 0) AS baseline
FROM judged WHERE len(nine) = 9 AND total > 10 * greatest(nine[5], 0)"""
STREAM_CUMULATIVE_WINDOW_SUM_SQL = keyed.CUMULATIVE_WINDOW_SUM_SQL
STREAM_RUNNING_TOTALS_SQL = keyed.RUNNING_TOTAL_SQL
STREAM_CAPPED_TOTALS_SQL = keyed.CAPPED_RUNNING_TOTAL_SQL
STREAM_IDLE_SUMS_SQL = keyed.SUM_ON_IDLE_SQL
STREAM_IDLE_COUNTS_SQL = keyed.COUNT_ON_IDLE_SQL
STREAM_TUMBLING_SUMS_SQL = keyed.TUMBLING_SUM_SQL
STREAM_SESSION_WINDOWS_SQL = keyed.SESSION_WINDOWS_SQL
STREAM_CLOSED_WINDOW_SUMS_SQL = keyed.CLOSED_WINDOW_SUMS_SQL.replace(
    "<= (SELECT max(epoch_ms(ts)) FROM messages)", "<= (SELECT max(epoch_ms(ts)) FROM messages) - 10800000"
)
STREAM_START_END_DURATIONS_SQL = markers.START_END_DURATIONS_SQL
STREAM_TERMINATED_SESSIONS_SQL = markers.TERMINATED_SESSIONS_SQL


def stream_session_updates(spark: SparkSession, root: str) -> DataFrame:
    """Streaming session job: updates at once, final and closed rows as event time passes."""
    return J.stream_session_updates(spark, root, new_run(spark, "stream_session_updates"), glob=TOPIC_FILES)


def stream_emit_on_change(spark: SparkSession, root: str) -> DataFrame:
    """Streaming emit-on-change over the session job's update and final values."""
    return J.stream_emit_on_change(spark, root, new_run(spark, "stream_emit_on_change"), glob=TOPIC_FILES)


STREAM_SESSION_UPDATES_SQL = keyed.SESSION_UPDATES_SQL
STREAM_EMIT_ON_CHANGE_SQL = keyed.EMIT_ON_CHANGE_SQL
