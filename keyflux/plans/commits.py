"""Reports over the consumer groups' commit log, alone and against the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import messages as M
from keyflux.operators import offsets as O
from keyflux.operators import repartition as R
from keyflux.plans.common import DECODED_RECORDS_SQL, day_sql, records, table
from keyflux.sources.tables import read_written
from keyflux.streaming.runner import StreamRun, new_run


def offset_resets(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards, and by how much."""
    return O.offset_resets(table(spark, root, "consumer_offsets"))


def commit_gaps(spark: SparkSession, root: str, max_gap_ms: int = 2 * 3_600_000) -> DataFrame:
    """Stretches longer than `max_gap_ms` in which a group committed nothing for a partition."""
    return O.commit_gaps(table(spark, root, "consumer_offsets"), max_gap_ms)


def reprocessed_after_reset(spark: SparkSession, root: str) -> DataFrame:
    """Per backward reset: landed records and messages the group reads a second time."""
    resets = O.offset_resets(table(spark, root, "consumer_offsets"))
    return O.reprocessed_after_reset(resets, records(spark, root))


def commit_lag_timeline(spark: SparkSession, root: str) -> DataFrame:
    """At every commit, the records the group had yet to read, and what had piled up since its previous commit."""
    return O.commit_lag_timeline(table(spark, root, "consumer_offsets"), records(spark, root))


def group_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Per group, topic and day, how long records waited until they were read, and how many still wait."""
    return O.group_wait_times(table(spark, root, "consumer_offsets"), records(spark, root))


def partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition: latest commit, log end, and records still to read."""
    distinct = records(spark, root).select(*O.PARTITION, "src_offset")
    return O.partition_lag(table(spark, root, "consumer_offsets"), distinct)


def resume_from_committed_offsets(spark: SparkSession, root: str, group: str = "totals-writer") -> DataFrame:
    """Per-id totals over the records a restarted group has not processed yet.

    Reading starts at the committed offsets. The totals are written first, and then the group's new
    commits, in a folder beside them.
    """
    return resume_group(spark, table(spark, root, "topic_records"), table(spark, root, "consumer_offsets"), group, new_run(spark, "resume"))


def resume_group(spark: SparkSession, landed: DataFrame, offsets: DataFrame, group: str, run: StreamRun) -> DataFrame:
    """Total the group's pending records into `run`'s `totals`, then write its new positions to `commits`."""
    pending = M.dedupe_records(O.pending_records(landed, offsets, group))
    totals = M.parse_messages(pending, dedupe=False).groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("quantity").cast("long")).alias("total")
    )
    totals.write.parquet(run.output("totals"))
    commits = pending.groupBy(*O.PARTITION).agg((F.max("src_offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "*", F.current_timestamp().alias("commit_ts"), F.lit("").alias("metadata")
    )
    commits.write.parquet(run.output("commits"))
    return read_written(spark, run.output("totals"), totals.schema)


def repartition_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every record in a topic of twice as many partitions, with each key in one of them.

    The moved records are written first, and then where each group goes on reading.
    """
    return move_topics(spark, records(spark, root), table(spark, root, "consumer_offsets"), new_run(spark, "repartition"))


def move_topics(spark: SparkSession, landed: DataFrame, offsets: DataFrame, run: StreamRun) -> DataFrame:
    """Write the moved records to `run`'s `records`, and the groups' new positions to `positions`."""
    moved = R.move_records(landed)
    moved.write.parquet(run.output("records"))
    written = read_written(spark, run.output("records"), moved.schema)
    R.moved_positions(written, offsets).write.parquet(run.output("positions"))
    return written


# Reference SQL (DuckDB) for the reports above, checked against them by the tests.
_COMMITS_SQL = """
commits AS (
  SELECT DISTINCT group_id, topic, src_partition, commit_ts, committed_offset FROM consumer_offsets
), ordered AS (
  SELECT *, lag(committed_offset) OVER w AS previous_offset,
         lead(commit_ts) OVER w AS next_ts, lead(committed_offset) OVER w AS next_offset
  FROM commits WINDOW w AS (PARTITION BY group_id, topic, src_partition ORDER BY commit_ts, committed_offset)
), resets AS (
  SELECT group_id, topic, src_partition, commit_ts, committed_offset, previous_offset,
         previous_offset - committed_offset AS rewound
  FROM ordered WHERE committed_offset < previous_offset
), latest AS (
  SELECT group_id, topic, src_partition, committed_offset, commit_ts FROM commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, src_partition
                             ORDER BY commit_ts DESC, committed_offset DESC) = 1
)"""

OFFSET_RESETS_SQL = "WITH " + _COMMITS_SQL + """
SELECT * FROM resets"""

COMMIT_GAPS_SQL = "WITH " + _COMMITS_SQL + """
SELECT group_id, topic, src_partition, commit_ts AS gap_start, next_ts AS gap_end,
       epoch_ms(next_ts) - epoch_ms(commit_ts) AS gap_ms, committed_offset AS offset_before, next_offset AS offset_after
FROM ordered WHERE epoch_ms(next_ts) - epoch_ms(commit_ts) > 7200000"""

REPROCESSED_AFTER_RESET_SQL = "WITH " + DECODED_RECORDS_SQL + ", " + _COMMITS_SQL + """
SELECT r.group_id, r.topic, r.src_partition, r.commit_ts, r.committed_offset,
       count(d.src_offset) AS records,
       CAST(coalesce(sum(CASE WHEN d.reason IS NULL THEN len(d.els) ELSE 0 END), 0) AS BIGINT) AS messages
FROM resets r LEFT JOIN decoded d
  ON d.topic = r.topic AND d.src_partition = r.src_partition
 AND d.src_offset >= r.committed_offset AND d.src_offset < r.previous_offset
GROUP BY ALL"""

PARTITION_LAG_SQL = "WITH " + DECODED_RECORDS_SQL + ", " + _COMMITS_SQL + """
, ends AS (SELECT topic, src_partition, max(src_offset) + 1 AS log_end FROM records GROUP BY ALL)
SELECT l.group_id, l.topic, l.src_partition, l.committed_offset, l.commit_ts, e.log_end,
       (SELECT count(*) FROM records r WHERE r.topic = l.topic AND r.src_partition = l.src_partition
                                        AND r.src_offset >= l.committed_offset) AS behind
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e.src_partition = l.src_partition"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = "WITH " + DECODED_RECORDS_SQL + ", " + _COMMITS_SQL + """
, pending AS (
  SELECT m.* FROM messages m
  LEFT JOIN (SELECT * FROM latest WHERE group_id = 'totals-writer') l
    ON l.topic = m.topic AND l.src_partition = m.src_partition
  WHERE l.committed_offset IS NULL OR m.src_offset >= l.committed_offset
)
SELECT id, count(*) AS messages, CAST(sum(quantity) AS BIGINT) AS total FROM pending GROUP BY id"""

COMMIT_LAG_TIMELINE_SQL = "WITH " + DECODED_RECORDS_SQL + ", " + _COMMITS_SQL + """
, landed AS (
  SELECT topic, src_partition, src_offset,
         max(ts) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS arrived
  FROM records
)
SELECT o.group_id, o.topic, o.src_partition, o.commit_ts, o.committed_offset,
       count(l.src_offset) FILTER (l.src_offset >= o.committed_offset) AS behind,
       CASE WHEN o.previous_offset IS NOT NULL
            THEN count(l.src_offset) FILTER (l.src_offset >= o.previous_offset) END AS behind_before
FROM ordered o LEFT JOIN landed l
  ON l.topic = o.topic AND l.src_partition = o.src_partition AND l.arrived <= o.commit_ts
GROUP BY o.group_id, o.topic, o.src_partition, o.commit_ts, o.committed_offset, o.previous_offset"""


GROUP_WAIT_TIMES_SQL = "WITH " + DECODED_RECORDS_SQL + f"""
, landed AS (
  SELECT topic, src_partition, src_offset, max(ts) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS arrived
  FROM records
), waits AS (
  SELECT g.group_id, l.topic, {day_sql('l.arrived')} AS day,
         (SELECT min(epoch_ms(c.commit_ts)) FROM consumer_offsets c
          WHERE c.group_id = g.group_id AND c.topic = l.topic AND c.src_partition = l.src_partition
            AND c.committed_offset > l.src_offset) - epoch_ms(l.arrived) AS wait
  FROM landed l JOIN (SELECT DISTINCT group_id, topic FROM consumer_offsets) g ON g.topic = l.topic
)
SELECT group_id, topic, day, count(*) AS records, count(*) - count(wait) AS waiting,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY wait) AS wait_ms_p50,
       percentile_disc(0.99) WITHIN GROUP (ORDER BY wait) AS wait_ms_p99, max(wait) AS wait_ms_max
FROM waits GROUP BY group_id, topic, day"""


# Murmur2 in numbers below 2^32: 1540483477 is its factor and 2538058380 its seed.
REPARTITION_TOPIC_SQL = """
WITH records AS (
  SELECT DISTINCT ON (topic, src_partition, src_offset) topic, src_partition, src_offset, ts, key, value FROM topic_records
), octets AS (
  SELECT DISTINCT key, list_transform(range(strlen(key)), lambda i: CAST('0x' || substr(hex(encode(key)), 2 * i + 1, 2) AS BIGINT)) AS b
  FROM records WHERE key IS NOT NULL
), words AS (
  SELECT key, b, list_transform(range(len(b) // 4), lambda i:
           (b[4*i+1] + 256 * b[4*i+2] + 65536 * b[4*i+3] + 16777216 * b[4*i+4]) * 1540483477 % 4294967296) AS w,
         b[len(b) // 4 * 4 + 1 :] AS rest
  FROM octets
), body AS (
  SELECT key, rest, list_reduce(
           list_prepend(xor(2538058380, len(b)), list_transform(w, lambda k: xor(k, k >> 24) * 1540483477 % 4294967296)),
           lambda h, k: xor(h * 1540483477 % 4294967296, k)) AS h
  FROM words
), ended AS (
  SELECT key, CASE WHEN len(rest) = 0 THEN h ELSE
           xor(h, rest[1] + 256 * coalesce(rest[2], 0) + 65536 * coalesce(rest[3], 0)) * 1540483477 % 4294967296 END AS h
  FROM body
), mixed AS (
  SELECT key, xor(h, h >> 13) * 1540483477 % 4294967296 AS h FROM ended
), hashes AS (
  SELECT key, xor(h, h >> 15) % 2147483648 AS h FROM mixed
), sizes AS (
  SELECT topic, 2 * count(DISTINCT src_partition) AS n FROM records GROUP BY topic
), placed AS (
  SELECT r.*, CAST(coalesce(h.h, r.src_offset) % s.n AS INTEGER) AS new_partition,
         max(ts) OVER (PARTITION BY r.topic, src_partition ORDER BY src_offset) AS arrived
  FROM records r JOIN sizes s ON s.topic = r.topic LEFT JOIN hashes h ON h.key = r.key
)
SELECT topic, src_partition, src_offset, new_partition,
       row_number() OVER (PARTITION BY topic, new_partition ORDER BY arrived NULLS FIRST, src_partition, src_offset) - 1 AS new_offset,
       ts, key, value
FROM placed"""
