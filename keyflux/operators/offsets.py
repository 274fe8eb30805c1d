"""Consumer-offset and landed-offset audits.

The commit log has one row per commit; repeated rows count once. Commits of a
(group_id, topic, src_partition) are ordered by (commit_ts, committed_offset).
A group's latest commit is the one with the greatest commit_ts (ties to the
greater offset); after a reset it can be lower than earlier commits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.functions import payload as P
from keyflux.operators.keyed_scan import keyed_scan
from keyflux.session import write_out

COMMIT_KEY = ["group_id", "topic", "src_partition"]
PARTITION = ["topic", "src_partition"]
COMMIT_ORDER = ["commit_ts", "committed_offset"]


def distinct_commits(offsets: DataFrame) -> DataFrame:
    """One row per commit; the metadata text does not identify a commit."""
    return offsets.dropDuplicates([*COMMIT_KEY, "commit_ts", "committed_offset"])


def offset_resets(offsets: DataFrame) -> DataFrame:
    """Commits whose offset is below the previous commit's: how far the group rewound."""
    commits = keyed_scan(
        distinct_commits(offsets), COMMIT_KEY, COMMIT_ORDER, prev={"previous_offset": F.col("committed_offset")}
    )
    return commits.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *COMMIT_KEY,
        "commit_ts",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"),
    )


def commit_gaps(offsets: DataFrame, max_gap_ms: int = 2 * 3_600_000) -> DataFrame:
    """Consecutive commits of a partition more than `max_gap_ms` apart."""
    commits = keyed_scan(
        distinct_commits(offsets),
        COMMIT_KEY,
        COMMIT_ORDER,
        nxt={"gap_end": F.col("commit_ts"), "offset_after": F.col("committed_offset")},
    )
    gap_ms = F.unix_millis("gap_end") - F.unix_millis("commit_ts")
    return commits.where(gap_ms > F.lit(max_gap_ms)).select(
        *COMMIT_KEY,
        F.col("commit_ts").alias("gap_start"),
        "gap_end",
        gap_ms.alias("gap_ms"),
        F.col("committed_offset").alias("offset_before"),
        "offset_after",
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition."""
    latest = F.max_by(
        F.struct("committed_offset", "commit_ts"), F.struct("commit_ts", "committed_offset")
    ).alias("_latest")
    return (
        offsets.groupBy(*COMMIT_KEY)
        .agg(latest)
        .select(*COMMIT_KEY, "_latest.committed_offset", "_latest.commit_ts")
    )


def running_counts(
    records: DataFrame, points: DataFrame, at: str, of: str, names: Mapping[str, Column], inclusive: bool = False
) -> DataFrame:
    """Add to `points` sums over the records of their partition whose `of` is below (or at) their `at`.

    `names` are the sums by name. Each record is read once, however many points lie behind it.
    """
    nothing = F.lit(None).cast(points.select(F.struct("*").alias("p")).schema["p"].dataType)
    values = [(n, c.cast("long")) for n, c in names.items()]
    both = records.select(*PARTITION, F.col(of).alias("_at"), nothing.alias("_point"), *[c.alias(f"_{n}") for n, c in values]).union(
        points.select(*PARTITION, F.col(at), F.struct("*"), *[F.lit(0).cast("long") for _ in values])
    )
    # At equal places, records come first if they count.
    rank = F.when(F.col("_point").isNull() == F.lit(inclusive), 0).otherwise(1)
    sums = {n: F.col(f"_{n}") for n in names}
    counted = keyed_scan(both.withColumn("_rank", rank), PARTITION, ["_at", "_rank"], sums=sums)
    return counted.where("_point IS NOT NULL").select("_point.*", *names)


def partition_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition: latest commit, log end and records not yet read.

    `records` must hold one row per distinct record.
    """
    ends = records.groupBy(*PARTITION).agg((F.max("src_offset") + 1).alias("log_end"), F.count("*").alias("_all"))
    read = running_counts(records, latest_commits(offsets), "committed_offset", "src_offset", {"_read": F.lit(1)})
    return read.join(ends, PARTITION, "left").select(
        *COMMIT_KEY,
        "committed_offset",
        "commit_ts",
        "log_end",
        (F.coalesce("_all", F.lit(0)) - F.col("_read")).alias("behind"),
    )


def starting_offsets(offsets: DataFrame, group: str) -> dict[str, dict[int, int]]:
    """Where a group goes on reading: its latest committed offset by topic and partition.

    One number for each partition that the group reads, as a broker's `startingOffsets` has it.
    """
    found: dict[str, dict[int, int]] = {}
    for row in latest_commits(offsets.where(F.col("group_id") == group)).collect():
        found.setdefault(row["topic"], {})[row["src_partition"]] = row["committed_offset"]
    return found


def from_offsets(records: DataFrame, start: Mapping[str, Mapping[int, int]]) -> DataFrame:
    """Records at or after the starting offset of their partition, and all of partitions without one.

    The offsets are part of the filter that is pushed into the scan, so files and row groups that
    lie before them are not read.
    """
    if not any(start.values()):
        return records

    def either(conditions: Sequence[Column]) -> Column:
        """The conditions joined by OR as a balanced tree, however many there are."""
        half = len(conditions) // 2
        return either(conditions[:half]) | either(conditions[half:]) if half else conditions[0]

    places = [((F.col("topic") == t) & (F.col("src_partition") == p), o) for t, parts in start.items() for p, o in parts.items()]
    return records.where(either([place & (F.col("src_offset") >= o) for place, o in places]) | ~either([place for place, _ in places]))


def pending_records(records: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Records a group has not processed: at or after its latest commit, or in a partition it never committed."""
    return from_offsets(records, starting_offsets(offsets, group))


def reprocessed_after_reset(resets: DataFrame, records: DataFrame) -> DataFrame:
    """Per reset: distinct records (and their messages) in [committed_offset, previous_offset).

    `records` must hold one row per distinct record. Both are differences of two running counts, so
    a record is decoded once, however many resets lie over it.
    """
    elements = P.payload_elements(F.col("value"))
    messages = F.when(P.rejection_reason(F.col("value"), elements).isNull(), F.size(elements)).otherwise(0)
    counted = write_out(records.select(*PARTITION, "src_offset", messages.alias("messages")))
    points = resets.select(*COMMIT_KEY, "commit_ts", "committed_offset", "previous_offset")
    for at, names in (("committed_offset", ("_r0", "_m0")), ("previous_offset", ("_r1", "_m1"))):
        points = running_counts(counted, points, at, "src_offset", dict(zip(names, (F.lit(1), F.col("messages")))))
    return points.select(
        *COMMIT_KEY, "commit_ts", "committed_offset", (F.col("_r1") - F.col("_r0")).alias("records"), (F.col("_m1") - F.col("_m0")).alias("messages")
    )


def commit_lag_timeline(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """For every commit, how many records were landed but not read then (`behind`).

    `behind_before` counts the same at the same time from the previous commit's offset: what had
    piled up until this commit. A record has arrived at the greatest ts at its own or any smaller
    offset of its partition, so arrived records are the first ones of a partition. Both counts
    are therefore differences of two running counts: of records arrived by the commit's time, and
    of records below an offset. `records` must hold one row per distinct record.
    """
    landed = keyed_scan(
        records.select(*PARTITION, "src_offset", "ts"), PARTITION, ["src_offset"], maxes={"arrived": F.col("ts")}
    )
    commits = keyed_scan(
        distinct_commits(offsets).select(*COMMIT_KEY, *COMMIT_ORDER),
        COMMIT_KEY,
        COMMIT_ORDER,
        prev={"_previous": F.col("committed_offset")},
    )

    one = F.lit(1)
    points = running_counts(landed, commits, "commit_ts", "arrived", {"_arrived": one}, inclusive=True)
    points = running_counts(landed, points, "committed_offset", "src_offset", {"_read": one})
    points = running_counts(landed, points, "_previous", "src_offset", {"_read_before": one})

    def left(read: str) -> Column:
        return F.greatest(F.col("_arrived") - F.col(read), F.lit(0))

    return points.select(
        *COMMIT_KEY,
        *COMMIT_ORDER,
        left("_read").alias("behind"),
        F.when(F.col("_previous").isNotNull(), left("_read_before")).alias("behind_before"),
    )


def group_wait_times(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per group, topic and UTC day of arrival: how long records waited until the group had read past them.

    A group has read past a record at its earliest commit with a greater offset; resets change nothing.
    Going down the offsets of a partition, that is the earliest commit so far. Quantiles are waits that
    occur, taken from running counts over the distinct waits. `records` must hold one row per distinct
    record.
    """
    landed = keyed_scan(records.select(*PARTITION, "src_offset", "ts"), PARTITION, ["src_offset"], maxes={"arrived": F.col("ts")})
    readers = offsets.select("group_id", "topic").distinct()  # a row for each group and topic
    waiting = landed.join(F.broadcast(readers), "topic").select(
        *COMMIT_KEY, (-F.col("src_offset")).alias("down"), F.lit(0).alias("rank"), F.unix_millis("arrived").alias("arrived_ms"), F.lit(None).cast("long").alias("sooner")
    )
    commits = distinct_commits(offsets).select(
        *COMMIT_KEY, (-F.col("committed_offset")).alias("down"), F.lit(1).alias("rank"), F.lit(None).cast("long"), -F.unix_millis("commit_ts")
    )
    passed = keyed_scan(waiting.union(commits), COMMIT_KEY, ["down", "rank"], maxes={"soonest": F.col("sooner")}).where("rank = 0")
    key = ["group_id", "topic", "day"]
    day = F.to_date(F.timestamp_millis("arrived_ms")).alias("day")
    waits = passed.select("group_id", "topic", day, (-F.col("soonest") - F.col("arrived_ms")).alias("wait"))
    counts = write_out(waits.groupBy(*key, "wait").agg(F.count("*").alias("n")))
    ended = F.col("wait").isNotNull()
    whole = counts.groupBy(*key).agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(~ended, F.col("n"))), F.lit(0)).alias("waiting"), F.max("wait").alias("wait_ms_max")
    )
    running = keyed_scan(counts.where(ended), key, ["wait"], sums={"up_to": F.col("n")}).join(whole.select(*key, "records", "waiting"), key)

    def quantile(percent: int) -> Column:
        enough = 100 * F.col("up_to") >= percent * (F.col("records") - F.col("waiting"))
        return F.min(F.when(enough, F.col("wait"))).alias(f"wait_ms_p{percent}")

    found = running.groupBy(*key).agg(quantile(50), quantile(99))
    return whole.join(found, key, "left").select(*key[:2], "day", "records", "waiting", "wait_ms_p50", "wait_ms_p99", "wait_ms_max")


def first_sends(records: DataFrame) -> DataFrame:
    """Of records with the same topic, key, value and ts only the first, by partition and offset; null values go."""
    first = F.min(F.struct("src_partition", "src_offset")).alias("first")
    return records.where("value IS NOT NULL").groupBy("topic", "key", "value", "ts").agg(first).select("topic", "key", "value", "ts", "first.*")


def offset_gaps(records: DataFrame) -> DataFrame:
    """Every maximal run of absent offsets between a partition's first and last offset.

    `records` must hold one row per distinct (topic, src_partition, src_offset).
    """
    offs = records.select(*PARTITION, "src_offset")
    scanned = keyed_scan(offs, PARTITION, ["src_offset"], nxt={"_next": F.col("src_offset")})
    return scanned.where(F.col("_next") - F.col("src_offset") > 1).select(
        *PARTITION,
        (F.col("src_offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("src_offset") - 1).alias("missing"),
    )


def key_partition_affinity(records: DataFrame) -> DataFrame:
    """Keys whose records lie in two or more partitions of a topic.

    Counted in two partial aggregates, by (topic, key, partition) and then by
    (topic, key), so a hot key is reduced in every task before it moves.
    """
    per_partition = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "key", "src_partition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_partition.groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("records"))
        .where(F.col("partitions") >= 2)
    )


def retried_sends(records: DataFrame) -> DataFrame:
    """Groups of records with the same topic, key, value and ts under two or more offsets."""
    first = F.min(F.struct("src_partition", "src_offset")).alias("_first")
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "key", "value", "ts")
        .agg(F.count(F.lit(1)).alias("copies"), first)
        .where(F.col("copies") >= 2)
        .select(
            "topic",
            "key",
            "ts",
            "copies",
            F.col("_first.src_partition").alias("first_partition"),
            F.col("_first.src_offset").alias("first_offset"),
            "value",
        )
    )
