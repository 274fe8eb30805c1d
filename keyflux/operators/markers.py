"""START/END marker pairing, batch forms.

Only markers exactly `START` or `END` take part (case-sensitive, no trimming);
rows with a null key are ignored. Per key the START/END rows are ordered by
(ts, seq). An END emits when the previous START/END row is a START at most
`timeout_ms` earlier; a later START replaces an earlier one, and an END without
a pending START is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.keyed_scan import keyed_scan

START, END = "START", "END"
HOUR_MS = 3_600_000
FOUR_HOURS_MS = 4 * HOUR_MS


def _pairable(df: DataFrame, key: str, marker: str):
    return F.col(key).isNotNull() & F.coalesce(F.col(marker).isin(START, END), F.lit(False))


def _scan_pairs(
    df: DataFrame, key: str, marker: str, ts: str, order: Sequence[str], with_next: bool
) -> DataFrame:
    rows = df.where(_pairable(df, key, marker))
    nxt = {"_next_marker": F.col(marker), "_next_ts": F.col(ts)} if with_next else None
    return keyed_scan(
        rows,
        [key],
        list(order),
        prev={"_prev_marker": F.col(marker), "_prev_ts": F.col(ts)},
        nxt=nxt,
    )


def _elapsed(a: str, b: str):
    return F.unix_millis(F.col(b)) - F.unix_millis(F.col(a))


def start_end_durations(
    df: DataFrame,
    key: str = "key",
    marker: str = "marker",
    ts: str = "ts",
    seq: str = "seq",
    timeout_ms: int = FOUR_HOURS_MS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per emitting END: key, start_ts, end_ts, duration_ms.

    `order` defaults to (ts, seq); it must start with the time column.
    """
    scanned = _scan_pairs(df, key, marker, ts, order or [ts, seq], with_next=False)
    emits = (
        (F.col(marker) == END)
        & (F.col("_prev_marker") == START)
        & (_elapsed("_prev_ts", ts) <= F.lit(timeout_ms))
    )
    return scanned.where(emits).select(
        F.col(key),
        F.col("_prev_ts").alias("start_ts"),
        F.col(ts).alias("end_ts"),
        _elapsed("_prev_ts", ts).alias("duration_ms"),
    )


def marker_pairing_audit(
    df: DataFrame,
    key: str = "key",
    marker: str = "marker",
    ts: str = "ts",
    seq: str = "seq",
    timeout_ms: int = FOUR_HOURS_MS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Label every row: matched, replaced, expired, unmatched or ignored.

    A START is matched when the next START/END row of its key is an END within
    the timeout, replaced when it is a START within the timeout, else expired.
    An END is matched when it emits a duration, else unmatched. Every other row
    is ignored.
    """
    scanned = _scan_pairs(df, key, marker, ts, order or [ts, seq], with_next=True)
    within_next = _elapsed(ts, "_next_ts") <= F.lit(timeout_ms)
    within_prev = _elapsed("_prev_ts", ts) <= F.lit(timeout_ms)
    status = (
        F.when(
            F.col(marker) == START,
            F.when((F.col("_next_marker") == END) & within_next, "matched")
            .when((F.col("_next_marker") == START) & within_next, "replaced")
            .otherwise("expired"),
        )
        .when((F.col("_prev_marker") == START) & within_prev, "matched")
        .otherwise("unmatched")
    )
    paired = scanned.select(seq, key, marker, ts, status.alias("status"))
    ignored = df.where(~_pairable(df, key, marker)).select(seq, key, marker, ts, F.lit("ignored").alias("status"))
    return paired.unionByName(ignored)


def open_units_per_hour(durations: DataFrame) -> DataFrame:
    """Per UTC hour, the most intervals open at one instant (`peak_open`) and their open time in the hour (`open_ms`).

    `durations` has `start_ts` and `end_ts`, the end exclusive. Changes are first added up for each
    millisecond, so that one hour has 3.6 million rows at most, however many intervals it has.
    """
    spans = durations.select(F.unix_millis("start_ts").alias("start"), F.unix_millis("end_ts").alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS))
    parts = spans.where("start < end").select("start", "end", F.explode(hours).alias("hour"))
    parts = parts.withColumn("hour", F.col("hour") * HOUR_MS)
    changes = F.array(
        F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", F.col("hour") + HOUR_MS).alias("at"), F.lit(-1).alias("change")),
    )
    instants = parts.select("hour", F.inline(changes)).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = instants.withColumn("open", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    return running.groupBy(F.timestamp_millis("hour").alias("hour_start")).agg(
        F.max("open").alias("peak_open"), F.sum(-F.col("change") * F.col("at")).alias("open_ms")
    )
