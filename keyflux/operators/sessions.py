"""Session operators, batch forms: gap sessions, session update streams,
emit-on-change and sessions closed by end events.

Sessions are numbered per key by a running count of session starts (a
two-level scan, see `keyed_scan`), then reduced with a partial aggregate on
(key, session number): a long session of a hot key is pre-aggregated in every
task that holds part of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators.keyed_scan import PIECE, keyed_scan
from keyflux.operators.messages import MESSAGE_ORDER

# Events that end a playback session, matched exactly.
PLAYBACK_END_EVENTS = (
    "Playback.Aborted",
    "Playback.Completed",
    "Playback.Error",
    "Playback.StartAirplay",
    "Playback.StartCasting",
)

POSITION_COLUMNS = ["topic", "src_partition", "src_offset", "pos"]


def _ms(c: str | Column) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def number_gap_sessions(
    df: DataFrame,
    key: str,
    gap_ms: int,
    order: Sequence[str],
    ends_session: Column | None = None,
    keep_pieces: bool = False,
) -> DataFrame:
    """Add `_session`, the row's session number within its key, `_session_start`, and `_ends`, true on its last row.

    A new session starts at a key's first row, when the row is more than
    `gap_ms` after the previous one, or (if `ends_session` is given) right after
    a row for which it is true.
    """
    ts = order[0]
    ended = F.lit(False) if ends_session is None else F.coalesce(ends_session, F.lit(False))
    near = keyed_scan(
        df, [key], order, prev={"_prev_ts": F.col(ts), "_prev_ended": ended}, nxt={"_next_ts": F.col(ts)}, keep_pieces=True
    )
    starts = F.col("_prev_ts").isNull() | F.col("_prev_ended") | (_ms(ts) - _ms("_prev_ts") > F.lit(gap_ms))
    numbered = keyed_scan(
        near,
        [key],
        order,
        sums={"_session": F.when(starts, 1).otherwise(0).cast("long")},
        maxes={"_start_ms": F.when(starts, _ms(ts))},
        keep_pieces=keep_pieces,
    )
    return (
        numbered.withColumn("_session_start", F.timestamp_millis(F.col("_start_ms")))
        .withColumn("_ends", F.col("_next_ts").isNull() | ended | (_ms("_next_ts") - _ms(ts) > F.lit(gap_ms)))
        .drop("_prev_ts", "_prev_ended", "_next_ts", "_start_ms")
    )


def session_windows(
    df: DataFrame,
    key: str = "id",
    value: str = "quantity",
    gap_ms: int = 5,
    order: Sequence[str] = tuple(MESSAGE_ORDER),
) -> DataFrame:
    """Event-time sessions per key: rows join while each step is at most `gap_ms`.

    Output: key, session_start (first ts), session_end (last ts + gap),
    messages, total (64-bit sum) and last_quantity (value of the last row).
    """
    ts = order[0]
    numbered = number_gap_sessions(df, key, gap_ms, order)
    order_struct = F.struct(*[F.col(c) for c in order])
    agg = numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("_last_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col(value).cast("long")).alias("total"),
        F.max_by(F.col(value), order_struct).alias("last_quantity"),
    )
    return agg.select(
        key,
        "session_start",
        F.timestamp_millis(_ms("_last_ts") + F.lit(gap_ms)).alias("session_end"),
        "messages",
        "total",
        "last_quantity",
    )


STRETCH_ORDER = ["start_ts", *POSITION_COLUMNS]


def as_stretches(messages: DataFrame) -> DataFrame:
    """Each message as a stretch of time, which a session that is still open is too, with its latest message."""
    return messages.select("id", F.col("ts").alias("start_ts"), F.col("ts").alias("last_ts"), *POSITION_COLUMNS, "quantity")


def join_stretches(rows: DataFrame, gap_ms: int, sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Join an id's stretches into sessions wherever one starts at most `gap_ms` after all before it have ended.

    Adds `session_start`, `ends`, true on a session's last row, and `latest`, which is there the
    session's latest message and null elsewhere. `sums` add up over the session, so its last row has the
    whole sums. `rows` must read written tables.
    """
    sums = dict(sums or {})
    own = F.struct("last_ts", *POSITION_COLUMNS, "quantity")
    # A single message is later than all before it, unless an open session started earlier and reaches further.
    longer = F.when(F.col("start_ts") < F.col("last_ts"), own)
    near = keyed_scan(
        rows,
        ["id"],
        STRETCH_ORDER,
        sums=sums,
        maxes={"_longer": longer},
        maxes_before={"_reached": F.col("last_ts")},
        nxt={"_next_start": F.col("start_ts")},
        keep_pieces=True,
        written=True,
    )
    starts = F.col("_reached").isNull() | (_ms("start_ts") - _ms("_reached") > F.lit(gap_ms))
    # The latest start so far is the greatest. With it comes what the id had summed up before the session.
    before = [(F.col(name) - x).alias(name) for name, x in sums.items()]
    session = F.when(starts, F.struct("start_ts", *before))
    found = keyed_scan(near, ["id"], STRETCH_ORDER, maxes={"_session": session})
    found = found.withColumns({"session_start": F.col("_session.start_ts"), **{n: F.col(n) - F.col(f"_session.{n}") for n in sums}})
    reached = F.greatest("last_ts", "_reached")
    ends = F.col("_next_start").isNull() | (_ms("_next_start") - _ms(reached) > F.lit(gap_ms))
    latest = F.when(F.col("ends"), F.greatest(own, F.col("_longer")))
    return found.withColumn("ends", ends).withColumn("latest", latest).drop("_reached", "_next_start", "_longer", "_session")


def session_updates(
    df: DataFrame,
    key: str = "id",
    value: str = "quantity",
    gap_ms: int = 5,
    lateness_ms: int = 5,
    order: Sequence[str] = tuple(MESSAGE_ORDER),
    keep_pieces: bool = False,
) -> DataFrame:
    """The emissions of a session job.

    Per session: an `update` row per message (at its ts, with its value and
    position), a `final` row at session_end - 1 ms with the last value, and a
    `closed` row `lateness_ms` after that with a null value. The last message of
    a session gives all three. `keep_pieces` leaves the scan's column for
    `emit_on_change`, which then need not write or shuffle the rows again.
    """
    ts = order[0]
    numbered = number_gap_sessions(df, key, gap_ms, order, keep_pieces=keep_pieces)

    def emission(kind: str, at: Column, with_value: bool, with_position: bool) -> Column:
        def maybe(column: str, wanted: bool) -> Column:
            return F.when(F.lit(wanted), F.col(column))

        return F.struct(
            F.lit(kind).alias("kind"),
            at.alias("emitted_at"),
            maybe(value, with_value).alias("value"),
            *[maybe(c, with_position).alias(c) for c in POSITION_COLUMNS],
        )

    final_ms = _ms(ts) + F.lit(gap_ms - 1)
    update = emission("update", F.col(ts), True, True)
    final = emission("final", F.timestamp_millis(final_ms), True, False)
    closed = emission("closed", F.timestamp_millis(final_ms + F.lit(lateness_ms)), False, False)
    emitted = F.when(F.col("_ends"), F.array(update, final, closed)).otherwise(F.array(update))
    pieces = [PIECE] if keep_pieces else []
    return numbered.select(key, F.col("_session_start").alias("session_start"), *pieces, F.inline(emitted))


def emit_on_change(updates: DataFrame, key: str = "id", initial: int | None = 0) -> DataFrame:
    """Pass on an update or final value only when it differs from the key's last emitted one.

    Rows are ordered per key by emitted_at, then update before final, then
    position. Since a repeated value is never emitted, comparing with the
    previous row's value is the same as comparing with the last emitted value;
    the first row compares with `initial`.
    """
    rows = updates.where(F.col("kind").isin("update", "final")).withColumn(
        "_kind_rank", F.when(F.col("kind") == "update", 0).otherwise(1)
    )
    order = ["emitted_at", "_kind_rank", *POSITION_COLUMNS]
    scanned = keyed_scan(rows, [key], order, prev={"_prev_value": F.col("value")})
    remembered = F.coalesce(F.col("_prev_value"), F.lit(initial).cast("int"))
    changed = ~F.col("value").eqNullSafe(remembered)
    return scanned.where(changed).select(key, "emitted_at", "kind", "value", *POSITION_COLUMNS)


def terminated_sessions(
    df: DataFrame,
    key: str = "device_id",
    event: str = "event",
    timeout_ms: int = 5_000,
    end_events: Sequence[str] = PLAYBACK_END_EVENTS,
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Sessions ended by an end event (which belongs to the session it closes) or by inactivity.

    Output: key, session_start, session_end (the end event's ts, else last ts +
    timeout), events, reason (`end_event` or `timeout`).
    """
    ts = order[0]
    is_end = F.coalesce(F.col(event).isin(*end_events), F.lit(False))
    numbered = number_gap_sessions(df, key, timeout_ms, order, ends_session=is_end)
    order_struct = F.struct(*[F.col(c) for c in order])
    agg = numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("_last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max_by(is_end, order_struct).alias("_ended"),
    )
    return agg.select(
        key,
        "session_start",
        F.when(F.col("_ended"), F.col("_last_ts"))
        .otherwise(F.timestamp_millis(_ms("_last_ts") + F.lit(timeout_ms)))
        .alias("session_end"),
        "events",
        F.when(F.col("_ended"), F.lit("end_event")).otherwise(F.lit("timeout")).alias("reason"),
    )


# The state that an event puts a player in; others leave it as it is.
PLAYER_STATES = {"Play": "playing", "Resume": "playing", "Pause": "paused", "Buffering": "buffering"}


def playback_quality(
    df: DataFrame, timeout_ms: int = 5_000, end_events: Sequence[str] = PLAYBACK_END_EVENTS, order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Per playback session, the milliseconds in each state and how often playing stalled.

    Sessions are those of `terminated_sessions`. One starts in the state `unknown`, and the silence
    after its last event counts for no state.
    """
    is_end = F.coalesce(F.col("event").isin(*end_events), F.lit(False))
    numbered = number_gap_sessions(df, "device_id", timeout_ms, order, ends_session=is_end, keep_pieces=True)
    state = F.coalesce(*[F.when(F.col("event") == e, name) for e, name in PLAYER_STATES.items()])
    # The latest row that set a state; it counts if it lies in the same session.
    setting = F.when(state.isNotNull(), F.struct("_session", *order, state.alias("state")))
    scanned = keyed_scan(
        numbered, ["device_id"], order, maxes={"_now": setting}, maxes_before={"_before": setting}, nxt={"_next": F.col(order[0])}
    )

    def known(name: str) -> Column:
        return F.when(F.col(f"{name}._session") == F.col("_session"), F.col(f"{name}.state")).otherwise("unknown")

    rows = scanned.select(
        "*", known("_now").alias("_state"), known("_before").alias("_state_before"), F.when(~F.col("_ends"), _ms("_next") - _ms(order[0])).alias("_lasts")
    )
    times = [
        F.coalesce(F.sum(F.when(F.col("_state") == name, F.col("_lasts"))), F.lit(0)).alias(f"{name}_ms")
        for name in ("playing", "paused", "buffering", "unknown")
    ]
    stalls = F.count_if((F.col("_state") == "buffering") & (F.col("_state_before") != "buffering")).alias("stalls")
    sessions = rows.groupBy("device_id", "_session", "_session_start").agg(F.max(F.when(is_end, F.col("event"))).alias("ended_by"), *times, stalls)
    return sessions.withColumnRenamed("_session_start", "session_start").drop("_session")
