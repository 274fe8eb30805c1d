"""Ordered scans per key that no hot key can overload: running sums and maxima, previous and next values.

A plain `Window.partitionBy(key)` puts every row of a key into one task; on a
feed where one key holds a third of the rows that task holds a third of the
data. Here the rows of keys with more rows than a task should hold are sorted
into ranges by key and order, and each range is a piece of about `PIECE_ROWS`
rows, however the rows lie in time. The scan then runs in two levels:

1. Inside each (key, piece): a windowed running aggregate, sorted locally.
2. Per key with pieces, over one summary row for each piece: what all earlier
   pieces contribute (their sum, their maximum, the last value before the piece
   and the first value after it).

The input is written once. Rows of hot keys are shuffled twice, all others once,
into as many tasks as the rows need: their number, not their compressed size,
decides how much memory a task takes to sort them. What is broadcast is one row
for each hot key and for each key in a piece: about 2,000,000 rows for 10^12.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.session import write_out

# The piece of its key that a row lies in; null for keys that fit a task whole.
PIECE = "_piece"
PIECE_ROWS = 500_000
# Session setting for the rows of a piece. Results do not depend on it.
PIECE_ROWS_CONF = "keyflux.keyedScan.pieceRows"


def _columns(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _with_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with a small table in which null keys match null keys."""
    renamed = small.withColumnsRenamed({c: f"_on_{c}" for c in on})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in on])
    return df.join(F.broadcast(renamed), same, "left").drop(*[f"_on_{c}" for c in on])


def cut_hot_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Write `df` once and add `PIECE`, which never falls along a key's order."""
    return _cut_and_dealt(df, keys, order)[0]


def _cut_and_dealt(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], written: bool = False) -> tuple[DataFrame, DataFrame]:
    """What `cut_hot_keys` gives, and the same rows dealt by key and piece to as many tasks as they need."""
    df = df if written else write_out(df)
    whole = df.withColumn(PIECE, F.lit(None).cast("int"))
    rows = int(df.sparkSession.conf.get(PIECE_ROWS_CONF, str(PIECE_ROWS)))
    count = df.count()
    if count <= rows:
        return whole, whole
    tasks = max(ceil(2 * count / rows), df.sparkSession.sparkContext.defaultParallelism)
    hot = write_out(df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > rows))
    hot_rows = hot.agg(F.sum("_rows")).first()[0]
    if not hot_rows:
        return whole, whole.repartition(tasks, *keys)
    cut = _with_small(df, hot, keys).where("_rows IS NOT NULL").drop("_rows")
    ranges = cut.repartitionByRange(ceil(hot_rows / rows), *keys, *_columns(order))
    pieces = write_out(ranges.withColumn(PIECE, F.spark_partition_id()))
    both = _with_small(whole, hot, keys).where("_rows IS NULL").drop("_rows").unionByName(pieces)
    return both, both.repartition(tasks, *keys, PIECE)


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    maxes_before: Mapping[str, Column] | None = None,
    prev: Mapping[str, Column] | None = None,
    nxt: Mapping[str, Column] | None = None,
    keep_pieces: bool = False,
    written: bool = False,
) -> DataFrame:
    """Add per-key ordered scan columns to `df`. Rows with null keys form a key of their own.

    sums:  name -> expression; inclusive running sum in `order`.
    maxes: name -> expression; inclusive running maximum in `order`.
    maxes_before: name -> expression; maximum over the key's earlier rows only.
    prev:  name -> expression; its value on the key's previous row (null on the first).
    nxt:   name -> expression; its value on the key's next row (null on the last).

    `order` must order each key's rows totally, ascending with nulls first. A frame that
    has its `PIECE` column from an earlier scan with `keep_pieces` is neither written nor
    shuffled again; the new order must then agree with the earlier one. With `written`, `df`
    reads written tables and does little to their rows, so it is not written again.
    """
    sums, maxes, prev, nxt = dict(sums or {}), dict(maxes or {}), dict(prev or {}), dict(nxt or {})
    maxes_before = dict(maxes_before or {})
    keys, order = list(keys), _columns(order)
    df, dealt = (df, df) if PIECE in df.columns else _cut_and_dealt(df, keys, order, written)
    out = [F.col(c) for c in df.columns if keep_pieces or c != PIECE]

    within = Window.partitionBy(*keys, PIECE).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    pieces = Window.partitionBy(*keys).orderBy(PIECE)
    before = pieces.rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)

    # Of each new column: its value inside the piece, the piece's summary, and what other pieces add.
    local, summary, carried = {}, {}, {}
    for name, x in sums.items():
        local[name], summary[name], carried[name] = F.sum(x).over(running), F.sum(x), F.sum(name).over(before)
    for name, x in maxes.items():
        local[name], summary[name], carried[name] = F.max(x).over(running), F.max(x), F.max(name).over(before)
    for name, x in maxes_before.items():
        local[name], summary[name], carried[name] = F.max(x).over(earlier), F.max(x), F.max(name).over(before)
    for name, x in prev.items():
        local[name], summary[name], carried[name] = F.lag(x).over(within), F.max_by(x, place), F.lag(name).over(pieces)
    for name, x in nxt.items():
        local[name], summary[name], carried[name] = F.lead(x).over(within), F.min_by(x, place), F.lead(name).over(pieces)

    edges = {}
    if prev:
        edges["_first"] = F.lag(F.lit(True)).over(within).isNull()
    if nxt:
        edges["_last"] = F.lead(F.lit(True)).over(within).isNull()
    scanned = dealt.select("*", *[c.alias(f"_in_{n}") for n, c in local.items()], *[c.alias(n) for n, c in edges.items()])
    summaries = df.where(F.col(PIECE).isNotNull()).groupBy(*keys, PIECE).agg(*[c.alias(n) for n, c in summary.items()])
    others = summaries.select(*keys, PIECE, *[c.alias(f"_by_{n}") for n, c in carried.items()])
    joined = _with_small(scanned, others, [*keys, PIECE])

    for name in local:
        inside, outside = F.col(f"_in_{name}"), F.col(f"_by_{name}")
        if name in sums:
            value = F.when(outside.isNull(), inside).otherwise(outside + F.coalesce(inside, F.lit(0)))
        elif name in prev:
            value = F.when(F.col("_first"), outside).otherwise(inside)
        elif name in nxt:
            value = F.when(F.col("_last"), outside).otherwise(inside)
        else:
            value = F.greatest(inside, outside)
        out.append(value.alias(name))
    return joined.select(*out)
