"""Moving topics to more partitions without losing the order of keys or the place of readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.partitioner import producer_partition
from keyflux.operators.keyed_scan import keyed_scan
from keyflux.operators.offsets import PARTITION, latest_commits

NEW_PARTITION = ["topic", "new_partition"]


def _sizes(partitions: DataFrame, factor: int) -> DataFrame:
    """One row for each topic: how many partitions it gets."""
    return partitions.groupBy("topic").agg((F.count("*") * factor).alias("_size"))


def move_records(records: DataFrame, factor: int = 2) -> DataFrame:
    """Each record with its `new_partition` and `new_offset` in a topic of `factor` times as many partitions.

    Records go where a producer would send them today: by the hash of their key, and without a key by
    their offset. In a new partition they lie in order of arrival, which is the greatest ts at a record's
    own or any smaller offset, so records of one old partition keep their order. `records` must hold one
    row per distinct record.
    """
    arrived = keyed_scan(records.select(*PARTITION, "src_offset", "ts", "key", "value"), PARTITION, ["src_offset"], maxes={"_arrived": F.col("ts")})
    sizes = _sizes(records.select(*PARTITION).distinct(), factor)
    placed = arrived.join(F.broadcast(sizes), "topic").withColumn(
        "new_partition", producer_partition(F.col("key"), F.col("_size"), F.col("src_offset"))
    )
    numbered = keyed_scan(placed, NEW_PARTITION, ["_arrived", "src_partition", "src_offset"], sums={"_number": F.lit(1)})
    return numbered.select(*PARTITION, "src_offset", "new_partition", (F.col("_number") - 1).alias("new_offset"), "ts", "key", "value")


def moved_positions(moved: DataFrame, offsets: DataFrame, factor: int = 2) -> DataFrame:
    """Where each group goes on in each new partition of the topics that it has commits in.

    That is the smallest new offset of a record that it had not read: one at or after its latest commit,
    or in a partition it never committed. If there is none, it is the partition's end. Some records that
    a group has read may follow and are read again; none is missed.
    """
    old = moved.select(*PARTITION).distinct()
    new = _sizes(old, factor).select("topic", F.explode(F.sequence(F.lit(0), F.col("_size").cast("int") - 1)).alias("new_partition"))
    readers = offsets.select("group_id", "topic").distinct()
    committed = latest_commits(offsets).drop("commit_ts")
    # Going down the offsets of an old partition, the smallest new offset so far is the first that is pending.
    all_pending = F.lit(2**63 - 1)
    stops = readers.join(old, "topic").join(committed, ["group_id", *PARTITION], "left").join(new, "topic").select(
        *NEW_PARTITION, "src_partition", F.coalesce(-F.col("committed_offset"), all_pending).alias("down"), "group_id", F.lit(None).cast("long").alias("sooner")
    )
    landed = moved.select(*NEW_PARTITION, "src_partition", -F.col("src_offset"), F.lit(None).cast("string"), -F.col("new_offset"))
    # Nulls come first, so a record at the committed offset is among the pending ones.
    passed = keyed_scan(stops.union(landed), [*NEW_PARTITION, "src_partition"], ["down", "group_id"], maxes={"soonest": F.col("sooner")})
    starts = passed.where("group_id IS NOT NULL").groupBy("group_id", *NEW_PARTITION).agg((-F.max("soonest")).alias("start"))
    ends = moved.groupBy(*NEW_PARTITION).agg((F.max("new_offset") + 1).alias("end"))
    return starts.join(ends, NEW_PARTITION, "left").select(
        "group_id", *NEW_PARTITION, F.coalesce("start", "end", F.lit(0).cast("long")).alias("committed_offset")
    )
