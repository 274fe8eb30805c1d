"""Topics moved to twice as many partitions, on small tables built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyflux.functions.partitioner import key_hash
from keyflux.operators import keyed_scan as K
from keyflux.plans.commits import move_topics
from keyflux.sources.tables import CONSUMER_OFFSETS, TOPIC_RECORDS
from keyflux.streaming.runner import new_run

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def plain_hash(data):
    """Murmur2, byte by byte."""
    low, m = 0xFFFFFFFF, 0x5BD1E995
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i : i + 4], "little") * m & low
        h = (h * m & low) ^ ((k ^ k >> 24) * m & low)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return (h ^ h >> 15) & 0x7FFFFFFF


def test_keys_hash_as_producers_hash_them(spark):
    rng = random.Random(3)
    keys = ["foobar", "", "7", "é", "日本語", "a\n b", "x" * 5001, *("".join(rng.choices("0aé€😀", k=n % 12)) for n in range(60))]
    rows = spark.createDataFrame([(k,) for k in [*keys, None]], "key string").select("key", key_hash(F.col("key")).alias("h")).collect()
    assert [r["h"] for r in rows] == [*(plain_hash(k.encode()) for k in keys), None]
    assert rows[0]["h"] == 1357151166


@pytest.mark.parametrize("piece_rows", [7, 1000])
def test_groups_miss_no_record_and_partitions_keep_their_order(spark, piece_rows):
    rng = random.Random(5)
    # Made-up records: three partitions with gaps, late rows and a key that half of them have.
    landed = [
        ("t", p, o, T0 + dt.timedelta(seconds=o + rng.randint(-30, 0)), 0, rng.choice(["7", "7", None, str(o)]), f"{p}-{o}")
        for p in (0, 2, 5) for o in range(0, 120, rng.randint(1, 3))
    ]
    landed += [("small", 4, 9, T0, 0, "k", None)]
    commits = [
        ("g", "t", 0, 60, T0, None), ("g", "t", 0, 40, T0 + dt.timedelta(hours=1), "reset"), ("g", "t", 5, 500, T0, None),
        ("done", "t", 0, 500, T0, None), ("done", "t", 2, 500, T0, None), ("done", "t", 5, 500, T0, None),
        ("g", "small", 4, 9, T0, None), ("g", "nowhere", 0, 1, T0, None),
    ]
    run = new_run(spark, "repartition-test")
    spark.conf.set(K.PIECE_ROWS_CONF, str(piece_rows))
    try:
        records, offsets = spark.createDataFrame(landed, TOPIC_RECORDS), spark.createDataFrame(commits, CONSUMER_OFFSETS)
        moved = move_topics(spark, records, offsets, run).collect()
    finally:
        spark.conf.unset(K.PIECE_ROWS_CONF)
    assert sorted((r.topic, r.src_partition, r.src_offset, r.value) for r in moved) == sorted((x[0], x[1], x[2], x[6]) for x in landed)

    parts = {}
    for r in sorted(moved, key=lambda r: r.new_offset):
        parts.setdefault((r.topic, r.new_partition), []).append(r)
        h = r.src_offset if r.key is None else plain_hash(r.key.encode())
        assert r.new_partition == h % (6 if r.topic == "t" else 2)
    for rows in parts.values():
        assert [r.new_offset for r in rows] == list(range(len(rows)))
        for p in (0, 2, 5):
            kept = [r.src_offset for r in rows if r.src_partition == p]
            assert kept == sorted(kept)

    latest = {("g", "t"): {0: 40, 5: 500}, ("done", "t"): {0: 500, 2: 500, 5: 500}, ("g", "small"): {4: 9}}
    expected = {
        (group, topic, n): next(
            (r.new_offset for r in parts.get((topic, n), []) if r.src_offset >= read.get(r.src_partition, 0)), len(parts.get((topic, n), []))
        )
        for (group, topic), read in latest.items() for n in range(6 if topic == "t" else 2)
    }
    found = spark.read.parquet(run.output("positions")).collect()
    assert {(r.group_id, r.topic, r.new_partition): r.committed_offset for r in found} == expected
    assert len(found) == len(expected)
