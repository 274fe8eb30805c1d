"""Keyed tables: updates, redelivered versions, lookups of single keys and the number of files."""

import os
import random

from keyflux.sources.keyed_table import KeyedTable

SCHEMA = "id int, part string, total long"


def table(spark, scratch_dir):
    return KeyedTable(spark, os.path.join(scratch_dir, "table"), SCHEMA, ["id", "part"], buckets=4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rows_replace_those_with_their_key(spark, scratch_dir):
    t = table(spark, scratch_dir)
    assert t.read().count() == 0 and t.version() is None and t.note() == {}
    t.upsert(spark.createDataFrame([(1, "a", 10), (1, None, 5), (2, "a", 7)], SCHEMA), 0, {"seen": 3})
    t.upsert(spark.createDataFrame([(1, "a", 11), (3, "b", 1), (1, None, 6)], SCHEMA), 1)
    assert rows(t.read()) == [(1, "a", 11), (1, None, 6), (2, "a", 7), (3, "b", 1)]
    assert rows(t.read(before=1)) == [(1, "a", 10), (1, None, 5), (2, "a", 7)] and t.note(before=1) == {"seen": 3}
    # Another writer, as after a restart, gets version 1 again, this time with other rows.
    again = table(spark, scratch_dir)
    again.upsert(spark.createDataFrame([(2, "a", 8)], SCHEMA), 1)
    assert rows(again.read()) == [(1, "a", 10), (1, None, 5), (2, "a", 8)]
    again.upsert(spark.createDataFrame([(9, "z", 9)], SCHEMA), 2, whole=True)
    assert rows(again.read()) == [(9, "z", 9)]
    again.upsert(again.read().limit(0), 3, whole=True)
    assert again.read().count() == 0 and again.version() == 3


def test_a_lookup_opens_only_the_buckets_of_its_keys(spark, scratch_dir):
    t = table(spark, scratch_dir)
    t.upsert(spark.range(100).selectExpr("int(id) id", "'a' part", "id * 2 total"), 0)
    found = t.read(only=[(7, "a")])
    assert rows(found) == [(7, "a", 14)]
    assert {f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()} == {"0", "1", "2", "3"}  # before the filter
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [" in scan and "bucket" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_many_small_updates_leave_few_files(spark, scratch_dir):
    t, expected, draw = table(spark, scratch_dir), {}, random.Random(3)
    for version in range(40):
        new = {draw.randrange(200): version for _ in range(5)}
        expected |= new
        t.upsert(spark.createDataFrame([(k, "a", v) for k, v in new.items()], SCHEMA), version)
    assert {r["id"]: r["total"] for r in t.read().collect()} == expected
    runs = os.listdir(os.path.join(scratch_dir, "table", "runs"))
    assert len(runs) <= 14 and len([f for f in os.listdir(os.path.join(scratch_dir, "table", "versions")) if f.isdigit()]) == 2
