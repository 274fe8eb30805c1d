"""The approximate distinct-key report against exact counts, and serving-map lookups."""

import os

from pyspark.sql import functions as F

from keyflux.operators import serving as SV
from keyflux.plans import feed
from keyflux.plans.common import messages, table


def test_active_ids_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = feed.approx_active_keys_per_window(spark, root)
    exact = (
        messages(spark, root)
        .withColumn("window_start", F.timestamp_millis(F.floor(F.unix_millis("ts") / 3_600_000) * 3_600_000))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("exact_messages"), F.countDistinct("id").alias("exact_ids"))
    )
    rows = approx.join(exact, "window_start", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.messages == r.exact_messages
        assert abs(r.active_ids - r.exact_ids) <= 0.05 * r.exact_ids


def test_map_lookup_by_keys(spark, data_dir):
    snapshot = table(spark, os.path.join(data_dir, "sf0.001"), "kv_snapshot")
    everything = SV.map_lookup(snapshot, "totals")
    some = [r.entry_key for r in everything.limit(3).collect()] + [-5]
    picked = SV.map_lookup(snapshot, "totals", keys=some)
    assert sorted(r.entry_key for r in picked.collect()) == sorted(some[:3])


def test_merge_overwrites_and_inserts(spark):
    entries = spark.createDataFrame([(1, 10), (2, 20)], "entry_key int, entry_value long")
    updates = spark.createDataFrame([(2, 5), (3, 7)], "id int, total long")
    merged = {r.entry_key: (r.entry_value, r.source) for r in SV.merge_into_map(entries, updates).collect()}
    assert merged == {1: (10, "snapshot"), 2: (5, "feed"), 3: (7, "feed")}
