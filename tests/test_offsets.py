"""Commit-log audits on a hand-built log with a reset, a stall and repeated rows."""

import datetime as dt

from keyflux.operators import messages as M
from keyflux.operators import offsets as O
from keyflux.plans.commits import resume_group
from keyflux.sources.tables import CONSUMER_OFFSETS, TOPIC_RECORDS, read_table
from keyflux.streaming.runner import new_run

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)

COMMITS = [
    ("g", "t", 0, 10, T0, None),
    ("g", "t", 0, 10, T0, None),  # repeated row
    ("g", "t", 0, 20, T0 + H, ""),
    ("g", "t", 0, 12, T0 + 4 * H, "reset"),  # moves back by 8 after a 3 h stall
    ("g", "t", 0, 15, T0 + 5 * H, None),
    ("g", "t", 1, 3, T0, None),
]


def _records(spark):
    # Made-up records; the even offsets carry a deliberately broken payload.
    payload = '[{"Id": "1","Quantity": "2"},{"Id": "1","Quantity": "3"}]'
    rows = [("t", 0, off, T0, 0, None, payload if off % 2 else "oops") for off in range(8, 22) if off != 13]
    rows.append(("t", 0, 14, T0, 0, None, payload))  # a replayed copy of offset 14
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_resets_gaps_and_lag(spark):
    log = spark.createDataFrame(COMMITS, CONSUMER_OFFSETS)
    resets = O.offset_resets(log).collect()
    assert [(r.committed_offset, r.previous_offset, r.rewound) for r in resets] == [(12, 20, 8)]
    gaps = O.commit_gaps(log, 2 * 3_600_000).collect()
    assert [(r.src_partition, r.offset_before, r.offset_after, r.gap_ms) for r in gaps] == [(0, 20, 12, 3 * 3_600_000)]
    records = M.dedupe_records(_records(spark))
    lag = {r.src_partition: (r.committed_offset, r.log_end, r.behind) for r in O.partition_lag(log, records).collect()}
    # Offsets 8..21 without 13 landed; 15..21 are at or after the latest commit (15).
    assert lag == {0: (15, 22, 7), 1: (3, None, 0)}


def test_reprocessed_after_reset(spark):
    log = spark.createDataFrame(COMMITS, CONSUMER_OFFSETS)
    got = O.reprocessed_after_reset(O.offset_resets(log), M.dedupe_records(_records(spark))).collect()
    # Offsets 12..19 without 13: seven records; the odd ones (15, 17, 19) hold two messages each.
    assert [(r.records, r.messages) for r in got] == [(7, 6)]


def test_lag_at_every_commit(spark):
    log = spark.createDataFrame(COMMITS, CONSUMER_OFFSETS)
    got = O.commit_lag_timeline(log, M.dedupe_records(_records(spark))).where("src_partition = 0").orderBy("commit_ts")
    # Thirteen records landed before the first commit: offsets 8 to 21 without 13.
    assert [(r.committed_offset, r.behind, r.behind_before) for r in got.collect()] == [
        (10, 11, None), (20, 2, 11), (12, 9, 2), (15, 7, 9)
    ]


def test_a_resumed_group_commits_what_it_read(spark):
    log, run = spark.createDataFrame(COMMITS, CONSUMER_OFFSETS), new_run(spark, "test_resume_group")
    landed = M.dedupe_records(_records(spark))
    assert [tuple(r) for r in resume_group(spark, landed, log, "g", run).collect()] == [(1, 8, 20)]
    commits = spark.read.parquet(run.output("commits"))
    assert [(r.src_partition, r.committed_offset) for r in commits.collect()] == [(0, 22)]
    after = log.union(commits.select(log.columns))
    assert O.pending_records(landed, after, "g").count() == 0


def test_reading_starts_at_the_committed_offsets(spark, data_dir):
    log = spark.createDataFrame(COMMITS, CONSUMER_OFFSETS)
    assert O.starting_offsets(log, "g") == {"t": {0: 15, 1: 3}} and O.starting_offsets(log, "other") == {}
    landed = read_table(spark, f"{data_dir}/sf0.001", "topic_records")
    plan = O.from_offsets(landed, {"stock-moves": {0: 700}})._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(src_offset," in plan.split("PushedFilters:")[1]
