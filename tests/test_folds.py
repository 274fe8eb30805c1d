"""What stream jobs do to each micro-batch before their own step."""

from pyspark.sql import functions as F

from keyflux.operators import sessions as S
from keyflux.sources import files
from keyflux.sources.tables import TOPIC_RECORDS
from keyflux.streaming.folds import Fold, SeenOffsets
from keyflux.streaming.runner import new_run

from .fixtures import at_ms


def offsets(spark, *numbers):
    return spark.createDataFrame([("t", 0, n) for n in numbers], "topic string, src_partition int, src_offset long")


def test_first_micro_batch_is_joined_with_nothing(spark, scratch_dir):
    seen = SeenOffsets(spark, scratch_dir)
    first = seen.unseen(offsets(spark, 1, 2, 2), 0)
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert first.count() == 2


def test_offsets_that_touch_become_one_range(spark, scratch_dir):
    seen = SeenOffsets(spark, scratch_dir)
    seen.add(offsets(spark, 1, 2, 3, 7, 65_535, 65_536), 0, {})
    seen.add(offsets(spark, 4, 6, 9), 1, {})
    found = seen.table.read().select(F.inline("ranges")).orderBy("first").collect()
    assert [tuple(r) for r in found] == [(1, 4), (6, 7), (9, 9), (65_535, 65_535), (65_536, 65_536)]
    assert [r.src_offset for r in seen.unseen(offsets(spark, 3, 5, 9, 10), 2).orderBy("src_offset").collect()] == [5, 10]


def test_latest_message_is_kept_on_last_rows_only(spark):
    # An open session from 0 to 20 ms, a message inside it, one that continues it, and one after it.
    rows = [(1, at_ms(a), at_ms(b), "t", 0, n, 0, n) for n, (a, b) in enumerate([(0, 20), (10, 10), (24, 24), (90, 90)])]
    schema = "id int, start_ts timestamp, last_ts timestamp, topic string, src_partition int, src_offset long, pos int, quantity int"
    joined = S.join_stretches(spark.createDataFrame(rows, schema), 5).orderBy("start_ts").collect()
    assert [r.ends for r in joined] == [False, False, True, True]
    assert [r.latest and r.latest.quantity for r in joined] == [None, None, 2, 3]
    inside = S.join_stretches(spark.createDataFrame(rows[:2], schema), 5).where("ends").first()
    assert (inside.latest.quantity, inside.latest.last_ts) == (0, inside.latest.last_ts)


def test_sums_of_stretches_start_anew_with_each_session(spark):
    rows = [(1, at_ms(t), at_ms(t), "t", 0, n, 0, n + 1) for n, t in enumerate([0, 3, 90, 200, 204])]
    schema = "id int, start_ts timestamp, last_ts timestamp, topic string, src_partition int, src_offset long, pos int, quantity int"
    joined = S.join_stretches(spark.createDataFrame(rows, schema), 5, {"sum": F.col("quantity").cast("long")})
    assert [r["sum"] for r in joined.where("ends").orderBy("start_ts").collect()] == [3, 3, 9]


def test_micro_batch_is_written_with_one_row_per_record(spark, scratch_dir, monkeypatch):
    # Payloads made up for the test: three messages, and one that is rejected.
    rows = [("t", 0, 0, at_ms(0), 0, None, '[{"Id":1,"Quantity":2},{"Id":1,"Quantity":3},{"Id":2,"Quantity":4}]'), ("t", 0, 1, at_ms(1), 0, None, "oops")]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{scratch_dir}/in")
    written, delete = [], files.delete

    def count_first(session, path):
        if "/taken/" in path:
            written.append(session.read.parquet(path).count())
        delete(session, path)

    monkeypatch.setattr(files, "delete", count_first)
    seen = []
    step = lambda batch: seen.append((batch.messages.count(), batch.rejected.count()))
    Fold(spark, new_run(spark, "records"), "records").process(f"{scratch_dir}/in", step)
    assert (written, seen) == ([2], [(3, 1)])
