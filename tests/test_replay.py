"""Quarantined records decoded again; all payloads are made up for the test."""

from keyflux.operators import messages as M
from keyflux.sources.tables import TOPIC_RECORDS
from keyflux.streaming.jobs import replay_quarantine
from keyflux.streaming.runner import new_run

from .fixtures import at_ms

PAYLOADS = {
    '[{"id": "1","QUANTITY": 2, "note": "x"},{"Id": 3,"Quantity": 4}]': (None, 2),
    '[{"Id": 1,"id": 1,"Quantity": 2}]': ("bad_fields", 0),
    '[{"id": "x","quantity": 2}]': ("bad_value", 0),
    '[{"id": 1}]': ("bad_fields", 0),
    "[7]": ("bad_fields", 0),
    "oops": ("not_object_array", 0),
}


def test_replay_recovers_each_message_once(spark):
    rows = [("t", 0, i, at_ms(i), 0, None, value) for i, value in enumerate(PAYLOADS)]
    rejected = M.rejected_payloads(spark.createDataFrame(rows, TOPIC_RECORDS))
    run = new_run(spark, "test_replay")
    for _ in range(2):
        report = replay_quarantine(spark, rejected, run).orderBy("src_offset").collect()
        assert [(r.new_reason, r.messages) for r in report] == list(PAYLOADS.values())
        recovered = spark.read.parquet(run.output("recovered")).orderBy("pos").collect()
        assert [(r.src_offset, r.pos, r.id, r.quantity) for r in recovered] == [(0, 0, 1, 2), (0, 1, 3, 4)]
        assert spark.read.parquet(run.output("quarantine")).count() == 5
