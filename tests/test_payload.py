"""Payload decoding: every acceptance rule and rejection reason on hand-built records."""

import datetime as dt

from pyspark.sql import functions as F

from keyflux.functions import payload as P
from keyflux.operators import messages as M
from keyflux.sources.tables import TOPIC_RECORDS

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)

# (value, expected messages as (id, quantity) or a rejection reason). All payloads are made up
# for the test; the broken ones are corrupted on purpose.
CASES = [
    ('[{"Id": "1","Quantity": "600"}]', [(1, 600)]),
    ('[{"Id":2,"Quantity":500},{"Id":3,"Quantity":-4}]', [(2, 500), (3, -4)]),
    ("[]", []),
    ('[{"Id":1,"Quantity":2}] junk', [(1, 2)]),
    ('[{"Id":1,"Quantity":2}]\n[{"Id":9,"Quantity":9}]', [(1, 2)]),
    ('[\n  {"Id":5,"Quantity":6}\n]', [(5, 6)]),
    ('[{ "Quantity" : 7 , "Id" : 8 }]', [(8, 7)]),
    ('[{"Id": " 1321","Quantity": "+532 "}]', [(1321, 532)]),
    ('[{"Id": "007","Quantity": "-0"}]', [(7, 0)]),
    ('[{"Id":1,"Quantity":2147483647},{"Id":-2147483648,"Quantity":0}]', [(1, 2147483647), (-2147483648, 0)]),
    ("oops", "not_object_array"),
    ("", "not_object_array"),
    (None, "not_object_array"),
    ('{"Id":1,"Quantity":2}', "not_object_array"),
    ("[{'Id':1,'Quantity':2}]", "not_object_array"),
    ("null", "not_object_array"),
    ('[{"Id":007,"Quantity":1}]', "not_object_array"),
    ('[{"Id":NaN,"Quantity":1}]', "not_object_array"),
    ("[null]", "bad_fields"),
    ("[1, 2]", "bad_fields"),
    ('["{\\"Id\\":1,\\"Quantity\\":2}"]', "bad_fields"),
    ('[{"Id":1}]', "bad_fields"),
    ('[{"id":1,"quantity":2}]', "bad_fields"),
    ('[{"Id":1,"Quantity":2,"x":3}]', "bad_fields"),
    ('[{"Id":1,"Id":2,"Quantity":3}]', "bad_fields"),
    ('[{"Id":1,"Quantity":"x"},{"Id":1}]', "bad_fields"),
    ('[{"Id":1,"Quantity":null}]', "bad_value"),
    ('[{"Id":1,"Quantity":7.9}]', "bad_value"),
    ('[{"Id":1,"Quantity":1e2}]', "bad_value"),
    ('[{"Id":1,"Quantity":2147483648}]', "bad_value"),
    ('[{"Id":1,"Quantity":true}]', "bad_value"),
    ('[{"Id":"１１１","Quantity":1}]', "bad_value"),
    ('[{"Id":"n/a","Quantity":1}]', "bad_value"),
    ('[{"Id":1,"Quantity":2},{"Id":"a","Quantity":3}]', "bad_value"),
    ('[{"Id": "5\\f","Quantity": "\\u000b5\\n"}]', [(5, 5)]),
    ('[{"Id": "5\\u2028","Quantity": "5"}]', "bad_value"),
]


def _records(spark):
    rows = [("t", 0, i, T0, 0, None, v) for i, (v, _) in enumerate(CASES)]
    # A replayed copy of the first record: it must count once.
    rows.append(("t", 0, 0, T0, 0, None, CASES[0][0]))
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_messages_and_reasons_split_the_input(spark):
    recs = _records(spark)
    msgs = {(r.src_offset, r.pos): (r.id, r.quantity) for r in M.parse_messages(recs).collect()}
    rejected = {r.src_offset: r.reason for r in M.rejected_payloads(recs).collect()}
    for offset, (value, expected) in enumerate(CASES):
        if isinstance(expected, str):
            assert rejected.get(offset) == expected, value
            assert not any(k[0] == offset for k in msgs), value
        else:
            assert offset not in rejected, value
            got = [msgs[(offset, p)] for p in range(len(expected))]
            assert got == expected, value
            assert (offset, len(expected)) not in msgs
    assert len(msgs) == sum(len(e) for _, e in CASES if not isinstance(e, str))


def test_format_round_trips_through_the_decoder(spark):
    msgs = M.parse_messages(_records(spark))
    wire = M.format_messages(msgs)
    sample = {r.value for r in wire.collect()}
    assert '[{"Id": "1","Quantity": "600"}]' in sample
    assert '[{"Id": "3","Quantity": "-4"}]' in sample
    back = wire.select(F.explode(P.payload_elements(F.col("value"))).alias("e")).select(
        P.element_id(F.col("e")).alias("id"), P.element_quantity(F.col("e")).alias("quantity")
    )
    assert sorted(back.collect()) == sorted(msgs.select("id", "quantity").collect())
    reasons = wire.select(P.rejection_reason(F.col("value"), P.payload_elements(F.col("value"))).alias("r"))
    assert reasons.where(F.col("r").isNotNull()).count() == 0


def test_record_status_counts_messages(spark):
    status = {r.src_offset: (r.status, r.messages) for r in M.record_status(_records(spark)).collect()}
    assert status[2] == ("accepted", 0)
    assert status[1] == ("accepted", 2)
    assert status[10] == ("not_object_array", 0)
    assert len(status) == len(CASES)


def test_a_payload_is_parsed_once_for_its_messages(spark, capsys):
    rows = [("t", 0, 1, T0, 0, None, '[{"Id": 1, "Quantity": 2}]')]
    M.parse_messages(spark.createDataFrame(rows, TOPIC_RECORDS), dedupe=False).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(ArrayType(MapType") == 1


def test_one_pattern_tells_most_accepted_payloads(spark):
    long = "[" + ",".join(['{"Id": "1","Quantity": "2"}'] * 50_000) + "]"
    rows = [(v, not isinstance(expected, str)) for v, expected in CASES] + [(long, True)]
    found = spark.createDataFrame(rows, "value string, accepted boolean").withColumn("plain", F.col("value").rlike(P.PLAIN_PAYLOAD))
    assert found.where("plain AND NOT accepted").count() == 0
    plain = [r.value for r in found.where("plain").collect()]
    assert {CASES[n][0] for n in (0, 1, 5, 6, 8)} | {long} == set(plain)
