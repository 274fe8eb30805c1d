"""The profile of field names against Python's own JSON decoder."""

import json
import os
from collections import defaultdict

import pytest

from keyflux.operators import messages as M
from keyflux.sources.tables import TOPIC_RECORDS, read_table

from .fixtures import at_ms

# Payloads made up for the test: mixed elements, text that looks like objects, repeated and odd names, broken JSON.
PAYLOADS = [
    r'[{"a":1,"a":2},5,"{\"b\":1}",null,[{"c":1}],{"d":{"e":1}},{}]', r'["{\"b\":1}", " {\"b\":1}", {"x\"{":1, "{y":2}]',
    '{"x":1,"x":2} tail', '[{"a":1}', '{"x":{"y":2}', "[]", '[{"a":1}] {"b"', '[{"a":NaN}]', "[{a:1}]", ' \n[{"b":"x","\\u0041":1}]',
    '{"b":1,"B":2," b":3,"é":4,"𝒳":5,"￮":6}', '[{"Id":1,"Quantity":2},{"Quantity":2,"Id":1}]', '[{"a":tru}]', '"x"', "5", "null", "", None, "[null]",
]


def refuse(name):
    raise ValueError(name)


def objects(value):
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", [k for k, _ in pairs]), parse_constant=refuse)
    try:
        found, _ = decoder.raw_decode((value or "").lstrip(" \t\r\n"))
    except ValueError:
        return []
    found = found if isinstance(found, list) else [found]
    return [tuple(sorted(x[1])) for x in found if isinstance(x, tuple)]


def by_hand(rows):
    found = defaultdict(list)
    for r in {(r.topic, r.src_partition, r.src_offset): r for r in rows}.values():
        for fields in objects(r.value):
            found[r.topic, fields].append(r)
    return sorted(
        (topic, fields, len(rs), len({(r.src_partition, r.src_offset) for r in rs}), min(r.ts for r in rs), max(r.ts for r in rs))
        for (topic, fields), rs in found.items()
    )


def profile(records):
    return sorted((r.topic, tuple(r.fields), *r[2:]) for r in M.payload_field_profile(records).collect())


def test_odd_payloads(spark):
    rows = [("t", 0, i, at_ms(i), 0, None, value) for i, value in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows + rows[:3], TOPIC_RECORDS)
    assert profile(records) == by_hand(records.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_landed_records(spark, data_dir, folder):
    records = read_table(spark, os.path.join(data_dir, folder), "topic_records")
    assert profile(records) == by_hand(records.collect())
