"""The conversations here are made up for the tests."""

import json
import random

import pytest

from keyflux.llm import tool_calls

CALLS = "conversation int, turn int, place int, call_id string, name string, arguments string, step int"
RESULTS = "conversation int, turn int, call_id string, content string"
SCHEMAS = "name string, parameter string, type string, required boolean"
TOOLS = [("find", "text", "string", True), ("find", "limit", "number", False), ("now", None, None, None)]


def run(spark, calls, results=(), tools=TOOLS):
    frames = (spark.createDataFrame(rows, schema) for rows, schema in (([(*c, 9) for c in calls], CALLS), (list(results), RESULTS), (list(tools), SCHEMAS)))
    return tool_calls.link(*frames).collect()


@pytest.mark.parametrize(
    "name, arguments, problem",
    [
        ("find", '{"text":"a","limit":2}', None), ("find", '{"limit":2.5, "text":"a"}', None), ("now", "{}", None),
        ("find", '{"limit":2}', "missing or mistyped argument"), ("find", '{"text":1}', "missing or mistyped argument"),
        ("find", '{"text":null}', "missing or mistyped argument"), ("find", '{"text":"a","x":1}', "unknown argument"),
        ("find", "[1]", "arguments are not an object"), ("find", '{"text":', "arguments are not an object"),
        ("find", None, "arguments are not an object"), ("lost", "{}", "unknown tool"), (None, "{}", "unknown tool"),
    ],
)
def test_arguments_are_checked(spark, name, arguments, problem):
    assert [r["problem"] for r in run(spark, [(1, 0, 0, "a", name, arguments)], [(1, 1, "a", "x")])] == [problem]


def test_messages_are_canonical_json(spark):
    given = {"text": "é \" \n", "limit": {"b": [1, {"z": None, "a": True}], "a": 1.5}}
    (row,) = run(spark, [(1, 0, 0, "a", "find", json.dumps(given, indent=3))], [(1, 1, "a", "ok"), (1, 2, "a", "later")])
    expected = {"id": "a", "name": "find", "arguments": given, "result": "ok"}
    assert row["message"] == json.dumps(expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_calls_follow_the_calls_they_use(spark):
    rng = random.Random(4)
    names = [f"c{i}" for i in range(12)]
    uses = {n: rng.sample(names[:i], min(i, rng.randint(0, 2))) for i, n in enumerate(names)}
    places = rng.sample(range(12), 12)
    calls = [(1, 0, p, n, "find", json.dumps({"text": [f"${{{u}}}" for u in uses[n]]})) for p, n in zip(places, names)]
    order = [r["call_id"] for r in run(spark, calls + calls[:3])]
    assert sorted(order) == sorted(names)
    assert all(order.index(u) < order.index(n) for n in names for u in uses[n])


def test_odd_rows(spark):
    calls = [
        (1, 0, 0, "a", "find", '{"text":"${b}"}'), (1, 0, 1, "b", "find", '{"text":"${a}"}'), (2, 0, 0, None, "now", "{}"),
        (2, 0, 1, None, "now", "{}"), (2, 1, 0, "a", "find", '{"text":"${lost}"}'), (None, 0, 0, "a", "now", "{}"),
    ]
    rows = run(spark, calls, [(2, 5, "z", None), (None, None, None, "x"), (2, 2, "a", "y")])
    assert sorted((r["conversation"], r["call_id"], r["problem"] or "") for r in rows) == [
        (1, "a", "calls wait for each other"), (1, "b", "calls wait for each other"), (2, "a", ""),
        (2, "call-0-0", "no result"), (2, "call-0-1", "no result"), (2, "z", "result without a call"),
    ]
    assert run(spark, []) == []


def test_calls_that_share_an_identifier_are_all_kept(spark):
    turns = [(1, t, 0, "call_0", "find", json.dumps({"text": "${call_0}" if t else "first"})) for t in (0, 2, 4, 6)]
    twice = [(2, 1, 0, "a", "find", f'{{"text":"{x}"}}') for x in "xy"]
    results = [(1, 1, "call_0", "r0"), (1, 3, "call_0", "r2"), (1, 7, "call_0", "r6"), (1, 8, "call_0", "more")]
    rows = run(spark, turns + turns[:2] + twice, results + [(2, 2, "a", "rx"), (2, 2, "a", "ry"), (2, 0, "a", "early"), (2, 0, "a", "too")])
    found = [(r["conversation"], r["step"], r["turn"], json.loads(r["message"]).get("result"), r["problem"], r["more_results"]) for r in rows]
    again = "reused identifier"
    assert found == [
        (1, 0, 0, "r0", None, []), (1, 1, 2, "r2", again, []), (1, 2, 4, None, f"no result; {again}", []),
        (1, 3, 6, "r6", f"{again}; several results", ["more"]), (2, 0, 1, "rx", None, []), (2, 0, 1, "ry", again, []),
        (2, None, 0, "early", "result without a call", []), (2, None, 0, "too", "result without a call", []),
    ]


def test_arguments_stay_as_they_came(spark):
    long = '{"text":"a","limit":' + "7" * 41 + "}"
    rows = run(spark, [(1, 0, 0, "a", "find", long), (1, 0, 1, "b", "find", '{"text":')], [(1, 1, "a", "x"), (1, 1, "b", "x")])
    assert [(r["arguments"], r["problem"]) for r in rows] == [(long, "rounded number"), ('{"text":', "arguments are not an object")]
