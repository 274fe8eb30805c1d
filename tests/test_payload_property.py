"""The payload decoder against a plain Python reading of the acceptance rule, on generated payloads."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflux.operators import messages as M
from keyflux.sources.tables import TOPIC_RECORDS

INT_TEXT = re.compile(r"[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*\Z")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _reject_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(
    object_pairs_hook=lambda pairs: ("object", pairs),
    parse_int=lambda s: ("int", s),
    parse_float=lambda s: ("float", s),
    parse_constant=_reject_constant,
)


def _as_int(v):
    if isinstance(v, tuple) and v[0] == "int":
        n = int(v[1])
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(INT_TEXT.match(v).group(1))
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


def expected(value):
    """Messages as [(id, quantity)] or the rejection reason, read with Python's json module."""
    if value is None:
        return "not_object_array"
    try:
        first, _ = DECODER.raw_decode(value.lstrip(" \t\n\r"))
    except ValueError:
        return "not_object_array"
    if not isinstance(first, list):
        return "not_object_array"
    for e in first:
        if not (isinstance(e, tuple) and e[0] == "object" and sorted(k for k, _ in e[1]) == ["Id", "Quantity"]):
            return "bad_fields"
    out = []
    for e in first:
        fields = dict(e[1])
        i, q = _as_int(fields["Id"]), _as_int(fields["Quantity"])
        if i is None or q is None:
            return "bad_value"
        out.append((i, q))
    return out


# Generated payload pieces (made up for the test, many deliberately malformed), rendered as text
# with varied spacing and quoting.
numbers = st.one_of(
    st.integers(-(2**31), 2**31 - 1).map(str),
    st.integers(-(2**40), 2**40).map(str),
    st.sampled_from(["1.5", "2e3", "-0", "007", "NaN", "1.0", "99999999999999999999"]),
)
texts = st.one_of(
    numbers.map(lambda n: json.dumps(n)),
    st.sampled_from(['" 12 "', '"+5"', '"１２"', '"n/a"', '""', '"1 2"', '"\\t7"', '"7\\f"', '"7\\u2028"', '"7\\u000b"']),
)
values = st.one_of(numbers, texts, st.sampled_from(["null", "true", "{}", "[1]"]))
names = st.sampled_from(['"Id"', '"Quantity"', '"id"', '"x"'])
space = st.sampled_from(["", " ", "\n  "])


@st.composite
def objects(draw):
    if draw(st.integers(0, 9)) < 7:
        fields = [('"Id"', draw(values)), ('"Quantity"', draw(values))]
        if draw(st.booleans()):
            fields.reverse()
    else:
        fields = draw(st.lists(st.tuples(names, values), max_size=3))
    sp = draw(space)
    return "{" + ",".join(f"{sp}{k}{sp}:{sp}{v}" for k, v in fields) + sp + "}"


@st.composite
def payloads(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(st.sampled_from([None, "", "oops", "null", "{}", "[", "[{'Id':1,'Quantity':2}]", "[1,]"]))
    elements = draw(st.lists(st.one_of(objects(), st.sampled_from(["null", "1", '"x"']) if kind == 1 else objects()), max_size=4))
    body = "[" + ",".join(elements) + "]"
    tail = draw(st.sampled_from(["", " junk", "\n[1]", "]", " ]x"]))
    return draw(space) + body + tail


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=150, max_size=150))
def test_decoder_matches_python_reading(spark, batch):
    rows = [("t", 0, i, None, 0, None, v) for i, v in enumerate(batch)]
    recs = spark.createDataFrame(rows, TOPIC_RECORDS)
    msgs = {}
    for r in M.parse_messages(recs).collect():
        msgs.setdefault(r.src_offset, []).append((r.pos, r.id, r.quantity))
    reasons = {r.src_offset: r.reason for r in M.rejected_payloads(recs).collect()}
    for i, value in enumerate(batch):
        want = expected(value)
        if isinstance(want, str):
            assert reasons.get(i) == want and i not in msgs, value
        else:
            got = [(a, b) for _, a, b in sorted(msgs.get(i, []))]
            assert i not in reasons and got == want, value
