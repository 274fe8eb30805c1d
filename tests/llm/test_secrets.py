"""All credentials here are made up for the tests."""

import random
import re

from keyflux.llm import secrets

PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def by_hand(text):
    return sorted(
        (m.start(), list(PATTERNS).index(kind), m.end(), kind)
        for kind, (pattern, group, least) in PATTERNS.items()
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    )


def test_sure_findings_match_a_search_by_hand(spark):
    rng = random.Random(5)
    parts = ["password", "TOKEN", "api_key", "secret", ": ", "=", ' = "', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef0123", "ff", "é", "𝒳", " ", "\n", "x.y", "hunter2!"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + [None, "", "token=abcdef " * 3000]
    docs = spark.createDataFrame([(i, t, "o", 1, 2) for i, t in enumerate(texts)], "doc_id int, text string, source string, value int, `row` int")
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [(f["start"], f["rank"], f["end"], f["kind"]) for f in r["findings"] if f["rank"] < 3]
        assert found == by_hand(texts[r["doc_id"]])
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_copied_examples_are_told_from_live_values(spark):
    copied, own = "Zx9" + "aB3dE6gH" * 5, "Qw7" + "kL2mN8pR" * 5
    rows = [(i, f"see {copied} and token={'f00dfeed' * 3}", f"owner{i}") for i in range(9)]
    rows += [(20, f"see {own}", "owner1"), (20, f"see {own}", "owner1"), (None, f"see {own}", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {(r["doc_id"], f["kind"], f["live"], f["repositories"], f["owners"]) for r in secrets.find_secrets(docs).collect() for f in r["findings"]}
    assert found == {(i, k, False, 9, 9) for i in range(9) for k in ("assign", "hex")} | {(d, "opaque", True, 1, 1) for d in (20, None)}


def test_a_long_key_counts_wherever_its_first_digit_is(spark):
    key = "abcdefghijklmnopqrstuvwxyzabcdefgh7QRSTUVWxyzabc"  # made up; the digit is its 35th character
    docs = spark.createDataFrame([(1, f"see {key}", "o"), (2, f"see {key.lower()}", "o"), (3, f"see {key.replace('7', 'x')}", "o")], "doc_id int, text string, source string")
    assert {r["doc_id"]: [f["kind"] for f in r["findings"]] for r in secrets.find_secrets(docs).collect()} == {1: ["opaque"], 2: [], 3: []}
