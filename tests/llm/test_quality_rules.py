from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflux.llm import quality_rules as rules
from keyflux.llm.text import words

PROSE = "Each of these lines was written for this test and says something new about rivers and hills."


def repeated(text):
    """Count the covered positions window by window."""
    w = text.split()
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    return len({i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)})


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["a", "b", "é", "\n", " "]), max_size=40).map(" ".join), min_size=30))
def test_counts_match_a_count_by_hand(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    f = rules.features(F.col("text"), F.col("words"))
    rows = frame.withColumn("words", words(F.col("text"))).select("id", *(c.alias(n) for n, c in f.items())).collect()
    for row in rows:
        text = texts[row["id"]]
        lines = [x for x in text.split("\n") if x.strip()]
        assert row["n_words"] == len(text.split())
        assert row["word_chars"] == sum(map(len, text.split()))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated(text)


def test_cascade_keeps_prose_and_rejects_junk(spark):
    texts = [
        (1, PROSE), (2, None), (3, ""), (4, "Too short."), (5, "buy now at our shop " * 9),
        (6, " ".join(f"{w}###" for w in PROSE.split())), (7, PROSE.upper()), (1, PROSE),
        (8, " ".join(str(n) for n in range(100))), (9, " ".join(f"word{n} river" for n in range(20000))),
    ]  # made up for this test
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id int, text string, words string")
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 9]
    assert rules.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("flip", [False, True])
def test_order_does_not_change_verdicts(spark, flip):
    docs = spark.createDataFrame([(PROSE,), ("x " * 30,), ("# # #",)], "text string")
    listed = rules.standard_rules(rules.features(F.col("text"), words(F.col("text"))))
    verdict = rules.rejected_by(listed[::-1] if flip else listed)
    assert docs.where(verdict.isNull()).collect() == [(PROSE,)]


def test_the_rule_that_rejects_most_comes_first(spark):
    docs = spark.range(1000)
    listed = [rules.Rule("none", F.col("id") < 0), rules.Rule("most", F.col("id") >= 0)]
    assert [r.name for r in rules.order_rules(docs, listed)] == ["most", "none"]
