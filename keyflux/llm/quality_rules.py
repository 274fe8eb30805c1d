"""Quality rules applied as a short-circuit cascade.

Rules are independent tests that reject a document. Any order gives the same
verdicts, but not the same work: a document rejected by one rule is not tested
by those after it. The cascade therefore measures each rule's running time and
rejection rate on a sample and puts the rule first that rejects most per second.
Everything is built-in expressions, so the cascade is one projection over the
documents and needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.text import let, words

WINDOW = 5  # words in a window that counts as repeated
SYMBOLS = r"[^#*$%&|<>]+"  # everything but the characters that markup and junk are full of


class Rule(NamedTuple):
    """A named test; `rejects` is true for the documents to reject. Null counts as false."""

    name: str
    rejects: Column


def _from(items: Column, start: int) -> Column:
    return F.slice(items, F.lit(start + 1), F.greatest(F.size(items) - start, F.lit(0)))


def _paired(left: Column, right: Column) -> Column:
    """Hashes of the items at equal places; past the end of the shorter array they mean nothing."""
    return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of `WINDOW` words that occurs twice or more in the text."""

    def windows(w: Column) -> Column:
        # Hashes of 2, then 4, then 5 words in a row.
        five = let(_paired(w, _from(w, 1)), lambda two: _paired(_paired(two, _from(two, 2)), _from(w, WINDOW - 1)))
        return F.slice(five, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))

    def repeats(ranked: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["h"] == F.get(ranked, i)["h"], F.lit(False))

        again = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        # Starts in text order; each adds the part of its window that the one before did not cover.
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["n"] + (at + WINDOW - F.greatest(at, acc["end"]))).alias("n"), (at + WINDOW).alias("end")
            ),
            lambda acc: acc["n"].cast("long"),
        )

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        distinct = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(let(ranked, repeats))

    return let(let(tokens, windows), count)


def features(text: Column, tokens: Column) -> dict[str, Column]:
    """What the standard rules look at, each as an expression on the text and its words."""
    text = F.coalesce(text, F.lit(""))
    with_words = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
        "n_dup_lines": let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(tokens),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        "n_digits": F.length(F.regexp_replace(text, r"[^0-9]+", "")).cast("long"),
    }


def standard_rules(f: Mapping[str, Column]) -> list[Rule]:
    """The rules for prose. `f` maps the names of `features` to expressions or to computed columns.

    A text without words fails `too_short`. The limits leave room: prose has hardly any of
    the symbols, and a thirtieth of its characters are capitals.
    """
    return [
        Rule("too_short", f["n_words"] < 10),
        Rule("repetitive", 100 * f["n_repeat_words"] > 20 * f["n_words"]),
        Rule("symbols", 10 * f["n_symbols"] > f["n_words"]),
        Rule("capitals", 10 * f["n_capitals"] > 3 * f["word_chars"]),
        Rule("digits", 10 * f["n_digits"] > 6 * f["word_chars"]),
        Rule("long_words", f["word_chars"] > 20 * f["n_words"]),
    ]


def order_rules(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """The rules ordered by rejections per second, both measured on about `sample_rows` documents.

    The sample only sets the order, never a verdict. Rules that reject nothing in it come last.
    """
    rate = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.sample(rate, seed).persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            gain[rule.name] = rejected / (time.perf_counter() - start)
        return sorted(rules, key=lambda r: -gain[r.name])
    finally:
        sample.unpersist()


def rejected_by(rules: Sequence[Rule]) -> Column:
    """The first rule that rejects the row, or null. Rules behind it are not evaluated."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.rejects, F.lit(rule.name))
    return cascade.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def keep_good(documents: DataFrame, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The documents that no standard rule rejects, with their columns unchanged.

    Null and empty texts have no words and are rejected. Repeated rows are judged alike.
    """
    column = documents[text]
    order = order_rules(documents.select(column), standard_rules(features(column, words(column))), sample_rows)

    def cascade(tokens: Column) -> Column:
        rules = {rule.name: rule for rule in standard_rules(features(column, tokens))}
        return rejected_by([rules[rule.name] for rule in order])

    return documents.where(let(words(column), cascade).isNull())  # the words are split once for all rules
