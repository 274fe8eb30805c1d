"""Judges web addresses by rules and, where none fits, by the words in their names.

Host names run words together, as in "cheappills". A unigram model, counted over the texts
of the corpus, splits each host into its most probable words (Viterbi). A multinomial naive
Bayes classifier then weighs the words of host and path. Hosts are split once each, and the
word counts are joined to them as a table, so neither has to fit in a task.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.text import ascii_lower
from keyflux.session import materialize

UNSEEN = 2.3  # what each letter costs that no known word covers
BUCKETS = 1 << 18  # words share a weight if their hashes agree, so that weights have a bounded size
LETTERS = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with `path`."""

    host: str
    path: str
    block: bool


# Names of sites to block and to allow, as words. A start for projects without labelled addresses.
BLOCKED = (
    "adult video", "online casino bonus", "sex cams",
    "buy viagra", "poker jackpot", "porn tube", "hot girls", "lottery winner", "fast loans",
    "replica watches", "click ads", "slots bonus", "discount pharmacy pills", "betting odds",
    "crypto giveaway", "free spins casino", "cheap meds", "escort service", "track click",
)
ALLOWED = (
    "city library", "daily news", "open science", "river museum", "health journal", "free software", "school history",
    "weather report", "book review", "travel guide", "garden blog", "music archive", "public radio", "fast food recipes",
    "world atlas", "win the match report", "buy local food", "hot springs park", "video lectures", "farm museum",
    "train track maps", "service manual", "university press", "cheap travel guide", "watches history",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path. Both are empty if there is no `://`."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    part = [F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return ascii_lower(part[0]), part[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of `rule` (host and path of the longest rule that fits) and `block`; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,block:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.block).alias("block"))).otherwise(found)
    return found


def split_host(host: str, starts: Iterable[int], words: Iterable[str], counts: Iterable[int], total: int) -> list[str]:
    """The most probable words of a host. `words` occur in it at `starts`; other signs separate words.

    Runs that no word covers cost more the longer they are, so that known words win over them.
    """
    known: dict[int, list[tuple[int, float]]] = {}
    for start, word, n in zip(starts, words, counts):
        known.setdefault(start + len(word), []).append((start, math.log(n / total)))
    found = []
    for run in LETTERS.finditer(host):
        name, first = run[0], run.start()
        best = [(0.0, 0)]  # for each end: log probability, start of the last word
        unseen = (-math.inf, 0)  # the same if no known word ends here
        for end in range(1, len(name) + 1):
            unseen = max((unseen[0] - UNSEEN, unseen[1]), (best[-1][0] - math.log(total) - UNSEEN, end - 1))
            choices = [(best[s - first][0] + p, s - first) for s, p in known.get(first + end, ()) if s >= first]
            best.append(max(unseen, *choices) if choices else unseen)
        cuts = [len(name)]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][1])
        found += [name[a:b] for b, a in zip(cuts, cuts[1:])][::-1]
    return found


class Weights(NamedTuple):
    """A fitted classifier: log odds of blocking, before any word is seen and for each bucket of words."""

    prior: float
    words: np.ndarray

    def score(self, words: Iterable[str]) -> float:
        return self.prior + sum(float(self.words[bucket(word)]) for word in words)


def bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % BUCKETS


def weigh(counts: Iterable[tuple[int, int, int]], prior: float = 0.0) -> Weights:
    """Naive Bayes weights, add-one smoothed, for the buckets' counts in blocked and in allowed addresses."""
    found = np.zeros((2, BUCKETS))
    for place, blocked, allowed in counts:
        found[:, place] = blocked, allowed
    seen = found.sum(axis=0) > 0
    shares = (found + 1) / (found.sum(axis=1, keepdims=True) + max(1, seen.sum()))
    return Weights(prior, np.where(seen, np.log(shares[0] / shares[1]), 0.0))


def weigh_names(blocked: Sequence[str], allowed: Sequence[str]) -> Weights:
    """Weights for names of sites, given as words."""
    counts = [Counter(bucket(w) for name in names for w in name.split()) for names in (blocked, allowed)]
    return weigh((place, counts[0][place], counts[1][place]) for place in counts[0] | counts[1])


def fit(labelled: DataFrame, counts: DataFrame, url: str = "url", blocked: str = "blocked") -> Weights:
    """Weights for a table of addresses and whether each is blocked, of any size.

    Hosts are split by the word counts of `count_words`. All words of all addresses count; what the
    driver gets is two numbers for each bucket. Rows without a label or an address are left out, and
    repeated rows count as often as they occur.
    """
    host, path = host_and_path(labelled[url])
    rows = labelled.select(host.alias("host"), path.alias("path"), labelled[blocked].cast("boolean").alias("blocked")).where("blocked IS NOT NULL AND host <> ''")
    split = materialize(host_words(rows, counts))
    own = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}++"), F.lit(0))
    words = rows.join(split, "host").select("blocked", F.explode(F.concat("words", own)).alias("word"))
    place = (F.crc32(F.col("word").cast("binary")) % BUCKETS).cast("int").alias("place")
    sides = [F.count_if("blocked"), F.count_if(~F.col("blocked"))]
    n_blocked, n_allowed = rows.agg(*sides).first()
    return weigh(words.groupBy(place).agg(*sides).collect(), math.log((n_blocked + 1) / (n_allowed + 1)))


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """Columns `word` and `n`: how often each word of letters occurs in a column of texts or pages."""
    plain = F.lower(F.regexp_replace(texts[text], r"<[^>]*+>", " "))
    words = texts.select(F.explode(F.regexp_extract_all(plain, F.lit(r"\p{L}++"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def host_words(hosts: DataFrame, counts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Columns `host` and `words` for each distinct host. Words of `extra` are counted once more each."""
    more = hosts.sparkSession.createDataFrame([(w, 1) for name in extra for w in name.split()], "word string, n long")
    counts = materialize(counts.union(more).groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    sizes = F.array(*[F.lit(r[0]) for r in counts.select(F.length("word")).distinct().collect()]).cast("array<int>")
    distinct = hosts.select("host").distinct()
    starts = F.sequence(F.lit(1), F.length("host"))
    pieces = (
        distinct.where("host <> ''")
        .select("host", F.explode(starts).alias("start"))
        .select("host", "start", F.explode(F.filter(sizes, lambda n: n <= F.length("host"))).alias("size"))
        .where(F.col("start") + F.col("size") <= F.length("host") + 1)
        .select("host", (F.col("start") - 1).alias("start"), F.substring("host", F.col("start"), F.col("size")).alias("word"))
    )
    known = pieces.join(counts, "word").groupBy("host").agg(F.collect_list(F.struct("start", "word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(host: pd.Series, known: pd.Series) -> pd.Series:
        found = ([] if k is None else k for k in known)
        return pd.Series(
            [split_host(h, [x["start"] for x in k], [x["word"] for x in k], [x["n"] for x in k], total) for h, k in zip(host, found)]
        )

    return distinct.join(known, "host", "left").select("host", split("host", "known").alias("words"))


def judge(
    pages: DataFrame,
    counts: DataFrame,
    rules: Sequence[Rule] = (),
    key: str = "page_id",
    url: str = "url",
    weights: Weights | None = None,
) -> DataFrame:
    """Each page's `page_id`, `host`, `path`, fitting `rule`, host `words`, `score` and `verdict`.

    The longest fitting rule decides. Without one, a positive score (log odds of the words in host
    and path) blocks. `counts` has the word counts of `count_words`, and `weights` those of `fit`.
    Without weights, the listed names serve as an example. Null addresses have an empty host and
    path and are allowed. Repeated rows stay.
    """
    host, path = host_and_path(pages[url])
    rows = pages.select(pages[key].alias("page_id"), host.alias("host"), path.alias("path"))
    listed = () if weights else (*BLOCKED, *ALLOWED)
    weights = weights or weigh_names(BLOCKED, ALLOWED)

    @F.pandas_udf("double")
    def score(words: pd.Series, path: pd.Series) -> pd.Series:
        tokens = ([*(() if w is None else w), *LETTERS.findall(p.lower())] for w, p in zip(words, path))
        return pd.Series([weights.score(found) if found else 0.0 for found in tokens], dtype=np.float64)

    split = materialize(host_words(rows, counts, listed))  # each host is split once
    judged = rows.join(split, "host", "left").select(
        "page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"), "words", score("words", "path").alias("score")
    )
    block = F.coalesce("found.block", F.col("score") > 0)
    return judged.select(
        "page_id", "host", "path", "found.rule", "words", "score", F.when(block, "block").otherwise("allow").alias("verdict")
    )
