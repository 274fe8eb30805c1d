"""Tells the language of texts with error-correcting output codes.

Each language has a codeword of bits. For every bit a binary classifier (naive Bayes on runs of
one to four characters) tells the languages that have the bit set from the others. A text gets
the language whose codeword costs least against the classifiers' answers, so some of them may be
wrong. Each bit weighs as much for a language as its classifier is sure of that language.

All labelled texts are counted, in one pass that moves a table of `BUCKETS` counts for each task
and language. The number of languages must be one that a driver can hold; that of texts is free.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 4  # characters in a run
BUCKETS = 1 << 16
PIECE = 1 << 20  # characters of a text that are looked at together
SMOOTHING = 0.5
DEPENDENCE = 0.1  # runs overlap, so each counts as this much of an independent observation
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # a row of -1 and 1 for each language
    weights: np.ndarray  # what a run of characters says about each bit, in log odds
    trust: np.ndarray  # what each bit weighs for each language; rows add up to 1


@cache
def letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def runs(text: str) -> Iterator[np.ndarray]:
    """Hashes of all runs of letters and blanks, in pieces. Everything but letters counts as a blank."""
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        part = text[start : start + PIECE + LONGEST - 1]
        signs = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        signs = np.where(letters()[signs], signs, ord(" ")).astype(np.uint64)
        size, found, hashed = min(PIECE, len(part)), [], np.zeros(len(signs), np.uint64)
        for n in range(LONGEST):
            hashed = (hashed[: len(signs) - n] + signs[n:]) * np.uint64(0x9E3779B97F4A7C15)
            found.append((hashed[:size] >> np.uint64(48)).astype(np.int64) % BUCKETS)
        yield np.concatenate(found)


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of `n` languages.

    Up to seven languages have a bit for every way to split them in two. For more, the best of a
    hundred drawn codes is taken: the one whose two nearest codewords differ most.
    """
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 7:
        splits = [(1, *bits) for bits in product((1, -1), repeat=n - 1)][1:]
        return np.array(splits, np.int8).reshape(-1, n).T
    draw, best = np.random.default_rng(0), (-1, np.zeros((n, 0), np.int8))
    for _ in range(100):
        code = draw.choice(np.array([-1, 1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        alike = code.astype(int) @ code.T
        np.fill_diagonal(alike, -code.shape[1])
        best = max(best, (code.shape[1] - alike.max(), code), key=lambda x: x[0])
    return best[1]


def fit(documents: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Fit the classifiers to all texts with a language. Null texts and languages are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        for batch in batches:
            for own, name in zip(*(c.to_pylist() for c in batch.columns)):
                for found in runs(own):
                    waiting[name].append(found)
                    if len(found) > BUCKETS or len(waiting[name]) == 50:  # a count goes over all buckets, so not for each text
                        counts[name] += np.bincount(np.concatenate(waiting.pop(name)), minlength=BUCKETS)
        for name, left in waiting.items():
            counts[name] += np.bincount(np.concatenate(left), minlength=BUCKETS)
        for name, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], names=["language", "run", "n"])

    labelled = documents.select(F.col(text), F.col(language).cast("string")).dropna()
    counted = labelled.mapInArrow(count, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["language"].to_pylist()))
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counted["language"].to_pylist()), counted["run"].to_numpy()] = counted["n"].to_numpy()
    blank = next(runs("  "))  # says nothing, however many signs that are no letters a text has
    table[:, blank] = 0
    return train(languages, table, blank)


def train(languages: Sequence[str], table: np.ndarray, silent: np.ndarray) -> Model:
    """The model for counts of runs by language. A language weighs the same however many texts it has."""
    shares = table + SMOOTHING
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [(shares.T @ (codes == sign)) / np.maximum((codes == sign).sum(axis=0), 1) for sign in (1, -1)]
    weights = np.log(sides[0] / sides[1])
    weights[silent] = 0
    trust = np.maximum(codes * (shares @ weights), 1e-9)
    return Model(list(languages), codes, weights.astype(np.float32), trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def decode(model: Model, answers: np.ndarray) -> np.ndarray:
    """The share of belief in each language (columns) for the classifiers' answers to each text (rows)."""
    cost = np.logaddexp(0, -answers[:, None, :] * model.codes)
    cost = model.codes.shape[1] * (cost * model.trust).sum(axis=2)
    belief = np.exp(cost.min(axis=1, keepdims=True) - cost)
    return belief / belief.sum(axis=1, keepdims=True)


def identify(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text", sure: float = 0.7) -> DataFrame:
    """Each text's `language`, the `score` (0 to 1) of it, and whether it is `ambiguous`: scored below `sure`.

    Null texts and those without letters are `und` with a score of 0, as is every text if no language
    was learned. Repeated rows stay.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(model.languages)
            answers = np.zeros((len(texts), model.codes.shape[1]))
            for i in np.flatnonzero(known):
                for found in runs(texts[i]):
                    answers[i] += np.take(model.weights, found, axis=0).sum(axis=0, dtype=np.float64)
            belief = decode(model, DEPENDENCE * answers) if model.languages else np.zeros((len(texts), 1))
            names = np.where(known, np.array([*model.languages, UNKNOWN], object)[belief.argmax(axis=1)], UNKNOWN)
            score = np.where(known, belief.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score < sure)], names=["key", "language", "score", "ambiguous"]
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"key {key_type}, language string, score double, ambiguous boolean")
    return found.withColumnRenamed("key", key)
