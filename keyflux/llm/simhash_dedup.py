"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint has eight bytes. If two fingerprints differ in at most k bits,
at most k bytes differ and at least 8 - k bytes are equal at the same position. An
inverted index over positional bytes finds the pairs that reach this count. One byte
alone is a poor index key, since each list would hold a 256th of all fingerprints. The
index is therefore keyed by every choice of 8 - k positions with their bytes: the
fingerprints in a list have reached the count by being there. They can differ only in
the k other bytes, which bounds a list by 256^k distinct fingerprints. Within a list the
bit distance is verified, and only links that connect something new are passed on, so
a large group of similar fingerprints gives no more links than members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.components import connected_components
from keyflux.session import materialize

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of `shingle` words, repeats included, with A-Z in lower case. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()  # on bytes, both know only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[min(shingle, len(words)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Columns `doc_id` and `fingerprint` (64 bits as a long), one row for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype="<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    rows = documents.select(documents[key].cast("long").alias("doc_id"), documents[text].cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs of places whose fingerprints differ in at most `max_bits`, enough to connect all that do."""
    group = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= max_bits)
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                yield i, int(j)
                group[group == group[j]] = group[i]


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges `a`, `b` between `node`s of `distinct` whose `fingerprint`s differ in at most `max_bits`."""
    free = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << (8 * p) for p in positions) & 0xFFFFFFFFFFFFFFFF for positions in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for n, m in enumerate(signed)]
    index = distinct.select(F.inline(F.array(*keys)), "fingerprint", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), dtype=np.int64)

        def lists(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Link the rows of each index list; the lists lie one behind the other."""
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            ends = np.append(starts[1:], rows.shape[1])
            edges = [
                (rows[3, s + i], rows[3, s + j])
                for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                for i, j in linked(rows[2, s:e].view(np.uint64), max_bits)
            ]
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0  # the last list may go on in the next batch
            if cut:
                yield from lists(rows[:, :cut])
            rest = rows[:, cut:]
        if rest.shape[1]:
            yield from lists(rest)

    ordered = index.repartition("choice", "bytes").sortWithinPartitions("choice", "bytes")
    return ordered.select(F.col("choice").cast("long"), "bytes", "fingerprint", "node").mapInArrow(run, "a long, b long")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Each document with its `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_bits` bits. The component
    is the smallest key that can be reached over links, the document's own included. Null keys
    get the component of the others with their fingerprint, or null. Repeated rows stay.
    """
    prints = materialize(fingerprints(documents, key, text, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(links(distinct.where("node IS NOT NULL"), max_bits))
    roots = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    # Written out, the roots leave Spark free to split the join at a fingerprint with many copies.
    return prints.join(materialize(roots), "fingerprint").select("doc_id", "fingerprint", "component_id")
