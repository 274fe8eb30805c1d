"""Packs documents into training sequences so that neighbours in a sequence are alike.

A document's tokens are hashed to a vector of `DIMENSIONS` numbers. What counts is its direction
from the mean of all documents, since long documents lie nearer to the mean than short ones. The
directions are cut into a grid, and the cells are walked along a Hilbert curve, which keeps near
cells near. The curve is cut into stretches of about as many tokens each. Each task sorts one and
fills sequences from it, cutting documents where a sequence is full. Only the last sequence of a
task has room left. A stretch may end within a cell, so copies spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.tokens import ByteTokenizer
from keyflux.session import materialize

DIMENSIONS, BITS = 4, 7
COARSE = 14  # bits of a place that tell where a stretch ends
TASK_TOKENS, MOST_TASKS = 1 << 21, 50_000  # tokens of a stretch, or more if there would be more stretches than that
END = 1  # id behind every document


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of `cells` (whole numbers below 2^bits).

    Works from the highest bit down: each level reflects or swaps the axes below it, so that
    the curve leaves one cell where it enters the next, and the result is a Gray code.
    """
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axis ^ swap
    gray = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    shift = 1
    while shift < bits * len(axes):
        gray, shift = gray ^ gray >> shift, 2 * shift
    return gray


def tokenized(documents: DataFrame, key: str, text: str, vocabulary: str | None) -> DataFrame:
    """Columns `doc_id`, `ids` (two bytes an id), and `v0`.. with the hashed vector."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(vocabulary)
        if tokenizer.encoding.n_vocab > 1 << 16:
            raise ValueError("ids are kept in two bytes, so a vocabulary has 65,536 entries at most")
        project = np.random.default_rng(0).standard_normal((tokenizer.encoding.n_vocab, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            ids = [np.array([*tokenizer.ids(t.as_py() or "", special=True), END], dtype="<u2") for t in batch.column(1)]
            # Each id counts once, else frequent words would decide.
            vectors = np.array([project[np.unique(x)].mean(axis=0) for x in ids], dtype=np.float64).reshape(-1, DIMENSIONS)
            packed = pa.array([x.tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, *map(pa.array, vectors.T)], names=["doc_id", "ids", *names])

    rows = documents.select(documents[key].cast("long").alias("doc_id"), documents[text].alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, " + ", ".join(f"{n} double" for n in names))


def pack(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """The pieces of all documents in sequences of `length` tokens.

    Columns: `doc_id`, `start` and `length` of the piece in its document, `doc_tokens` (the
    document's ids, one `END` included), `sequence_id`, `offset` of the piece in its sequence,
    and `ids`, the piece's token ids (four bytes each, little-endian). Offsets leave no gaps. Null and empty texts are an `END`
    alone. Repeated rows are packed as often as they occur.
    """
    rows = materialize(tokenized(documents, key, text, vocabulary))
    vector = [F.col(f"v{i}") for i in range(DIMENSIONS)]
    mean = np.array([x or 0.0 for x in rows.agg(*(F.avg(v) for v in vector)).first()])

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        apart = np.column_stack(columns) - mean
        apart /= np.maximum(np.sqrt((apart**2).sum(axis=1, keepdims=True)), 1e-12)
        return pd.Series(hilbert_key(np.minimum((apart + 1) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS))

    # Tokens before and in each of the coarse cells, of which there are 2^COARSE at most.
    coarse = F.shiftright(place(*vector), DIMENSIONS * BITS - COARSE).cast("int")
    cells = np.zeros(1 << COARSE, np.int64)
    for cell, n in rows.groupBy(coarse).agg(F.sum(F.octet_length("ids") / 2).cast("long")).collect():
        cells[cell] = n
    before, total = np.concatenate([[0], cells.cumsum()[:-1]]), int(cells.sum())
    tasks = min(max(1, total // TASK_TOKENS), MOST_TASKS)

    @F.pandas_udf("int")
    def stretch(place: pd.Series, within: pd.Series) -> pd.Series:
        cell = place.to_numpy() >> DIMENSIONS * BITS - COARSE
        return pd.Series(((before[cell] + within * cells[cell]) * tasks / max(1, total)).clip(0, tasks - 1).astype(np.int32))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first = 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            pieces = []
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = np.frombuffer(packed.as_buffer(), dtype="<u2"), 0
                while start < len(ids):
                    end = min(len(ids), start + length - at % length)
                    pieces.append((doc, start, end - start, len(ids), first + at // length, at % length, ids[start:end].astype("<u4").tobytes()))
                    start, at = end, at + end - start
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    within = F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(1 << 20)) / (1 << 20)
    placed = rows.select("doc_id", "ids", place(*vector).alias("place"), within.alias("within"))
    dealt = placed.select("doc_id", "ids", "place", stretch("place", "within").alias("stretch")).repartitionById(tasks, "stretch")
    ordered = dealt.sortWithinPartitions("place", "doc_id")
    schema = ", ".join(f"{n} long" for n in names[:-1]) + ", ids binary"
    return ordered.select("doc_id", "ids").mapInArrow(fill, schema)
