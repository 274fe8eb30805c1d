"""Aligns the token ids that two tokenizers give the same text, and counts how often ids meet.

The tokens of both cover the same bytes. Wherever a token of each ends at the same byte, a
group ends, and the group's last two tokens are linked. Most groups hold one token of each with
the same bytes. For these a table from the ids of one vocabulary to those of the other is made
beforehand, and they are counted in a vector as long as the vocabulary. Only the pairs of
irregular groups are counted by shuffling, once for each block of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.tokens import SPECIAL, ByteTokenizer
from keyflux.session import write_out

BLOCK = 1 << 18  # tokens after which a block of documents is full; sets the work of one step, not the result


class Alignment(NamedTuple):
    """The groups of some texts in a row. `a_last` and `b_last` mark the tokens that end a group."""

    a_last: np.ndarray
    b_last: np.ndarray
    keys: np.ndarray  # of each group's link: id of A * 65536 + id of B
    exact: np.ndarray  # whether the group is one token of each with the same bytes


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and the table from ids of A to ids of B with the same bytes."""

    def __init__(self, a: str | None, b: str | None) -> None:
        self.a_path, self.b_path = a, b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def __reduce__(self) -> tuple:
        return Vocabularies, (self.a_path, self.b_path)  # tasks load the files themselves

    @cached_property
    def a(self) -> ByteTokenizer:
        return ByteTokenizer(self.a_path)

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.b_path)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        found = {i: t for t, i in [*self.a.ranks.items(), *((t.encode(), i) for t, i in SPECIAL.items())]}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1."""
        found = {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        return np.array([found.get(t, -1) for t in self.a_bytes])

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array([len(t) for t in self.a_bytes]), np.array([len(t) for t in self.b_bytes])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text behind a blank. None at all if a tokenizer doesn't keep every byte."""
        for text in texts:
            own = self.a.ids(" " + text, special=False) if text else []
            other = self.b.encode(text) if text else []
            whole = (" " + text).encode() if text else b""
            kept = all(b"".join(map(t.__getitem__, ids)) == whole for t, ids in ((self.a_bytes, own), (self.b_bytes, other)))
            yield np.array(own if kept else [], "<u2"), np.array(other if kept else [], "<u2")

    def align(self, a: np.ndarray, b: np.ndarray) -> Alignment:
        """The groups of the ids of whole texts in a row; the end of a text ends a group."""
        ends = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        marks = np.zeros((2, ends[0][-1] + 1 if len(a) else 0), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        a_last, b_last = marks[1, ends[0]], marks[0, ends[1]]
        alone = [np.diff(np.flatnonzero(last), prepend=-1) == 1 for last in (a_last, b_last)]
        keys = a[a_last] << 16 | b[b_last]
        return Alignment(a_last, b_last, keys, alone[0] & alone[1] & (self.same[keys >> 16] == (keys & 0xFFFF)))

    @cached_property
    def marked(self) -> np.ndarray:
        """The texts of all ids of A, then of B, each first with a comma behind it, then with the sign that ends a group."""
        sizes = [len(s) for s in self.sizes]
        return np.array([f"{i}{sign}" for n, end in zip(sizes, "|;") for sign in ("," + end) for i in range(n)], object)

    def written(self, a: np.ndarray, b: np.ndarray, groups: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """Every id of both in order of groups with the sign behind it, and the place of each id of A among them."""
        before = [np.cumsum(last) - last for last in groups[:2]]  # groups before that of each token
        ends = [np.append(np.flatnonzero(last) + 1, 0) for last in groups[:2]]
        place_a = np.arange(len(a)) + np.where(before[0] > 0, ends[1][before[0] - 1], 0)
        place_b = np.arange(len(b)) + ends[0][before[1]]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[place_a] = a + groups.a_last * len(self.sizes[0])
        codes[place_b] = 2 * len(self.sizes[0]) + b + groups.b_last * len(self.sizes[1])
        return self.marked[codes], place_a


def ids_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and where each row's begin and end."""
    packed = [x.as_buffer() for x in column if x.is_valid]
    return np.frombuffer(b"".join(packed), "<u2").astype(np.int64), np.array([0, *accumulate(x.size // 2 for x in packed)])


def align(documents: DataFrame, key: str = "doc_id", text: str = "text", a: str | None = None, b: str | None = None) -> DataFrame:
    """Each document's ids in both vocabularies by group, and how common its links are in all documents.

    `a` is a byte-level vocabulary (a file of ranks) and `b` a sentencepiece model; by default both
    come from the folder `TOKENIZER_DIR`. Texts are encoded with a blank in front and without special
    tokens, so their strings are plain text.

    Columns: `doc_id`, `n_a` and `n_b` (tokens), `groups` (like `a1,a2|b1;a3|b2,b3`), and for the link
    of each group `counts` (how many links in all documents join the same ids) and `best` (whether no
    other id of A is joined to the link's id of B more often). Null and empty texts, and texts that a
    tokenizer changes, have no tokens. Repeated rows count as often as they occur.
    """
    both = Vocabularies(a, b)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            blocks, packed = [], ([], [])
            for ids in both.encode(batch.column(1).to_pylist()):
                if size > BLOCK:
                    block, size = block + 1, 0
                size += len(ids[0])
                blocks.append(block)
                for column, x in zip(packed, ids):
                    column.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)], names=["doc_id", "block", "a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Irregular pairs by block, then the exact ones of the whole task, whose block is null."""
        def rows(block: int | None, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([block] * len(keys), pa.int64()), pa.array(keys, pa.int64()), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "pair", "n"])

        exact = np.zeros(len(both.same), np.int64)
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]):
                groups = both.align(*(ids_of(batch.column(i).slice(start, end - start))[0] for i in (1, 2)))
                exact += np.bincount(groups.keys[groups.exact] >> 16, minlength=len(exact))
                yield rows(int(blocks[start]), *np.unique(groups.keys[~groups.exact], return_counts=True))
        seen = np.flatnonzero(exact)
        yield rows(None, seen << 16 | both.same[seen], exact[seen])

    documents = documents.select(F.col(key).cast("long"), F.col(text))
    ids = write_out(documents.mapInArrow(encode, "doc_id long, block long, a binary, b binary"))
    pairs = write_out(ids.select("block", "a", "b").mapInArrow(count, "block long, pair long, n long"))
    totals = write_out(pairs.groupBy("pair").agg(F.sum("n").alias("total"), F.first(F.isnull("block")).alias("exact")))

    # Both are as long as a vocabulary at most.
    common, most = np.zeros(len(both.same), np.int64), np.zeros(len(both.sizes[1]), np.int64)
    for pair, total in totals.where("exact").select("pair", "total").collect():
        common[pair >> 16] = total
    for other, total in totals.groupBy(F.col("pair").bitwiseAND(0xFFFF)).agg(F.max("total")).collect():
        most[other] = total

    def describe(docs: pa.Table, known: pa.Table) -> pa.Table:
        (own, starts), (other, _) = ids_of(docs["a"]), ids_of(docs["b"])
        groups = both.align(own, other)
        counts = common[groups.keys >> 16]
        if len(known):
            order = np.argsort(pair := known["pair"].to_numpy())
            counts[~groups.exact] = known["total"].to_numpy()[order][np.searchsorted(pair[order], groups.keys[~groups.exact])]
        best = counts == most[groups.keys & 0xFFFF]
        texts, places = both.written(own, other, groups)
        bounds = np.append(places, len(texts))[starts]
        links = np.concatenate([[0], np.cumsum(groups.a_last)])[starts]
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_a": pa.array(np.diff(starts), pa.int64()),
            "n_b": pa.array(np.diff(ids_of(docs["b"])[1]), pa.int64()),
            "groups": pa.array(["".join(texts[i:j])[:-1] for i, j in pairwise(bounds)], pa.string()),
            "counts": pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(counts)),
            "best": pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(best)),
        })

    known = pairs.where("block IS NOT NULL").select("block", "pair").distinct().join(totals.select("pair", "total"), "pair")
    result = "doc_id long, n_a long, n_b long, groups string, counts array<long>, best array<boolean>"
    return ids.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(describe, result)
