"""Finds documents that contain passages of benchmark items, also with the passages reordered.

Greedy string tiling compares two word sequences: the longest run of words that both
hold and that no tile covers yet becomes a tile, again and again, until no run of
`min_words` is left. The share of the item's words under tiles does not depend on the
order in which the document has them, so an item is found with its sentences shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from keyflux.session import materialize

# Scripts written without blanks: Thai to Khmer, kana, Han. Each of their characters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
BASE, MODULUS = 1_000_003, (1 << 61) - 1
BLOCK_CHARS = 2_000_000  # text of benchmark items that a task holds at once


def tokens(text: str | None) -> list[str]:
    """Words in lower case, without punctuation; characters where a script has no blanks."""
    return WORD.findall((text or "").lower())


def windows(items: Sequence[int], free: Sequence[bool], size: int) -> Iterator[tuple[int, int]]:
    """Start and running hash (Karp-Rabin) of each run of `size` items that are all free."""
    top, value, length = pow(BASE, size, MODULUS), 0, 0
    for end, item in enumerate(items):
        if not free[end]:
            value = length = 0
            continue
        value, length = (value * BASE + item) % MODULUS, length + 1
        if length > size:
            value = (value - items[end - size] * top) % MODULUS
        if length >= size:
            yield end - size + 1, value


def tiles(item: Sequence[int], text: Sequence[int], min_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles of two sequences of numbers: (start in item, start in text, length). Zeros match nothing."""
    free, open_text, found = [x > 0 for x in item], [x > 0 for x in text], []

    def shared(size: int) -> bool:
        hashes = {value for _, value in windows(item, free, size)}
        return any(value in hashes for _, value in windows(text, open_text, size))

    # Whoever shares a run of n words shares one of n - 1, so the longest can be bisected.
    longest = len(item) + 1
    while longest := bisect_left(range(longest), True, key=lambda size: size >= min_words and not shared(size)):
        size, longest = longest - 1, longest - 1
        if size < min_words:
            break
        places = defaultdict(list)
        for start, value in windows(item, free, size):
            places[value].append(start)
        for at, value in list(windows(text, open_text, size)):
            for start in places.get(value, ()):
                both = list(zip(range(start, start + size), range(at, at + size)))
                if all(free[i] and open_text[j] and item[i] == text[j] for i, j in both):
                    found.append((start, at, size))
                    for i, j in both:
                        free[i] = open_text[j] = False
                    break
    return found


class Benchmark:
    """Items with an index from each run of `min_words` words to the items that hold it."""

    def __init__(self, rows: Sequence[tuple[int, str]], min_words: int):
        self.min_words, self.numbers, self.items, self.seeds = min_words, {}, [], defaultdict(set)
        for place, (key, text) in enumerate(rows):
            item = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in tokens(text)]
            self.items.append((key, item))
            for i in range(len(item) - min_words + 1):
                self.seeds[tuple(item[i : i + min_words])].add(place)

    def covered(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """Items that share a seed with the text, the share of their words under tiles, and the longest tile."""
        get, n = self.numbers.get, self.min_words
        words = [get(w, 0) for w in tokens(text)]
        places, run = defaultdict(set), 0
        for end, word in enumerate(words):
            run = run + 1 if word else 0
            if run >= n and (held := self.seeds.get(tuple(words[end - n + 1 : end + 1]))):
                for item in held:
                    places[item].update(range(end - n + 1, end + 1))
        for place, at in places.items():
            # Only words under a seed can be in a tile; a 0 keeps runs apart that are apart in the text.
            near, last = [], -1
            for i in sorted(at):
                near += [words[i]] if i == last + 1 else [0, words[i]]
                last = i
            key, item = self.items[place]
            lengths = [length for _, _, length in tiles(item, near, n)]
            yield key, sum(lengths) / len(item), max(lengths, default=0)


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_words: int = 5,
    min_coverage: float = 0.6,
    long_run: int = 13,
) -> DataFrame:
    """Columns `doc_id`, `item_id`, `coverage`: documents that hold most of an item's words in tiles.

    A document that quotes `long_run` words of an item or more in one piece is found as well, however
    long the item is. `coverage` is the share of the item's words that the document holds.

    Items with fewer than `min_words` words, and null or empty texts on either side, match
    nothing. Repeated documents give repeated rows. The documents are never shuffled: each
    task compares its own with all items. The items go out in blocks of `BLOCK_CHARS`
    characters, so a benchmark of any size fits, at one pass over the documents a block.
    """
    rows = documents.select(documents[key].cast("long").alias("doc_id"), documents[text].alias("text"))
    types = "doc_id long, item_id long, coverage double"
    found = documents.sparkSession.createDataFrame([], types)
    for block in _blocks(benchmark.select(item_key, item_text)):

        def run(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            held = Benchmark(block, min_words)
            for batch in batches:
                hits = [
                    {"doc_id": batch.column(0)[i].as_py(), "item_id": item, "coverage": share}
                    for i, value in enumerate(batch.column(1))
                    for item, share, longest in held.covered(value.as_py())
                    if share >= min_coverage or longest >= long_run
                ]
                if hits:
                    yield pa.RecordBatch.from_pylist(hits, pa.schema({"doc_id": "int64", "item_id": "int64", "coverage": "float64"}))

        found = found.union(materialize(rows.mapInArrow(run, types)))
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about `BLOCK_CHARS` characters; one block at a time is on the driver."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    if block:
        yield block
