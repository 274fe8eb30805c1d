import random

import numpy as np
import pytest
import xxhash

from keyflux.llm import simhash_dedup as sim
from keyflux.llm.components import connected_components


def groups(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = list(range(60))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(100, n) for n in range(101, 120)] + [(200, 200), (201, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == groups(range(60), edges[:59]) | {n: 100 for n in range(100, 120)}


def test_fingerprint_counts_bits_of_shingle_hashes():
    def plain(text):
        w = "".join(c.lower() if c.isascii() else c for c in text).split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    for text in ("", " \n", "One", "One two", "É a B c\td e f g", "same same same same same", "w x y z " * 30000):
        assert sim.fingerprint(text.encode()) == plain(text)
    assert sim.fingerprint(None) == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for p in list(prints) * 3:
        for _ in range(6):
            prints.add(p := p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = list(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    edges = [tuple(r) for r in sim.links(frame, max_bits).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in edges)
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert groups(range(len(prints)), edges) == groups(range(len(prints)), near)


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    own = sim.fingerprint(base.encode())
    others = (f"{base} more{i}" for i in range(9999))
    close = next(t for t in others if 0 < (sim.fingerprint(t.encode()) ^ own).bit_count() <= 2)
    rows = [(5, base), (3, base.upper()), (9, close), (7, "something else"), (None, base), (None, "alone"), (8, None), (6, ""), (7, "something else")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, node int")
    found = [(r["doc_id"], r["component_id"]) for r in sim.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (3, 3), (9, 3), (7, 7), (None, 3), (None, None), (8, 6), (6, 6), (7, 7)], key=str)
    assert sim.near_duplicates(docs.limit(0)).count() == 0
