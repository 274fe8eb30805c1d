import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflux.llm import packing
from keyflux.llm.tokens import ByteTokenizer

ODD = ["", " ", "\n\n  x", "it's WE'LL", "naïve — 12ab  ", "日本語 текст", "a" * 3000, " " * 50 + "b", "x\r\n\ty　z", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>\n<|endoftext"]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_and_steps_to_a_neighbour(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_published_tokenizer(spark, data_dir):
    texts = ODD + [r["text"] or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    own, expected = ByteTokenizer(), reference().encode_batch(texts, add_special_tokens=False)
    assert [own.ids(t, special=True) for t in texts] == [e.ids for e in expected]


def test_pieces_give_back_every_document_without_gaps(spark):
    texts = [*ODD, None, "river " * 5000, "a" + "\n" * 300_000 + "b", *["same copy of a text"] * 40]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id int, text string, ids int, place int")
    pieces, own = packing.pack(docs, length=64).collect(), reference()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"]
        by_doc[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(by_doc[i]) for x in part]
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for *_, n in by_doc[i]} == {len(ids)}
    sizes = []
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        sizes.append(ends[-1])
    assert max(sizes) <= 64 and sum(s < 64 for s in sizes) <= 8
    assert packing.pack(docs.limit(0)).count() == 0


def test_documents_on_one_subject_share_sequences(spark):
    # Two made-up vocabularies; neighbours in a sequence should come from one of them.
    subjects = ["river water stream bank flood rain".split(), "market price trade bank stock sale".split()]
    texts = [" ".join(np.random.default_rng(i).choice(subjects[i % 2], 30)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    held = defaultdict(set)
    for p in packing.pack(docs, length=64).collect():
        held[p["sequence_id"]].add(p["doc_id"] % 2)
    assert sum(len(s) == 1 for s in held.values()) > 0.8 * len(held)
