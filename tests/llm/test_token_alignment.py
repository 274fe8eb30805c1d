import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from keyflux.llm import token_alignment, tokens

# Made-up texts. The fifth has a sign that the second vocabulary reads as a blank.
TEXTS = [
    "The river rose again, and the bridge closed.", "", None, "  two  blanks\n\n\tand tabs ", "a ▁ sign", "naïve café — 日本語 текст 🙂",
    "x" * 5000, "<|endoftext|> and <s> are plain text", "The river rose again, and the bridge closed.", "\x00\r\n", "unbelievable antidisestablishment",
]


def parts(ids, size):
    """Each token with the byte at which it ends."""
    at = 0
    for i in ids:
        at += size(i)
        yield i, at


def by_hand(texts):
    """Groups by comparing ends one by one, and every link counted on its own."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    own_bytes = {i: t for t, i in tokens.ByteTokenizer().ranks.items()}
    found = []
    for text in texts:
        own, other = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text and "▁" not in text else ([], [])
        own = list(parts(own, lambda i: len(own_bytes[i])))
        other = list(parts(other, lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())))
        ends, last, groups = sorted({e for _, e in own} & {e for _, e in other}), 0, []
        for end in ends:
            groups.append([[i for i, e in side if last < e <= end] for side in (own, other)])
            last = end
        found.append((len(own), len(other), groups))
    links = Counter((x[-1], y[-1]) for *_, groups in found for x, y in groups)
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    for n_a, n_b, groups in found:
        counts = [links[x[-1], y[-1]] for x, y in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield n_a, n_b, written, counts, [n == most[y[-1]] for n, (_, y) in zip(counts, groups)]


@pytest.mark.parametrize("block", [3, token_alignment.BLOCK])
def test_equals_groups_and_counts_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, block int, pair int")
    found = sorted(map(tuple, token_alignment.align(table.repartition(3)).collect()))
    assert found == [(i, *row) for i, row in enumerate(by_hand(TEXTS))]


def test_no_documents_and_documents_without_tokens(spark):
    table = spark.createDataFrame([(1, None), (1, "")], "doc_id int, text string")
    assert [tuple(r) for r in token_alignment.align(table).collect()] == [(1, 0, 0, "", [], [])] * 2
    assert token_alignment.align(table.limit(0)).count() == 0


def test_long_runs_of_white_space_get_the_published_ids():
    own = tokens.ByteTokenizer()
    for text in ["a" + "\n" * 1_000_000 + "b", " " * 1_000_000 + "x <|endoftext|>"]:
        for special in (True, False):
            own.patient.encode_special_tokens = not special
            assert own.ids(text, special) == own.patient.encode(text, add_special_tokens=False).ids
