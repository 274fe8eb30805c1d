from collections import Counter

import numpy as np
import pytest

from keyflux.llm import language_id

# Made-up prose from a few common words of each language.
WORDS = {
    "en": "the river and of which that with water they were going through",
    "de": "der fluss und nicht auch wasser sich durch werden ging eine über",
    "fr": "la rivière et les des que eau avec nous étaient dans être",
}


def sentences(language, n, words, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS[language].split(), words)) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, name, 0) for i, name in enumerate(WORDS) for t in sentences(name, 40 if i else 300, 20, i)]
    rows += [(None, "en", 0), ("", "de", 0), ("ohne Sprache", None, 0)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string, run int").repartition(4))


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12, 60])
def test_codewords_differ_and_every_bit_splits_the_languages(n):
    codes = language_id.codewords(n)
    assert len(codes) == n and len({tuple(c) for c in codes}) == n
    if n > 1:
        apart = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
        assert apart >= codes.shape[1] / 4 and (np.abs(codes.sum(axis=0)) < n).all()


def test_wrong_answers_of_single_classifiers_are_corrected(model):
    codes = language_id.codewords(7)
    own = model._replace(codes=codes, trust=np.full(codes.shape, 1 / codes.shape[1]))
    for i, code in enumerate(codes):
        answers = 3.0 * code
        answers[:10] *= -1  # codewords of seven languages differ in 32 bits
        assert language_id.decode(own, answers[None])[0].argmax() == i


def test_finds_the_language_of_new_texts(spark, model):
    rows = [(name, t) for name in WORDS for t in sentences(name, 50, 4, 99)]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    assert len(found) == 150 and sum(r["doc_id"] == r["language"] for r in found) >= 147
    assert all(0 <= r["score"] <= 1 and r["ambiguous"] == (r["score"] < 0.7) for r in found)


def test_odd_texts(spark, model):
    long = "the river and the water " * 100_000 + "123 " * 500_000
    rows = [(1, None), (2, ""), (3, "123 --- \n"), (4, long), (4, long), (5, "x")]
    found = language_id.identify(spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, language int"), model)
    assert Counter(r["language"] for r in found.where("doc_id < 5").collect()) == {"und": 3, "en": 2}
    assert found.where("doc_id = 5").first()["ambiguous"]
    assert language_id.identify(found.select("doc_id", found.language.alias("text")).limit(0), model).count() == 0


def test_one_language_and_none(spark):
    table = spark.createDataFrame([(1, "water", "en"), (2, None, None)], "doc_id int, text string, lang string")
    assert [r[1:] for r in language_id.identify(table, language_id.fit(table)).collect()] == [("en", 1.0, False), ("und", 0.0, True)]
    assert {r[1] for r in language_id.identify(table, language_id.fit(table.limit(0))).collect()} == {"und"}


def test_pieces_of_a_long_text_have_the_runs_of_the_whole(monkeypatch):
    text = "The river rose, and the water came through."
    whole = Counter(np.concatenate(list(language_id.runs(text))).tolist())
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert Counter(np.concatenate(list(language_id.runs(text))).tolist()) == whole
