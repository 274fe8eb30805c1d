import random

from keyflux.llm import decontamination as dec


def slow_tiles(item, text, least):
    """Greedy tiling by looking at every pair of places for the longest free match."""
    a, b, total = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and a[i + n] and b[j + n] and item[i + n] == text[j + n] > 0:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < least:
            return total
        total += n
        for k in range(n):
            a[i + k] = b[j + k] = False


def test_tiles_cover_what_a_plain_search_covers():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randint(1, 3) for _ in range(rng.randint(0, 20))]
        text = [rng.randint(0, 3) for _ in range(rng.randint(0, 30))]
        found = dec.tiles(item, text, 3)
        assert sum(n for *_, n in found) == slow_tiles(item, text, 3)
        assert all(item[i : i + n] == text[j : j + n] for i, j, n in found)


def test_finds_reordered_items_and_leaves_others(spark):
    halves = [" ".join(f"{c}{i}" for i in range(12)) for c in "ab"]  # made-up words
    other = " ".join(f"z{i}" for i in range(3000))
    docs = [
        (1, f"{other}. {halves[1].upper()}! {other} {halves[0]}"), (2, halves[0][:20] + other), (3, None), (4, ""),
        (5, " ".join(sorted(" ".join(halves).split(), key=lambda w: w[1:]))), (None, " ".join(halves)), (1, " ".join(halves)),
    ]
    items = [(7, " ".join(halves)), (8, "a0 a1"), (9, None), (None, ""), (7, "q r s t u v")]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, item_id int")
    items = spark.createDataFrame(items, "item_id int, text string")
    rows = dec.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in rows if r["doc_id"]) == [(1, 7, 1.0)] * 2
    assert len(rows) == 3
    assert dec.contaminated(docs, items.limit(0)).count() == dec.contaminated(docs.limit(0), items).count() == 0


def test_many_blocks_give_the_same_rows(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(8))) for i in range(5)], "item_id int, text string")
    docs = items.withColumnRenamed("item_id", "doc_id")
    monkeypatch.setattr(dec, "BLOCK_CHARS", 50)
    assert sorted((r["doc_id"], r["item_id"]) for r in dec.contaminated(docs, items).collect()) == [(i, i) for i in range(5)]


def test_finds_long_quotations_and_text_without_blanks(spark):
    item = [f"w{i}" for i in range(100)]  # made-up words
    chinese = "水在标准大气压下的沸点是一百摄氏度"
    docs = [(1, " ".join(["x", *item[40:53], "y"])), (2, " ".join(["x", *item[40:52], "y", *item[:6]])), (3, f"有人说{chinese}，对吗"), (4, "水在河里，沸点很高")]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, chinese)], "item_id int, text string")
    assert sorted(map(tuple, dec.contaminated(docs, items).collect())) == [(1, 1, 0.13), (3, 2, 1.0)]


def test_words_of_spaced_scripts_stay_whole():
    assert dec.tokens("L'Été 2024, naïve_x 한국어 тест カタ word水") == ["l", "été", "2024", "naïve_x", "한국어", "тест", "カ", "タ", "word", "水"]
