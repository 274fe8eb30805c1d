from collections import Counter

import pytest

from keyflux.llm import line_dedup

SPACES = " \t\n\v\f\r"


def lower(s):
    return "".join(c.lower() if c.isascii() else c for c in s)


def by_hand(rows, at_least):
    found = Counter(k for _, t in rows if t is not None for k in {lower(x.strip(SPACES)) for x in t.split("\n")})
    drop = {k for k, n in found.items() if k and n >= at_least}
    return [(i, t and "\n".join(x for x in t.split("\n") if lower(x.strip(SPACES)) not in drop)) for i, t in rows]


@pytest.mark.parametrize("batches", [1, 9])
def test_drops_the_lines_that_a_count_by_hand_drops(spark, batches):
    # Made-up lines; É and é are different lines, A and a are not.
    lines = ["Menu", " menu\t", "", "É", "é", "own", "menu bar", " menu"]
    rows = [(i, "\n".join(lines[(i * k) % 8] for k in range(1, 5)) + f"\n{i % 13}") for i in range(40)]
    rows += [(None, "Menu\nx"), (None, None), (3, None), (50, ""), (3, "own\nown\nown"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id int, text string, hash int, key int")
    kept = line_dedup.drop_frequent_lines(docs, min_documents=6, batches=batches)
    assert kept.columns == docs.columns
    order = str
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=order) == sorted(by_hand(rows, 6), key=order)


def test_counts_dropped_lines_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb" + "\na" * 5000) for i in range(3)], "doc_id int, text string")
    rows = line_dedup.drop_frequent_lines(docs, min_documents=3, dropped="gone").collect()
    assert {(r["text"], r["gone"]) for r in rows} == {("", 5002)}
    assert line_dedup.drop_frequent_lines(docs.limit(0)).count() == 0


def test_later_crawls_go_on_with_the_counts(spark, scratch_dir):
    folder = f"{scratch_dir}/it's counted"
    crawls = [[(100 * c + i, f"Menu\nonly {c}\n{'Imprint' if i else c}") for i in range(3)] for c in range(6)]  # made-up lines
    for number, rows in enumerate([*crawls, crawls[-1]]):
        crawl = min(number, 5)  # the last one is repeated, as after a restart
        docs = spark.createDataFrame(rows, "doc_id int, text string")
        kept = line_dedup.drop_frequent_lines(docs, min_documents=7, batches=2, counts=folder, crawl=f"week {crawl}")
        so_far = [row for c in crawls[: crawl + 1] for row in c]
        assert sorted(map(tuple, kept.collect())) == [r for r in by_hand(so_far, 7) if r[0] >= 100 * crawl]
    with pytest.raises(ValueError):
        line_dedup.drop_frequent_lines(docs, min_documents=8, counts=folder, crawl="week 6")
