import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from keyflux.llm import url_filter as urls


def test_split_is_the_most_probable_of_all_splits():
    rng, total = random.Random(2), 1000
    for _ in range(200):
        counts = {"".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 200) for _ in range(6)}
        name = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        at = [(i, w, n) for w, n in counts.items() for i in range(len(name)) if name.startswith(w, i)]

        def value(words):
            return sum(math.log(counts[w] / total) if w in counts else -math.log(total) - 2.3 * len(w) for w in words)

        cuts = (c for k in range(len(name)) for c in itertools.combinations(range(1, len(name)), k))
        best = max(value([name[a:b] for a, b in zip((0, *c), (*c, len(name)))]) for c in cuts)
        found = urls.split_host(f"1.{name}-9", [i + 2 for i, *_ in at], [w for _, w, _ in at], [n for *_, n in at], total)
        assert "".join(found) == name and math.isclose(value(found), best)


def test_hosts_paths_and_rules(spark):
    rules = [urls.Rule("net", "/", True), urls.Rule("a.net", "/en/", False), urls.Rule("com", "/de/", True)]
    cases = [
        ("HTTP://X.A.Net/en/1?q#f", "x.a.net", "/en/1", "a.net/en/"), ("http://a.net?x/en/", "a.net", "", None),
        ("//a.net/en/", "", "", None), (None, "", "", None), ("", "", "", None), ("x://É.b.net/", "É.b.net", "/", "net/"),
        ("http://xa.net/en/", "xa.net", "/en/", "net/"), ("http://com/de/#x", "com", "/de/", "com/de/"), ("a://b://c/d", "b:", "//c/d", None),
    ]
    frame = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, url string")
    host, path = urls.host_and_path(F.col("url"))
    rows = frame.select("id", host.alias("h"), path.alias("p"), urls.fitting_rule(host, path, rules)["rule"].alias("r")).collect()
    assert [(r["h"], r["p"], r["r"]) for r in sorted(rows)] == [c[1:] for c in cases]


def test_judges_names_it_was_not_fitted_on(spark):
    # Made-up sites, joined from words in other combinations than the classifier was fitted on.
    bad = ["casinopills", "freebetsbonus", "cheapviagra", "pokerslots", "adultcams", "winjackpot", "clickads", "pornvideo"]
    good = ["citymuseum", "dailyweather", "openlibrary", "schoolbook", "gardenguide", "publicscience", "riverpark", "ththre"]
    rows = [(i, f"https://www.{n}.example/x") for i, n in enumerate(bad + good)] + [(None, None), (3, "http://" + "long" * 900), (0, f"https://www.{bad[0]}.example/x")]
    pages = spark.createDataFrame([(*r, "<p>the free city, the open river</p>", 1) for r in rows], "page_id int, url string, html string, n int")
    found = urls.judge(pages, urls.count_words(pages, "html")).collect()
    assert len(found) == len(rows)
    verdicts = {r["host"]: r["verdict"] for r in found}
    right = sum(verdicts[f"www.{n}.example"] == v for names, v in ((bad, "block"), (good, "allow")) for n in names)
    assert right >= 0.9 * len(bad + good)
    assert verdicts[""] == "allow"
    assert urls.judge(pages.limit(0), urls.count_words(pages.limit(0), "html")).count() == 0


def test_listed_names_are_not_sites_of_the_tables(spark, data_dir):
    host, _ = urls.host_and_path(F.col("url"))
    hosts = {r[0] for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select(host).distinct().collect()}
    assert not [name for name in urls.BLOCKED + urls.ALLOWED if any(name.replace(" ", "") in h.replace("-", "") for h in hosts)]


def test_long_words_are_known_words(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    pages = spark.createDataFrame([(1, f"http://die{word}.example/", f"<p>die {word}, die")], "page_id int, url string, html string")
    assert urls.judge(pages, urls.count_words(pages, "html")).first()["words"][:2] == ["die", word]


def test_weights_of_labelled_addresses_equal_a_plain_count(spark):
    # Made-up addresses and labels.
    rows = [("http://casino-river.example/win/now", True), ("http://casino.example/win", True), ("http://river.example/map", False),
            ("http://river.example/map", False), ("http://river.example/", None), (None, True)]
    pages = spark.createDataFrame([("<p>casino river example win now map",)], "html string")
    weights = urls.fit(spark.createDataFrame(rows, "url string, blocked boolean"), urls.count_words(pages, "html"))
    words = [Counter("casino river example win now casino example win".split()), Counter("river example map river example map".split())]
    known = set(words[0]) | set(words[1])
    for word in known:
        share = [(c[word] + 1) / (c.total() + len(known)) for c in words]
        assert math.isclose(weights.words[urls.bucket(word)], math.log(share[0] / share[1]))
    assert weights.prior == 0 and weights.score(["unheard"]) == 0
    new = spark.createDataFrame([(1, "http://casinowin.example/"), (2, "http://rivermap.example/")], "page_id int, url string")
    found = urls.judge(new, urls.count_words(pages, "html"), weights=weights)
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow"}
