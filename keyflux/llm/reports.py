"""Reports that run the corpus operators over the tables of a folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    secrets,
    simhash_dedup,
    token_alignment,
    url_filter,
    vector_clusters,
    warc,
)
from keyflux.llm.text import words
from keyflux.session import ensure_checkpoint_dir


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that the quality rules use for every document, and whether the rules keep it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    text = F.col("text")
    rules = quality_rules.standard_rules(quality_rules.features(text, words(text)))
    order = [rule.name for rule in quality_rules.order_rules(documents, rules)]
    tokens = documents.withColumn("words", words(text))
    counted = tokens.select("doc_id", *(c.alias(n) for n, c in quality_rules.features(text, F.col("words")).items()))
    known = {r.name: r for r in quality_rules.standard_rules({n: F.col(n) for n in counted.columns})}
    return (
        counted.withColumn("rejected_by", quality_rules.rejected_by([known[name] for name in order]))
        .withColumn("base_failed", known["too_short"].rejects | known["repetitive"].rejects)
        .withColumn("kept", F.col("rejected_by").isNull())
    )


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to lines that ten or more documents share, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = documents.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
    kept = line_dedup.drop_frequent_lines(counted, dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over runs of three words, and its group at two differing bits or fewer."""
    found = simhash_dedup.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, with the share of the item's words that they hold."""
    documents, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.contaminated(documents, items)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(spark.read.parquet(f"{root}/documents.parquet"), length=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the sure ones, and where all of them are.

    Each document stands for a repository and its source for the owner.
    """
    found = secrets.find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    sure = [kind.name for kind in secrets.KINDS if kind.sure]

    def of(kinds: list[str]) -> Column:
        return F.filter("findings", lambda x: x["kind"].isin(kinds))

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in sure),
        F.sha2(joined(of(sure)), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = html_text.extract(spark.read.parquet(f"{root}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page written to WARC files, copies as revisits, and read back from them."""
    folder = f"{ensure_checkpoint_dir(spark)}/warc-{uuid4()}"
    files = warc.write(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return warc.read(files).drop("url", "payload")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page's address is allowed, by four site rules or by the words in it."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    rules = [
        url_filter.Rule("net", "/", block=True),
        url_filter.Rule("example.net", "/en/", block=False),
        url_filter.Rule("example.com", "/de/", block=True),
        url_filter.Rule("org", "/fr/", block=False),
    ]
    return url_filter.judge(pages, url_filter.count_words(pages, "html"), rules)


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's cluster and squared distance after three rounds of k-means with 16 centroids, with the inertias."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    shuffled = F.sha2(F.concat(F.lit("1:"), "vec_id"), 256)
    members, centroids = vector_clusters.cluster(embeddings, k=16, rounds=3, order=shuffled, scale=64)
    digests = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        centroids.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(digests), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its pairs of ids are in all."""
    found = token_alignment.align(spark.read.parquet(f"{root}/documents.parquet"))
    links = F.size("counts").cast("long")
    return found.select(
        "doc_id",
        "n_a",
        "n_b",
        links.alias("n_groups"),
        links.alias("n_links"),
        F.size(F.filter("best", lambda x: x)).cast("long").alias("n_best"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("count_sum"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that is fitted to three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous")
