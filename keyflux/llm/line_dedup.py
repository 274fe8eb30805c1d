"""Removal of lines that many documents share, such as menus and licence notes.

How many documents hold a line is counted in levelled sorted runs. Documents come
in batches; a batch counts its own line hashes, leaves out those that the runs
already know to be frequent (an anti-join between sorted runs), and adds the rest
as a run of its own. When a level holds `FANOUT` runs, they are merged into one run
of the next level, so few runs are open at any time and a hash is rewritten once a
level. Runs are bucketed tables, so that a join reads them where they lie. Kept in a
folder, they let a later crawl add its batches to what earlier ones counted. Lines
travel as 16-byte hashes; texts are read once to hash their lines and once to rewrite them.
"""

from __future__ import annotations

import json
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.text import SPACES, ascii_lower, let
from keyflux.session import ensure_checkpoint_dir, materialize
from keyflux.sources import files

FANOUT = 4


def line_key(line: Column) -> Column:
    """What is compared of a line: its characters without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """Document counts of line hashes, kept as sorted runs in levels.

    With a `folder`, the runs that were saved there are gone on with. Lines that reach `min_documents`
    are no longer counted, so that number stays as it was when the folder was new. One writer at a time.
    """

    def __init__(self, spark: SparkSession, min_documents: int, folder: str | None = None):
        self.spark, self.min_documents = spark, min_documents
        self.folder = (folder or f"{ensure_checkpoint_dir(spark)}/line-runs/{uuid4()}").rstrip("/")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.crawls: list[str] = []
        if folder and files.exists(spark, f"{self.folder}/levels"):
            saved = json.loads(files.read_text(spark, f"{self.folder}/levels"))
            if saved["min_documents"] != min_documents:
                raise ValueError(f"the runs in {folder} were counted up to {saved['min_documents']} documents")
            self.buckets, self.levels, self.crawls = saved["buckets"], saved["levels"], saved["crawls"]

    def save(self, crawl: str) -> None:
        """Note the runs so far, with the name of the crawl that they now count."""
        self.crawls.append(crawl)
        state = {"min_documents": self.min_documents, "buckets": self.buckets, "levels": self.levels, "crawls": self.crawls}
        files.write_text(self.spark, f"{self.folder}/levels", json.dumps(state))

    def add(self, hashes: DataFrame) -> None:
        """Add a batch: a `hash` column with one row for each line hash and document."""
        counts = hashes.groupBy("hash").agg(F.count("*").alias("n"))
        for name in (name for level in self.levels for name in level):
            counts = counts.join(self._run(name).where(F.col("n") >= self.min_documents), "hash", "left_anti")
        self._put(counts, 0)

    def _merged(self, names: list[str]) -> DataFrame:
        """The summed counts of several runs.

        They are read as plain files: a union of bucketed tables can lose its buckets after Spark has
        planned the sum without a shuffle, which would give a hash several sums.
        """
        runs = [self.spark.read.schema("hash binary, n long").parquet(f"{self.folder}/{name}") for name in names]
        return reduce(DataFrame.union, runs).groupBy("hash").agg(F.sum("n").alias("n"))

    def _run(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """A run by name, with `rows` written to it first if given. The catalog knows it only meanwhile."""
        place = f"{self.folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} (hash BINARY, n BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )
        try:
            if rows is not None:
                rows.select("hash", "n").write.insertInto(name)
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # the files stay

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        name = f"line_run_{uuid4().hex}"
        self._run(name, run)
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    def frequent(self) -> DataFrame:
        """The hashes of the lines that enough documents hold."""
        return self._merged([name for level in self.levels for name in level]).where(F.col("n") >= self.min_documents).select("hash")


def _hashed_lines(text: Column, min_chars: int) -> Column:
    """Each line's hash and place; `first` marks one line for each hash."""
    keys = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(line_key(line).alias("key"), i.alias("at")))
    hashes = F.transform(
        F.filter(keys, lambda x: F.length(x["key"]) >= min_chars),
        lambda x: F.struct(F.unhex(F.md5(x["key"])).alias("hash"), x["at"].alias("at")),
    )
    return let(
        F.sort_array(hashes),
        lambda found: F.transform(
            found,
            lambda x, i: F.struct(
                x["hash"].alias("hash"),
                x["at"].alias("at"),
                (~x["hash"].eqNullSafe(F.get(found, i - 1)["hash"])).alias("first"),
            ),
        ),
    )


def drop_frequent_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    dropped: str | None = None,
    counts: str | None = None,
    crawl: str | None = None,
) -> DataFrame:
    """The documents without the lines whose key is found in at least `min_documents` of them.

    Every row counts as a document, also a repeated one. Keys shorter than `min_chars` code
    points are never dropped. Null texts stay null, and a text may end up empty. All other
    columns pass unchanged; `dropped` names a column to add with the number of lines dropped.
    `batches` splits the counting and has no effect on the result.

    `counts` names a folder that keeps the counts from one crawl to the next: a line then goes if at
    least `min_documents` documents of this and all earlier crawls hold it. `crawl` names this one; a
    crawl that the folder already counts, as after a restart, is not counted again.
    """
    if (counts is None) != (crawl is None):
        raise ValueError("a folder of counts needs the name of the crawl")
    # A row is known by its key and text, so that repeated keys with different texts stay apart.
    known = (documents[key].alias("key"), F.xxhash64(documents[text]).alias("text_hash"))
    lines = materialize(
        documents.where(documents[text].isNotNull())
        .select(*known, F.inline(_hashed_lines(documents[text], min_chars)))
    )
    runs = LineRuns(documents.sparkSession, min_documents, counts)
    for batch in range(0 if crawl in runs.crawls else batches):
        runs.add(lines.where(F.col("first") & (F.pmod(F.xxhash64("key"), F.lit(batches)) == batch)).select("hash"))
    if crawl is not None and crawl not in runs.crawls:
        runs.save(crawl)
    # Written out, the frequent hashes leave Spark free to split the join at a very common line.
    frequent = materialize(runs.frequent())
    places = (
        lines.join(frequent, "hash")
        .groupBy("key", "text_hash")
        .agg(F.collect_set("at").alias("places"))
        .select(F.struct("key", "text_hash").alias("__row"), F.col("places").alias("__places"))
    )
    row = F.struct(*known)
    old = F.split(documents[text], "\n", -1)
    kept = let(
        old,
        lambda x: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("__places")), lambda at: F.get(x, at)
        ),
    )
    new = F.when(F.col("__places").isNull(), documents[text]).otherwise(F.array_join(kept, "\n"))
    count = [] if dropped is None else [F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias(dropped)]
    joined = documents.join(places, row.eqNullSafe(F.col("__row")), "left")
    return joined.select(*(new.alias(c) if c == text else documents[c] for c in documents.columns), *count)
