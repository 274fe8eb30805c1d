"""Tables with one current row per key, to which every micro-batch adds its changes.

    <path>/runs/<name>/bucket=<n>   rows by hash of their key, sorted by key
    <path>/versions/<version>       the runs that make up the table, and a note

An update writes its rows as a new run. As long as the run before it isn't much larger, the two
are merged, so each run took more than twice as many updates as the next, and their number grows
with the logarithm of all updates. The list of runs is written last and replaces the former one at once.

Versions are those of the micro-batches. A micro-batch that is delivered again starts from the
version before it and writes the same version anew, so it changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from keyflux.sources import files

BUCKET = "bucket"


class KeyedTable:
    """A table in a folder. `schema` names its columns and types, `keys` those that tell rows apart.

    Only one writer at a time. It removes runs that it wrote itself and that neither the current
    nor the former version needs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 8) -> None:
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets
        self.schema = StructType.fromDDL(schema)
        self._written: list[str] = []

    def version(self, before: int | None = None) -> int | None:
        """The latest version, or the latest below `before`; null if there is none."""
        found = [int(name) for name in files.names(self.spark, f"{self.path}/versions") if name.isdigit()]
        return max((v for v in found if before is None or v < before), default=None)

    def _state(self, before: int | None = None) -> dict:
        version = self.version(before)
        return {"runs": [], "note": {}} if version is None else json.loads(files.read_text(self.spark, f"{self.path}/versions/{version}"))

    def note(self, before: int | None = None) -> Mapping[str, int]:
        """What the writer of a version noted beside it."""
        return self._state(before)["note"]

    def read(self, before: int | None = None, only: Iterable[Sequence] | None = None) -> DataFrame:
        """The current rows, or those before a version. `only` names keys, each as a sequence of values.

        Of the files of other buckets than those of the keys in `only`, none is opened.
        """
        parts = [self._run(run) for run, _ in self._state(before)["runs"]]
        if only is not None:
            wanted = self.spark.createDataFrame([tuple(k) for k in only], StructType([self.schema[k] for k in self.keys]))
            buckets = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
            parts = [p.where(F.col(BUCKET).isin(buckets)).join(F.broadcast(wanted), self.keys, "left_semi") for p in parts]
        # The filter lets Spark see that there are no rows, and leave out the joins with them.
        return self._latest(parts).drop(BUCKET) if parts else self.spark.createDataFrame([], self.schema).where(F.lit(False))

    def _run(self, name: str) -> DataFrame:
        schema = StructType([*self.schema]).add(BUCKET, IntegerType())
        return self.spark.read.schema(schema).parquet(f"{self.path}/runs/{name}")

    def _latest(self, parts: Sequence[DataFrame]) -> DataFrame:
        """For each key its row in the last part that has one."""
        names = [*self.schema.names, BUCKET]
        if len(parts) == 1:
            return parts[0].select(*names)
        rows = reduce(DataFrame.union, [p.select(*names, F.lit(i).alias("_run")) for i, p in enumerate(parts)])
        newest = F.max_by(F.struct(*[n for n in names if n not in self.keys]), "_run").alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_row.*").select(*names)

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def upsert(self, rows: DataFrame, version: int, note: Mapping[str, int] | None = None, whole: bool = False) -> None:
        """Make `version` from the one before it: rows replace those with the same key, others stay.

        With `whole`, the rows are the whole table, and all others are gone. `rows` must hold one
        row for each key.
        """
        runs, parts = [] if whole else self._state(version)["runs"], []
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]).select("*", self._bucket()).persist()
        try:
            size = rows.count()
            while runs and runs[-1][1] <= 2 * size:
                run, n = runs.pop()
                parts.insert(0, self._run(run))
                size += n
            if size:
                name = f"{version}-{uuid4().hex}"
                path = f"{self.path}/runs/{name}"
                dealt = self._latest([*parts, rows]).repartition(self.buckets, BUCKET).sortWithinPartitions(BUCKET, *self.keys)
                dealt.write.partitionBy(BUCKET).parquet(path)
                self._written.append(path)
                runs.append([name, size])
        finally:
            rows.unpersist()
        path = f"{self.path}/versions/{version}"
        files.write_text(self.spark, path, json.dumps({"runs": runs, "note": dict(note or {})}))
        self._written.append(path)
        self._tidy(version)

    def _tidy(self, version: int) -> None:
        """Remove what this writer wrote and neither `version` nor the one before it needs."""
        versions = [version, self.version(version)]
        needed = {f"{self.path}/versions/{v}" for v in versions}
        for state in (self._state(version + 1), self._state(version)):
            needed |= {f"{self.path}/runs/{run}" for run, _ in state["runs"]}
        for path in [p for p in self._written if p not in needed]:
            files.delete(self.spark, path)
            self._written.remove(path)
