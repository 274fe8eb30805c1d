"""Spark session settings the library relies on.

Every operator works in UTC, so the session time zone is pinned to UTC. Adaptive
query execution re-plans joins and coalesces shuffle partitions at run time, and
its skew-join handling splits oversized join partitions. Stateful streaming uses
the RocksDB state store, which keeps large keyed state off the JVM heap and is the
provider that `transformWithStateInPandas` requires.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed scan inputs are removed once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "keyflux", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that change results (UTC) to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Streaming checkpoints, serving tables and lineage cuts live under it, so a
    restarted job on any executor finds them. It is never a machine-local path
    chosen by the library.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example an object-store path)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint` has a folder, and return it.

    The cluster's `spark.checkpoint.dir` is used when set. Only a local-mode
    session without one gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="keyflux-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def materialize(df):
    """Write `df` once to the checkpoint folder and continue from the written copy.

    An intermediate that two branches of a plan read (the rows of a keyed scan
    and their summary) is then computed once instead of once per
    branch, and a lost executor re-reads it instead of re-running the lineage.
    The written copy keeps the frame's partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_out(df):
    """Write `df` as a Parquet table in the checkpoint folder and continue from the table.

    As `materialize`, but later steps read only the columns they need, and the table is compressed.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid4()}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the stateful processors loadable by Python workers when the library runs from a source checkout.

    Stateful stream processors are pickled on the driver and loaded by Python
    processes that Spark starts (workers, and a driver-side runner that checks
    the processor). An installed package is importable everywhere. For a
    checkout, the processor module is pickled by value, so no process has to
    import it by name, and the package is also zipped once per application
    and distributed with `addPyFile` for anything else the workers import.
    """
    import os
    import tempfile
    import zipfile

    from pyspark import cloudpickle

    import keyflux
    from keyflux.streaming import stateful

    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(keyflux.__file__))
    if "site-packages" in package_dir or sc.applicationId in _SHIPPED:
        return
    cloudpickle.register_pickle_by_value(stateful)
    archive = os.path.join(tempfile.mkdtemp(prefix="keyflux-package-"), "keyflux.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
