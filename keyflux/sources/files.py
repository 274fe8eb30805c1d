"""Small files in whatever store Spark writes to: names, texts and removal by path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, store = _place(spark, path)
    return bool(store.exists(place))


def make_folder(spark: SparkSession, path: str) -> None:
    place, store = _place(spark, path)
    store.mkdirs(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    place, store = _place(spark, folder)
    return [s.getPath().getName() for s in store.listStatus(place)] if store.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    place, store = _place(spark, path)
    source = store.open(place)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file under another name first, so that readers see all of it or none."""
    place, store = _place(spark, path)
    draft, _ = _place(spark, f"{path}.draft")
    target = store.create(draft, True)
    try:
        target.write(bytearray(text.encode()))
    finally:
        target.close()
    store.delete(place, False)
    store.rename(draft, place)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Callers pass only paths that they wrote themselves."""
    place, store = _place(spark, path)
    store.delete(place, True)
