"""Write-once outputs guarded by a manifest.

A table is written under ``<path>/part-<run id>/`` and becomes visible only when
``<path>/_MANIFEST.json`` is written afterwards, naming that folder and the key
it was built with. A rerun with the same key reuses it; an interrupted run
leaves no manifest, so the next run rebuilds into a new folder. Nothing is ever
deleted: an older attempt simply stops being referenced.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_MANIFEST.json"

# Columns that identify a patient, stay or row; they must never reach the shareable area.
ID_COLUMNS = {"prediction_id", "hospitalization_id", "hospitalization_join_id", "patient_id", "subject_id",
              "stay_id", "score_id"}


class StaleCacheError(RuntimeError):
    """A stored output exists but was built for other inputs."""


def _hadoop_fs(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if there is no such file."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: a temporary one first, which then replaces ``path`` at once or raises an error."""
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    tmp = hadoop.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    tmp, p = fs.makeQualified(tmp), fs.makeQualified(p)
    hadoop.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, p, options)


def copy_path(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder to a place where there is nothing yet."""
    (fs, p), (to_fs, to) = _hadoop_fs(spark, source), _hadoop_fs(spark, target)
    if to_fs.exists(to):
        raise FileExistsError(target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, p, to_fs, to, False, spark.sparkContext._jsc.hadoopConfiguration())


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, os.path.join(path, MANIFEST))
    return json.loads(text) if text else None


def stored(spark: SparkSession, path: str, key: dict) -> DataFrame | None:
    """The stored table when its manifest key equals ``key``, else None."""
    m = read_manifest(spark, path)
    if m and m.get("key") == key:
        return spark.read.parquet(os.path.join(path, m["data"]))
    return None


def latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``path`` holds now, whatever its key; None if there is none."""
    m = read_manifest(spark, path)
    return spark.read.parquet(os.path.join(path, m["data"])) if m else None


def write_once(df: DataFrame, path: str, key: dict, extra: dict | None = None,
               partition_hint: tuple | None = None) -> DataFrame:
    """Write ``df`` as Parquet unless an equal-keyed copy exists; return the stored table.

    ``partition_hint`` is (number of files, keys that share a file, order within a file).
    """
    spark = df.sparkSession
    have = stored(spark, path, key)
    if have is not None:
        return have
    run = f"part-{uuid.uuid4().hex[:12]}"
    out = df
    if partition_hint:
        n, keys, order = partition_hint
        out = df.repartition(n, *keys).sortWithinPartitions(*order)
    out.write.mode("errorifexists").parquet(os.path.join(path, run))
    manifest = {"key": key, "data": run, **(extra or {})}
    write_text(spark, os.path.join(path, MANIFEST), json.dumps(manifest, sort_keys=True))
    return spark.read.parquet(os.path.join(path, run))


def store_once(spark: SparkSession, build: Callable[[], DataFrame], path: str, key: dict, write: Callable = write_once, **layout) -> DataFrame:
    """The stored table with this key; only if there is none, ``build`` is called and its rows are written.

    Preparing a table can run Spark jobs of its own, which a stored copy makes needless.
    """
    have = stored(spark, path, key)
    return write(build(), path, key, **layout) if have is None else have


def write_shareable(df: DataFrame, path: str, key: dict) -> DataFrame:
    """Write an aggregate to the shareable area; id columns are refused."""
    bad = ID_COLUMNS.intersection(c.lower() for c in df.columns)
    if bad:
        raise ValueError(f"shareable output may not carry id columns: {sorted(bad)}")
    return write_once(df.coalesce(1), path, key)
