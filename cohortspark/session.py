"""Session helpers: the shared work folder, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_ROOT_CONF = "spark.cohortspark.workRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"
DEFAULT_BROADCAST_ROWS = 1_000_000


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    if not v:
        try:
            v = spark.sparkContext.getConf().get(key, None)
        except Exception:
            v = None
    return v or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode (tests, a laptop) a private folder is created and set; on a cluster the
    setting is required, since a machine-local folder would not survive the loss of
    an executor.
    """
    d = _conf(spark, CHECKPOINT_CONF)
    if d:
        return d.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds one level (a run id) below the folder it was given
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="cohortspark-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    d = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def code_fingerprint() -> str:
    """Hash of this package's source, so outputs of different code versions never mix."""
    global _CODE_FP
    if _CODE_FP is None:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for dirpath, dirnames, filenames in sorted(os.walk(pkg)):
            dirnames.sort()
            for f in sorted(filenames):
                if f.endswith((".py", ".sql")):
                    h.update(f.encode())
                    with open(os.path.join(dirpath, f), "rb") as fh:
                        h.update(fh.read())
        _CODE_FP = h.hexdigest()[:12]
    return _CODE_FP


_CODE_FP = None


def work_root(spark: SparkSession, site_dir: str) -> str:
    """Folder for the outputs of jobs run on one site's tables.

    ``spark.cohortspark.workRoot`` wins; otherwise a sub-folder of the shared
    checkpoint folder. Both are keyed by the site folder and the code version,
    so reruns find earlier outputs and a new version never reads an old one.
    """
    base = _conf(spark, WORK_ROOT_CONF) or os.path.join(shared_dir(spark), "cohortspark")
    site = site_dir if "://" in site_dir else os.path.abspath(site_dir)
    key = hashlib.sha1(site.encode()).hexdigest()[:12]
    return os.path.join(base, f"v-{code_fingerprint()}", f"site-{key}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (cuts lineage; survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``.

    The frame is persisted while it is counted, so the check does not compute it
    twice. Above the bound it is released and returned as is; the planner (with
    adaptive execution) then chooses a shuffle join.
    """
    kept = df.persist()
    n = kept.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
