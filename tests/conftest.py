import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cohortspark-tests-")
    s = (SparkSession.builder.master("local[4]").appName("cohortspark-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.cohortspark.workRoot", os.path.join(work, "work"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_dir(), "sf0.01")


def duck(site_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(site_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(site_dir, f)}')")
    return con
