"""Reading raw site tables with declared schemas.

Every file is checked against its declared schema before it is read: a missing
required column or a column of another type is an error, never silently null.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import REQUIRED_COLUMNS, SITE_SCHEMAS


class SchemaError(ValueError):
    pass


def table_path(site_dir: str, name: str, filetype: str = "parquet") -> str:
    return os.path.join(site_dir, f"{name}.{filetype}")


def check_schema(found, name: str) -> None:
    declared = SITE_SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    for col in REQUIRED_COLUMNS.get(name, []):
        if col not in have:
            raise SchemaError(f"{name}: required column {col} is missing")
    for f in declared.fields:
        if f.name in have and have[f.name] != f.dataType:
            raise SchemaError(f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                              f"declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, site_dir: str, name: str, filetype: str = "parquet") -> DataFrame:
    """Read one site table with its declared schema after checking the file's own schema."""
    path = table_path(site_dir, name, filetype)
    found = spark.read.format(filetype).load(path).schema
    check_schema(found, name)
    return spark.read.schema(SITE_SCHEMAS[name]).format(filetype).load(path)


class SiteTables:
    """Lazy access to a site's tables; each is read once per instance."""

    def __init__(self, spark: SparkSession, site_dir: str, filetype: str = "parquet"):
        self.spark, self.site_dir, self.filetype = spark, site_dir, filetype
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.site_dir, name, self.filetype)
        return self._cache[name]

    patient = property(lambda s: s["clif_patient"])
    hospitalization = property(lambda s: s["clif_hospitalization"])
    adt = property(lambda s: s["clif_adt"])
    vitals = property(lambda s: s["clif_vitals"])
    labs = property(lambda s: s["clif_labs"])
    respiratory = property(lambda s: s["clif_respiratory_support"])
    assessments = property(lambda s: s["clif_patient_assessments"])
    meds_continuous = property(lambda s: s["clif_medication_admin_continuous"])
    meds_intermittent = property(lambda s: s["clif_medication_admin_intermittent"])
    diagnosis = property(lambda s: s["clif_hospital_diagnosis"])
    dose_unit_rules = property(lambda s: s["dose_unit_rules"])
    risk_scores = property(lambda s: s["risk_scores"])


def missing_required(df: DataFrame, name: str):
    """Condition true for rows lacking a required value (blank text counts as missing)."""
    conds = []
    for c in REQUIRED_COLUMNS[name]:
        dt = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[c]
        if dt == "string":
            conds.append(F.col(c).isNull() | (F.trim(F.col(c)) == ""))
        else:
            conds.append(F.col(c).isNull())
    return reduce(lambda a, b: a | b, conds)


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """One row: rows read, rows missing a required value, repeated rows.

    Repeats are found by grouping on a SHA-256 digest of each whole row (its
    JSON text, nulls included), so the shuffle carries 32 bytes per distinct row
    instead of the row itself; map-side combining merges repeats before it.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
    grouped = (df.select(digest.alias("_row"), missing_required(df, name).alias("_missing"))
               .groupBy("_row", "_missing").agg(F.count(F.lit(1)).alias("_k")))
    return grouped.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_missing"), F.col("_k"))), F.lit(0)).cast("long").alias("rows_missing_required"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("rows_repeated"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "rows_missing_required", "rows_repeated")


def quarantine(df: DataFrame, name: str) -> DataFrame:
    """Rows that lack a required value, kept aside for review."""
    return df.filter(missing_required(df, name))


def source_listing(spark: SparkSession, site_dir: str, names: list, filetype: str = "parquet") -> list:
    """(table, size, modification time) of each input file, for output keys."""
    out = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for n in sorted(names):
        p = jvm.org.apache.hadoop.fs.Path(table_path(site_dir, n, filetype))
        fs = p.getFileSystem(conf)
        total, mtime = 0, 0
        for st in fs.listStatus(p):
            total += st.getLen()
            mtime = max(mtime, st.getModificationTime())
        out.append([n, total, mtime])
    return out


def source_files(spark: SparkSession, site_dir: str, names: list, filetype: str = "parquet") -> dict:
    """{table: {file: [size, modification time]}}; a table is a file or a folder of part files."""
    out = {}
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(site_dir, name, filetype))
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        out[name] = {str(f.getPath()): [f.getLen(), f.getModificationTime()] for f in found if f.getPath().getName()[0] not in "._"}
    return out


def added_rows(spark: SparkSession, before: dict, now: dict) -> dict[str, DataFrame] | None:
    """Rows of the files that tables gained between two listings, or None if any older file has changed or gone."""
    if any(now[name].get(path) != state for name, files in before.items() for path, state in files.items()):
        return None
    new = {name: [path for path in files if path not in before[name]] for name, files in now.items()}
    empty = lambda name: spark.createDataFrame([], SITE_SCHEMAS[name])
    return {name: spark.read.schema(SITE_SCHEMAS[name]).parquet(*paths) if paths else empty(name) for name, paths in new.items()}
