"""Tables as folders of part files, and rows that differ by a microsecond. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cohortspark.sources.schemas import SITE_SCHEMAS
from cohortspark.sources.site_tables import table_quality
from cohortspark.streaming.jobs import read_stream


def vitals(spark, times):
    rows = [("1", t, "heart_rate", 80.0) for t in times]
    return spark.createDataFrame(rows, "hospitalization_id string, recorded_dttm timestamp, vital_category string, vital_value double")


def test_stream_reads_files_and_folders_of_part_files(spark, tmp_path):
    schema = SITE_SCHEMAS["clif_vitals"]
    rows = vitals(spark, [dt.datetime(2024, 1, 1, h) for h in range(6)]).select(
        *(F.col(f.name).cast(f.dataType) if f.name in ("hospitalization_id", "recorded_dttm", "vital_category", "vital_value")
          else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
    rows.repartition(3).write.parquet(str(tmp_path / "clif_vitals.parquet"))
    query = (read_stream(spark, str(tmp_path), "clif_vitals").writeStream.format("memory").queryName("part_files")
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("part_files").count() == 6


def test_rows_a_microsecond_apart_are_not_repeats(spark):
    t = dt.datetime(2024, 1, 1, 5, 0, 0, 10)
    quality = table_quality(vitals(spark, [t, t, t.replace(microsecond=11)]), "clif_vitals").first()
    assert (quality["rows_read"], quality["rows_repeated"]) == (3, 1)
