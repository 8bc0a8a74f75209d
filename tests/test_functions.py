"""Column helpers: normalisation, zone-free time conversion and code levels."""

import datetime as dt

from pyspark.sql import functions as F

from cohortspark.functions.codes import feature_of, parent_codes, truncate_code
from cohortspark.functions.text import norm
from cohortspark.functions.timecols import to_site_time


def test_norm(spark):
    df = spark.createDataFrame([(" Expired ",), ("Long Term Care Hospital (LTACH)",), ("Non - Hispanic",), (None,)],
                               "x string")
    assert [r[0] for r in df.select(norm("x")).collect()] == [
        "expired", "long_term_care_hospital_(ltach)", "non_hispanic", None]


def test_site_time_ignores_session_zone_and_repeats_fall_back_hour(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ["UTC", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("SELECT TIMESTAMP'2024-11-03 06:30:00Z' AS t UNION ALL SELECT TIMESTAMP'2024-11-03 07:30:00Z'")
            out.append([r[0] for r in df.select(to_site_time("t")).collect()])
        assert out[0] == out[1] == [dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_code_levels(spark):
    df = spark.createDataFrame([("LAB//lactate//mmol/l//bmp", True), ("RESP//mode_category//pressure_support/cpap", False),
                                ("ONE", False)], "c string, num boolean")
    rows = df.select(feature_of("c", "num"), truncate_code("c", 2), parent_codes("c")).collect()
    assert rows[0][0] == "LAB//lactate" and rows[1][0] == "RESP//mode_category//pressure_support/cpap"
    assert rows[0][2] == ["LAB", "LAB//lactate", "LAB//lactate//mmol/l"]
    assert rows[2][0] == "ONE" and rows[2][2] == []


def test_site_time_finds_zones_once(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-07-01 06:30:00Z' AS t").select(to_site_time("t", "Asia/Kolkata"))
    assert df.first()[0] == dt.datetime(2024, 7, 1, 12, 0)
    assert "convert_timezone" not in df._jdf.queryExecution().analyzed().toString()
