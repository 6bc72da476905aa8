import os

from heliotrope.functions.calendar import date_text, time_text


def test_wall_clock_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2020-03-08 02:30:00.5' as ts").select(date_text(), time_text()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2020-03-08", "02:30:00")
