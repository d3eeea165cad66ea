import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from evdemand.operators import staging
from evdemand.sources import landing
from evdemand.sources.prices import tariff_prices
from evdemand.sources.stations import station_violations, typed_stations
from tests.helpers import station, stations_df

T = dt.datetime


def _readings(spark):
    # Weather readings are made up for the test.
    return spark.createDataFrame(
        [("R1", T(2026, 7, 1, 10, 0, 2, 123456), T(2026, 7, 1, 10, 0), 20.5, 0.0, None, 3),
         ("R1", T(2026, 7, 2, 23, 59, 59), T(2026, 7, 2, 23, 45), None, 1.5, 2.0, 0),
         ("R2", T(2026, 7, 2, 0, 0, 1), T(2026, 7, 2, 0, 0), -3.0, 0.0, 0.0, None)],
        "region_id string, fetched_at timestamp_ntz, reading_timestamp timestamp_ntz, temperature_c double, "
        "precipitation_mm double, wind_speed_kmh double, cloud_cover_pct int")


def test_weather_landing_round_trip_and_rerun_replaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "weather")
    readings = _readings(spark)
    landing.land_weather_readings(readings, path)
    landing.land_weather_readings(readings, path)
    back = landing.read_landed_weather(spark, path)
    cols = readings.columns
    assert back.select(*cols).exceptAll(readings).count() == 0
    assert readings.exceptAll(back.select(*cols)).count() == 0
    days = {(r.year, r.month, r.day) for r in back.select("year", "month", "day").collect()}
    assert days == {(2026, 7, 1), (2026, 7, 2)}
    rows, rejects = landing.load_landed_files(spark, path)
    assert rows.count() == 3 and rejects.count() == 0
    assert rows.select("file_path").distinct().count() >= 2
    assert rows.filter(F.col("create_time").isNull()).count() == 0


def test_price_landing_restages_to_the_same_prices(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "prices")
    zones = spark.createDataFrame([("Z1",), ("Z2",)], "zone_id string")
    prices = tariff_prices(zones, T(2026, 7, 1), T(2026, 7, 2))
    landing.land_price_readings(prices, path)
    back = landing.read_landed_prices(spark, path).drop("year", "month", "day")
    assert back.exceptAll(prices).count() == 0 and prices.exceptAll(back).count() == 0
    files, _ = landing.load_landed_files(spark, path)
    restaged = staging.stage_grid_prices(files.select(
        F.col("file_path").alias("source_file"), F.col("create_time").alias("landed_at"),
        F.col("record_content").alias("content")))
    assert restaged.select("zone_id", "pricing_timestamp", "price_per_kwh_usd", "is_peak_hour").exceptAll(
        prices).count() == 0
    assert restaged.count() == prices.count()


def test_station_register_validation_keeps_rows(spark):
    st = stations_df(spark, [station("A"), station("A"), station("B", lat=95.0), station(None)])
    typed = typed_stations(st)
    assert typed.count() == 4
    reasons = {(r.station_id, r.reason) for r in station_violations(typed).collect()}
    assert ("A", "repeated_station_id") in reasons
    assert ("B", "latitude_out_of_range") in reasons
    assert (None, "null_station_id") in reasons
