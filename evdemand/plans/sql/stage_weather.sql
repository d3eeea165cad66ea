-- needs: normalize_weather_responses
-- One reading per region and 15-minute slot: the latest fetch wins; missing
-- precipitation, wind and cloud cover default to 0.
SELECT md5(to_json([region_id, strftime(reading_timestamp, '%Y-%m-%d %H:%M:%S.%f')])) AS weather_reading_id,
       region_id, reading_timestamp, temperature_c,
       coalesce(precipitation_mm, 0.0) AS precipitation_mm,
       coalesce(wind_speed_kmh, 0.0) AS wind_speed_kmh,
       coalesce(cloud_cover_pct, 0) AS cloud_cover_pct,
       fetched_at AS _kafka_timestamp
FROM normalize_weather_responses
QUALIFY row_number() OVER (PARTITION BY region_id, reading_timestamp ORDER BY fetched_at DESC) = 1
