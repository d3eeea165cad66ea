-- The station register in its declared types, values as given.
SELECT station_id, station_name, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       city, state, zip_code, grid_region, utility_zone, CAST(max_capacity_kw AS DOUBLE) AS max_capacity_kw,
       CAST(total_connectors AS INTEGER) AS total_connectors, pricing_tier, station_type,
       CAST(install_date AS DATE) AS install_date
FROM stations
