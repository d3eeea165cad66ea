-- Distinct geography combinations with a hash key.
SELECT md5(to_json([city, state, zip_code, grid_region, utility_zone])) AS geo_key,
       city, state, zip_code, grid_region, utility_zone
FROM (SELECT DISTINCT city, state, zip_code, grid_region, utility_zone FROM stations)
